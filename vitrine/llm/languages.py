"""Language identification of whole texts and of the spans inside them.

A word's script leaves the languages that use it. Character trigrams then
score the word in each of those, and a Viterbi pass over a text's words, with
a penalty for every switch, labels spans of one language each.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"

# First and last code point of each script's main blocks.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x77F), (0x8A0, 0x8FF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
OTHER_SCRIPT = len(SCRIPTS) + 1

# Trigrams are counted in so many hash buckets.
BUCKETS = 1 << 16

# A language uses a script that makes up at least this share of its letters.
SCRIPT_SHARE = 0.01

# Log-likelihood that a change of language inside a text costs.
SWITCH_PENALTY = 12.0

# Code points scored at a time.
BLOCK_CHARACTERS = 1_000_000

RESULT = pa.struct(
    [
        ("lang", pa.string()),
        ("score", pa.float64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))),
    ]
)


@lru_cache(maxsize=1)
def script_table() -> np.ndarray:
    """For each code point the number of its script, or 0 if it is no letter."""
    table = np.fromiter((chr(point).isalpha() for point in range(0x110000)), np.uint8, 0x110000)
    letters = table > 0
    table[letters] = OTHER_SCRIPT
    for number, blocks in enumerate(SCRIPTS.values(), 1):
        for first, last in blocks:
            table[first : last + 1][letters[first : last + 1]] = number
    return table


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of letters, the script of its first letter, and each letter's trigram bucket."""
    folded = "".join(c.lower() if len(c.lower()) == 1 else c for c in text) if "İ" in text else text.lower()
    points = np.frombuffer(folded.encode("utf-32-le", "replace"), "<u4")
    scripts = script_table()[points]
    letter = scripts > 0
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    folded = np.where(letter, points, 32).astype(np.uint32)
    one = np.concatenate([[32], folded[:-1]]).astype(np.uint32) if len(folded) else folded
    two = np.concatenate([[32], one[:-1]]).astype(np.uint32) if len(folded) else folded
    two[one == 32] = 32  # a word's first letters do not depend on the word before
    mixed = (two * np.uint32(0x9E3779B1)) ^ (one * np.uint32(0x85EBCA77)) ^ (folded * np.uint32(0xC2B2AE3D))
    buckets = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    return starts, ends, scripts[starts], buckets


def train(labelled: DataFrame, documents_per_language: int = 4000) -> dict:
    """Trigram and script statistics of each language in `labelled` (`id`, `text`, `lang`).

    A bounded sample is enough to learn from: of each language about
    `documents_per_language` documents, chosen by a hash of their id. The
    model has one number for each language and bucket.
    """
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return {"languages": [], "scores": np.zeros((BUCKETS, 0), np.float32), "uses": np.zeros((OTHER_SCRIPT + 1, 0), bool)}
    chosen = F.lit(False)
    for language in languages:
        share = min(1.0, documents_per_language / sizes[language])
        chosen = chosen | ((F.col("lang") == language) & (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for text, language in zip(batch.column(0), batch.column(1).to_pylist()):
                starts, ends, scripts, buckets = _words(text.as_py())
                total = totals.setdefault(language, np.zeros(BUCKETS + OTHER_SCRIPT + 1, np.int64))
                inside = np.zeros(len(buckets) + 1, np.int8)
                inside[starts] = 1
                inside[ends] -= 1
                total[:BUCKETS] += np.bincount(buckets[np.cumsum(inside[:-1]) > 0], minlength=BUCKETS)
                total[BUCKETS:] += np.bincount(scripts, ends - starts, OTHER_SCRIPT + 1).astype(np.int64)
        for language, total in totals.items():
            used = np.flatnonzero(total)
            columns = [pa.array([language] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(total[used])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "feature", "n"])

    counted = (
        labelled.where(chosen).select("text", "lang").mapInArrow(count, "lang string, feature bigint, n bigint")
        .groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    ).toArrow()
    totals = np.zeros((len(languages), BUCKETS + OTHER_SCRIPT + 1))
    rows = [languages.index(language) for language in counted["lang"].to_pylist()]
    totals[rows, counted["feature"].to_numpy()] = counted["n"].to_numpy()
    grams, letters = totals[:, :BUCKETS] + 0.5, totals[:, BUCKETS:]
    return {
        "languages": languages,
        "scores": np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32),
        "uses": (letters >= SCRIPT_SHARE * np.maximum(letters.sum(axis=1, keepdims=True), 1)).T,
    }


def _label_sequences(scores: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The best language of each word; sequence i has the rows firsts[i] to firsts[i] + sizes[i] of `scores`.

    All sequences advance together, the longest first, one word at a time.
    """
    order = np.argsort(-sizes, kind="stable")
    firsts, sizes = firsts[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    number = np.min_scalar_type(scores.shape[1])
    came_from = np.empty(scores.shape, number)
    stay = np.arange(scores.shape[1], dtype=number)
    best = np.zeros((len(sizes), scores.shape[1]))  # 64 bits, as the sums of long texts grow large
    for step, count in enumerate(active.tolist()):
        now, rows = best[:count], firsts[:count] + step
        leader = now.argmax(axis=1)
        switched = now[np.arange(count), leader][:, None] - SWITCH_PENALTY
        came_from[rows] = np.where(now >= switched, stay, leader[:, None].astype(number))
        best[:count] = np.maximum(now, switched) + scores[rows]
    labels = np.empty(len(scores), number)
    state = best.argmax(axis=1).astype(number)
    for step in range(len(active) - 1, -1, -1):
        count = active[step]
        rows = firsts[:count] + step
        labels[rows] = state[:count]
        state[:count] = came_from[rows, state[:count]]
    return labels


def _identify_block(texts: list[str], model: dict) -> list[dict]:
    """Language, score and spans of each text."""
    languages, found = model["languages"], [_words(text) for text in texts]
    counts = np.array([len(words[0]) for words in found])
    scores = np.zeros((counts.sum(), len(languages)), np.float32)
    at = 0
    for starts, ends, scripts, buckets in found:
        if len(starts) and languages:
            edges = np.column_stack([starts, ends]).ravel()
            grams = np.concatenate([model["scores"][buckets], np.zeros((1, len(languages)), np.float32)])
            words = np.add.reduceat(grams, edges, axis=0)[::2]
            uses = model["uses"][scripts]
            # A script that no language is known for tells nothing about the word.
            words[~uses] = np.float32(-1e4)
            words[~uses.any(axis=1)] = 0
            scores[at : at + len(starts)] = words
        at += len(starts)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    labels = _label_sequences(scores, offsets[:-1], counts) if languages else np.zeros(0, np.uint8)
    results = []
    for (starts, ends, _, _), low, high in zip(found, offsets[:-1], offsets[1:]):
        if low == high or not languages:
            results.append({"lang": UNDETERMINED, "score": 0.0, "spans": []})
            continue
        label = labels[low:high]
        letters = np.bincount(label, ends - starts, len(languages))
        changes = np.concatenate([[0], np.flatnonzero(np.diff(label)) + 1, [len(label)]])
        spans = [
            {"start": int(starts[a]), "end": int(ends[b - 1]), "lang": languages[label[a]]}
            for a, b in zip(changes[:-1], changes[1:])
        ]
        results.append({"lang": languages[letters.argmax()], "score": letters.max() / letters.sum(), "spans": spans})
    return results


def _blocks(batch: pa.Array) -> Iterator[list[str]]:
    block, size = [], 0
    for text in batch:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def identify(texts, model: dict, spark):
    """A column of the language, its score and the labelled spans of a text column.

    The language is the one of most letters, `und` for a null text or one
    without letters; the score is its share of the letters. Spans hold the
    first and the last character's place after it, counted from 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>")
    def identify_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([one for block in _blocks(batch) for one in _identify_block(block, shared.value)], RESULT)

    # Not repeated by the optimizer where a filter and a column both read the result.
    return identify_texts.asNondeterministic()(texts)


def held_out(ids):
    """True for the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(ids.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on_documents(docs: DataFrame) -> dict:
    """Learn from the labelled documents that are not held out; null texts and labels are left out."""
    labelled = docs.select(F.col("doc_id").alias("id"), "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id"))
    )
    return train(labelled)


def identify_documents(docs: DataFrame) -> DataFrame:
    """One row per document: `doc_id`, `held_out`, `lang_pred`, `score`, `spans`.

    Learns from the `lang` of documents that are not held out and labels every
    text from its characters alone. Repeated rows are labelled alike; without
    any labelled document every text is `und`.
    """
    found = identify(F.col("text"), train_on_documents(docs), docs.sparkSession)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans"
    )


def document_languages_job(spark, tables_dir: str) -> DataFrame:
    """Predict the language of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return identify_documents(docs).select("doc_id", "held_out", "lang_pred", "score")
