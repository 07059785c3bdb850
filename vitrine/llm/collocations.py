"""Phrases whose words stand together more often than their parts suggest.

Phrases are counted in suffix trees cut off at three words. No tree holds the
whole corpus: the words that suffixes begin with are counted first, and those
prefixes are dealt to groups that each fit a memory budget. A word too common
for one group is dealt by its first two words instead. Each group's subtree is
then built on its own, and the number of suffixes below a node is the number of
times its phrase occurs.
"""

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.sources.staging import Staging

UNDETERMINED = "und"

# Phrases that occur less often are no candidates.
LEAST_COUNT = 10

# A phrase is dropped if a longer one around it occurs at least this often, in percent.
CONTAINED_PERCENT = 50

# Words whose suffixes one subtree may hold, and the most groups. The latter also
# bounds how many words can be too common for a group, which every task must know.
GROUP_WORDS = 1_000_000
MOST_GROUPS = 1_000_000

# Parts of each language that are ranked on their own first.
RANKED_PARTS = 256

# Words counted in a task before the counts are passed on, and words read at a time from one text.
CHUNK_WORDS = 1_000_000
SLICE_WORDS = 500_000

# These signs end a piece of text, which no phrase leaves; blanks and tabs separate words.
PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")


class Numbered(dict):
    """Numbers words from 1 in the order they first come; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b"\n": 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _slices(text: bytes) -> Iterator[tuple[list[bytes], int]]:
    """The words of a text and ends of pieces, in parts of bounded size, with two more behind each.

    The second value is the number of places that belong to the part itself.
    """
    words = text.lower().translate(PIECES).replace(b"\n", b" \n ").split(b" ")
    words = [*filter(None, words), b"\n", b"\n"]
    for start in range(0, len(words) - 2, SLICE_WORDS):
        part = words[start : start + SLICE_WORDS + 2]
        yield part, len(part) - 2


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Language, numbered words and all suffixes of up to three words, as a column for each, for many texts at a time."""
    words, suffixes, size = {}, {}, 0

    def flush():
        for lang, numbered in words.items():
            yield lang, list(numbered), np.concatenate(suffixes[lang], axis=1)

    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
            for part, places in _slices(text.as_py()):
                numbered = words.setdefault(lang, Numbered())
                codes = np.fromiter(map(numbered.__getitem__, part), np.int32, len(part))
                found = np.stack([codes[:places], codes[1 : places + 1], codes[2:]])
                found[2, found[1] == 0] = 0
                suffixes.setdefault(lang, []).append(found[:, found[0] > 0])
                size += places
                if size >= CHUNK_WORDS:
                    yield from flush()
                    words, suffixes, size = {}, {}, 0
    yield from flush()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, suffixes in _chunks(batches):
        counts = np.bincount(suffixes[0], minlength=len(words))[1:]
        columns = [pa.array([lang] * len(counts), pa.string()), pa.array(words[1:], pa.binary()), pa.array(counts, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])


def _leaves(lang: str, words: list[bytes], suffixes: np.ndarray, common: set[bytes], groups: int) -> pa.RecordBatch:
    """Different suffixes of two words or more with their counts, in one row for each group of prefixes."""
    size = np.uint64(len(words))
    first, second, third = suffixes[:, suffixes[1] > 0].astype(np.uint64)
    keys, counts = np.unique((first * size + second) * size + third, return_counts=True)
    first, second, third = keys // size // size, keys // size % size, keys % size
    hashes = np.fromiter((crc32(word, crc32(lang.encode())) for word in words), np.uint64, len(words))
    is_common = np.fromiter((word in common for word in words), bool, len(words))
    prefixes = hashes[first] + np.where(is_common[first], hashes[second] * np.uint64(0x9E3779B1), np.uint64(0))
    dealt = (prefixes % np.uint64(groups)).astype(np.int64)
    order = np.argsort(dealt, kind="stable")
    starts = np.flatnonzero(np.diff(dealt[order], prepend=-1))
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    texts = pa.array(words, pa.binary())
    pairs = pc.binary_join_element_wise(texts.take(pa.array(first[order])), texts.take(pa.array(second[order])), b" ")
    after = texts.take(pa.array(third[order]))
    lists = [pa.ListArray.from_arrays(offsets, one) for one in (pairs, after, pa.array(counts[order], pa.int64()))]
    numbers = pa.array(dealt[order][starts], pa.int64())
    return pa.RecordBatch.from_arrays([numbers, pa.array([lang] * len(starts), pa.string()), *lists], ["part", "lang", "pairs", "after", "counts"])


def _subtree(leaves: pa.Table) -> pa.Table:
    """The nodes of two and three words that occur often enough, counted from the leaves of a group."""
    lists = leaves.column("pairs").combine_chunks()
    table = pa.table({
        "lang": leaves.column("lang").take(pc.list_parent_indices(lists)),
        "phrase": pc.list_flatten(lists),
        "after": pc.list_flatten(leaves.column("after")),
        "n": pc.list_flatten(leaves.column("counts")),
    })
    often = pc.field("n_sum") >= LEAST_COUNT
    pairs = table.group_by(["lang", "phrase"]).aggregate([("n", "sum")]).filter(often)
    # Only a frequent pair has frequent leaves; one that ends its piece has the end as its leaf.
    leaves = table.group_by(["lang", "phrase", "after"]).aggregate([("n", "sum")]).filter(often & (pc.field("after") != b"\n"))
    longer = pc.binary_join_element_wise(leaves["phrase"], leaves["after"], b" ")
    return pa.table({
        "lang": pa.chunked_array([*pairs["lang"].chunks, *leaves["lang"].chunks], pa.string()),
        "phrase": pa.chunked_array([*pairs["phrase"].chunks, *longer.chunks], pa.binary()),
        "n": pa.chunked_array([*pairs["n_sum"].chunks, *leaves["n_sum"].chunks], pa.int64()),
    })


def phrase_counts(texts: DataFrame, words: DataFrame) -> DataFrame:
    """`lang`, `phrase` and `n` of all frequent phrases of two and three words.

    `texts` has the columns `text` (as bytes) and `lang`; `words` counts its words.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    budget = max(GROUP_WORDS, -(-total // MOST_GROUPS))
    groups = max(1, -(-total // budget))
    common: dict[str, set[bytes]] = {}
    # Fewer than `groups` words can exceed the budget.
    for lang, word in words.where(F.col("n") > budget).select("lang", "phrase").toLocalIterator():
        common.setdefault(lang, set()).add(bytes(word))
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbered, suffixes in _chunks(batches):
            yield _leaves(lang, numbered, suffixes, shared.value.get(lang, set()), groups)

    leaves = texts.mapInArrow(deal, "part bigint, lang string, pairs array<binary>, after array<binary>, counts array<bigint>")
    return leaves.groupBy("part").applyInArrow(_subtree, "lang string, phrase binary, n bigint")


def score(a: str, left: str, right: str) -> Column:
    """1,000,000 a a / (left right) of three counts, rounded down; exact although the products pass 64 bits."""
    product = lambda one, other: F.col(one).cast("decimal(19,0)") * F.col(other).cast("decimal(19,0)")
    return F.call_function("div", product(a, a) * F.lit(1_000_000).cast("decimal(7,0)"), product(left, right))


def collocations(docs: DataFrame, most: int = 2000, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The `most` best phrases of two and three words in each language.

    Columns: `lang`, `rank` (from 1), `phrase`, `a` (its count), `l` and `r` (the
    counts of its two parts), `n` (all words of the language) and `score`,
    1,000,000 a a / (l r) rounded down, at the cut that gives the least. Equal
    scores are ranked by count, then by the phrase's bytes. A phrase is left
    out if a longer one around it is at least half as frequent.

    A null language counts as `und`; null and empty texts hold no words.
    Repeated rows count as often as they occur, texts of any length are read
    whole, and other columns are ignored.
    """
    staging = Staging(docs.sparkSession, "collocations")
    texts = docs.where(F.col(text_column).isNotNull()).select(
        F.col(text_column).cast("binary").alias("text"), F.coalesce(F.col(lang_column), F.lit(UNDETERMINED)).alias("lang")
    )
    counted = texts.mapInArrow(_count_words, "lang string, phrase binary, n bigint")
    words = staging.save(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    phrases = staging.save(phrase_counts(texts, words).withColumn("phrase", F.col("phrase").cast("string")))
    frequent = words.where(F.col("n") >= LEAST_COUNT).withColumn("phrase", F.col("phrase").cast("string"))
    parts = staging.save(frequent.unionByName(phrases))

    split = phrases.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = split.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")), " ").alias("right"),
    )
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    least = F.min(F.struct(score("a", "l", "r").alias("score"), "cut", "l", "r")).alias("least")
    scored = cuts.groupBy("lang", "phrase", "a").agg(least).select("lang", "phrase", "a", "least.*")

    inner = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda at: F.array_join(F.slice("words", at, F.lit(2)), " "))
    around = (
        split.where(F.size("words") > 2)
        .select("lang", F.explode(inner).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    )
    alone = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < CONTAINED_PERCENT * F.col("a"))
    )
    # The best of each language are among the best of its parts, which many tasks find.
    order = F.desc("score"), F.desc("a"), "phrase"
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    in_part = F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))
    leading = alone.withColumn("rank", in_part).where(F.col("rank") <= most)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark, tables_dir: str) -> DataFrame:
    """Rank the phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
