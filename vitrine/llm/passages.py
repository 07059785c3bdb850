"""Passages that repeat across documents.

Paragraphs, the longer lines of a text, meet where a band of their MinHash
signatures is equal, are compared shingle by shingle and form classes by
connected components.

A passage can also repeat in the middle of other text or be wrapped into other
lines. Texts are therefore also searched for shared seeds: runs of words whose
hash is the smallest around, which are the same wherever they stand. From a
seed both texts are followed in both directions, across words that differ, and
the longest stretches that are similar enough are the repeated passages. Where
words were replaced, two stretches with that similarity have 24 equal words in a
row somewhere, and so many words always hold a seed.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.decontamination import SEPARATORS, shingle_hashes
from vitrine.sources.staging import Staging

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Words of the shortest passage.
PASSAGE_WORDS = 26

# Words of a seed; of so many seeds in a row, the one with the smallest hash is used.
SEED_WORDS = 14
REACH = 11

# Similar stretches have so many equal words in a row somewhere, also where a word was added.
LEAST_RUN = 22

# Most words that are skipped where two copies differ.
SKIPPED_WORDS = 32

# Texts are compared in blocks of so many words, with all blocks this near to a shared seed.
BLOCK_WORDS = 64
MARGIN_WORDS = 96

# Four bands of two hashes: of two paragraphs with similarity 0.8, 98 in 100 share a band.
BANDS = 4
BAND_HASHES = 2

# Most paragraphs of one band value that are compared in a task; more are split.
BUCKET_SIZE = 2_000

MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 62, BANDS * BAND_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def _sliding(values: np.ndarray, width: int, smaller) -> np.ndarray:
    """`smaller` (np.minimum or np.maximum) over every window of `width` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = smaller(values[:-step], values[step:])
        done += step
    return values


def seed_places(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the seeds of a text, from its shingle hashes."""
    n = max(len(shingles) + SHINGLE_WORDS - SEED_WORDS, 0)
    hashes = np.zeros(n, np.uint64)
    for offset in (0, SHINGLE_WORDS, SEED_WORDS - SHINGLE_WORDS):
        hashes = (hashes + shingles[offset : offset + n]) * np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
    if n <= REACH:
        places = np.array([hashes.argmin()] if n else [], np.int64)
    else:
        least = _sliding(hashes, REACH, np.minimum)
        ends = np.full(REACH - 1, least.min())
        places = np.flatnonzero(_sliding(np.concatenate([ends, least, ends]), REACH, np.maximum) == hashes)
    return places, hashes[places]


def split_words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, ignoring case and ASCII signs, and the place where each line ends."""
    lines = [line.translate(SEPARATORS).split() for line in (text or "").lower().encode().split(b"\n")]
    ends = np.cumsum([len(line) for line in lines])
    return np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(lines)), np.uint64, ends[-1]), ends


def text_pieces(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and hash of each piece, paragraphs first, and the paragraphs' bands."""
    words, ends = split_words(text)
    shingles = shingle_hashes(words, SHINGLE_WORDS)
    starts = np.concatenate([[0], ends[:-1]])
    long = ends - starts >= PASSAGE_WORDS
    starts, sizes = starts[long], (ends - starts)[long]
    last = starts + sizes - SHINGLE_WORDS + 1
    hashes = [xxhash.xxh64_intdigest(shingles[a:b].tobytes()) for a, b in zip(starts, last)]
    bands = np.zeros((len(starts), BANDS), np.uint64)
    if len(starts):
        edges = np.column_stack([starts, last]).ravel()
        padded = np.append(shingles, np.uint64(0))
        for number, factor in enumerate(MULTIPLIERS):
            mixed = padded * factor
            least = np.minimum.reduceat(mixed ^ mixed >> np.uint64(31), edges)[::2]
            band = number % BANDS
            bands[:, band] = (bands[:, band] + least) * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(number)
    seeds, seed_hashes = seed_places(shingles)
    return (
        np.concatenate([starts, seeds]),
        np.concatenate([sizes, np.full(len(seeds), SEED_WORDS)]),
        np.concatenate([np.array(hashes, np.uint64), seed_hashes]),
        bands,
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        found = [text_pieces(text.as_py()) for text in batch.column(1)]
        starts, sizes, hashes, bands = (np.concatenate(part) for part in zip(*found))
        ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(part[0]) for part in found])
        # Seeds have no bands; their lists are null.
        lengths = np.concatenate([np.repeat([BANDS, 0], [len(part[3]), len(part[0]) - len(part[3])]) for part in found])
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel()), mask=pa.array(lengths == 0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32()), pa.array(hashes.view(np.int64)), lists],
            names=["doc_id", "first_word", "n_words", "piece", "bands"],
        )


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of wanted paragraphs, 32 bits of each, from the texts that hold them."""
    schema = pa.schema([("piece", pa.int64()), ("shingles", pa.list_(pa.int32()))])
    for batch in batches:
        found = []
        for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
            shingles = (shingle_hashes(split_words(text.as_py())[0], SHINGLE_WORDS) >> np.uint64(32)).astype(np.uint32)
            for one in wanted:
                row = shingles[one["first_word"] : one["first_word"] + one["n_words"] - SHINGLE_WORDS + 1]
                found.append({"piece": one["piece"], "shingles": np.unique(row).view(np.int32)})
        yield pa.RecordBatch.from_pylist(found, schema)


def similar_members(members: list[dict]) -> Iterator[tuple[int, int]]:
    """Links that connect all paragraphs of a bucket whose shingle sets are similar enough."""
    waiting = [(one["piece"], frozenset(one["shingles"])) for one in members]
    while waiting:
        reached = [waiting.pop()]
        while reached:
            name, shingles = reached.pop()
            rest = []
            for other in waiting:
                shared = len(shingles & other[1])
                if shared >= SIMILARITY * (len(shingles) + len(other[1]) - shared):
                    reached.append(other)
                    yield name, other[0]
                else:
                    rest.append(other)
            waiting = rest


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [link for members in batch.column(0) for link in similar_members(members.as_py())]
        columns = [pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)]
        yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])


def _similar_paragraphs(texts: DataFrame, paragraphs: DataFrame, staging: Staging) -> DataFrame:
    """Links between different paragraphs whose shingles are similar enough."""
    place = F.struct("doc_id", "first_word", "n_words", "bands")
    distinct = staging.save(paragraphs.groupBy("piece").agg(F.min(place).alias("at")).select("piece", "at.*"))
    banded = distinct.select("piece", F.posexplode("bands").alias("band", "value"))
    # Stored, like the repeats below, so that the join has its own shuffle, in which Spark splits common values.
    sizes = banded.groupBy("band", "value").agg(F.count("*").alias("members"))
    sizes = staging.save(sizes.where(F.col("members") > 1))
    shared = staging.save(banded.join(sizes, ["band", "value"]))
    wanted = distinct.join(shared.select("piece").distinct(), "piece")
    by_text = staging.save(
        wanted.groupBy("doc_id").agg(F.collect_list(F.struct("piece", "first_word", "n_words")).alias("wanted"))
    )
    contents = staging.save(
        texts.join(by_text, "doc_id")
        .select("text", "wanted")
        .mapInArrow(_fetch, "piece bigint, shingles array<int>")
        .dropDuplicates(["piece"])
    )
    parts = F.ceil(F.col("members") / BUCKET_SIZE).cast("int")
    part = F.pmod(F.xxhash64("piece"), parts).cast("int")
    dealt = shared.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    buckets = (
        dealt.join(contents, "piece")
        .groupBy("band", "value", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
        .agg(F.collect_list(F.struct("piece", "shingles")).alias("members"))
        .where(F.size("members") > 1)
    )
    links = staging.save(buckets.select("members").mapInArrow(_verify, "a bigint, b bigint"))
    for stored in (distinct, sizes, shared, by_text, contents):
        staging.drop(stored)
    return links


def _equal_words(one: np.ndarray, other: np.ndarray) -> int:
    """How many words are equal from the start on."""
    size, at, step = min(len(one), len(other)), 0, 64
    while at < size:
        end = min(at + step, size)
        differ = one[at:end] != other[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, step * 4
    return size


def _follow(one: np.ndarray, other: np.ndarray) -> list[tuple[int, int, int]]:
    """Place in each text and length of the runs of equal words, from the start on, across words that differ."""
    runs, i, j = [], 0, 0
    while True:
        size = _equal_words(one[i:], other[j:])
        if size:
            runs.append((i, j, size))
        i, j = i + size, j + size
        width = SKIPPED_WORDS + SHINGLE_WORDS
        equal = one[i : i + width, None] == other[None, j : j + width]
        if min(equal.shape) < SHINGLE_WORDS:
            return runs
        rows, columns = equal.shape[0] - SHINGLE_WORDS + 1, equal.shape[1] - SHINGLE_WORDS + 1
        again = equal[:rows, :columns]
        for k in range(1, SHINGLE_WORDS):
            again = again & equal[k : k + rows, k : k + columns]
        places = np.flatnonzero(again)
        if not len(places):
            return runs
        down, right = np.divmod(places, columns)
        nearest = int((down + right).argmin())
        di, dj = int(down[nearest]), int(right[nearest])
        i, j = i + di, j + dj


def similar_stretches(runs: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """First word and end in each text of the longest stretches of `runs` that are similar enough.

    A run of n words has n - 4 shared shingles, and words that differ spoil
    four more in each text. The Jaccard similarity reaches its limit where the
    shared shingles outweigh the others by limit / (1 - limit).
    """
    if len(runs) == 1:
        i, j, size = runs[0]
        if size >= PASSAGE_WORDS:
            yield i, i + size, j, j + size
        return
    waiting = [np.array(runs, np.int64)]
    while waiting:
        part = waiting.pop()
        if not len(part):
            continue
        ends = part[:, :2] + part[:, 2:]
        apart = (part[1:, :2] - ends[:-1]).sum(axis=1) + 2 * (SHINGLE_WORDS - 1)
        cost = np.concatenate([[0], np.cumsum(apart)]) * SIMILARITY / (1 - SIMILARITY)
        shared = np.cumsum(np.maximum(part[:, 2] - SHINGLE_WORDS + 1, 0))
        before = np.concatenate([[0], shared[:-1]]) - cost
        best_later = np.maximum.accumulate((shared - cost)[::-1])[::-1]
        last = np.searchsorted(-best_later, -before + 1e-6, side="right") - 1
        sizes = ends[last, 0] - part[:, 0]
        first = int(sizes.argmax())
        if sizes[first] < PASSAGE_WORDS:
            continue
        stop = int(last[first])
        yield int(part[first, 0]), int(ends[stop, 0]), int(part[first, 1]), int(ends[stop, 1])
        waiting += [part[:first], part[stop + 1 :]]


def shared_stretches(one: np.ndarray, other: np.ndarray, seeds: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """The similar stretches of two texts around their shared seeds, given by their places in both."""
    reached = {}
    for i, j in sorted(seeds):
        if reached.get(j - i, 0) >= i + SEED_WORDS:
            continue
        size = _equal_words(one[i:], other[j:])
        if size < SEED_WORDS:
            continue
        back = _equal_words(one[:i][::-1], other[:j][::-1])
        if back + size < LEAST_RUN:
            reached[j - i] = i + size
            continue
        i, j = i - back, j - back
        earlier = [(i - a - n, j - b - n, n) for a, b, n in _follow(one[:i][::-1], other[:j][::-1])]
        runs = earlier[::-1] + [(i + a, j + b, n) for a, b, n in _follow(one[i:], other[j:])]
        for a, b, n in runs:
            reached[b - a] = max(reached.get(b - a, 0), a + n)
        yield from similar_stretches(runs)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted blocks of each text, as 32-bit hashes of their words."""
    schema = pa.schema([("source", pa.int64()), ("block", pa.int32()), ("words", pa.binary())])
    for batch in batches:
        found = []
        for source, text, blocks in zip(*(batch.column(n) for n in range(3))):
            # Never 0 or 1, which stand for words that were not read.
            words = (split_words(text.as_py())[0] >> np.uint64(32)).astype("<u4") | np.uint32(2)
            for block in blocks.as_py():
                row = words[block * BLOCK_WORDS : (block + 1) * BLOCK_WORDS]
                if len(row):
                    found.append({"source": source.as_py(), "block": block, "words": row.tobytes()})
        yield pa.RecordBatch.from_pylist(found, schema)


def _joined(blocks: list[dict], missing: int) -> tuple[int, np.ndarray]:
    """The first word of the first block, and all words from there on."""
    first = min(one["block"] for one in blocks)
    words = np.full((max(one["block"] for one in blocks) - first + 1) * BLOCK_WORDS, missing, np.uint32)
    for one in blocks:
        row, at = np.frombuffer(one["words"], "<u4"), (one["block"] - first) * BLOCK_WORDS
        words[at : at + len(row)] = row
    return first * BLOCK_WORDS, words


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each document that stand in the documents that hold its seeds first."""
    names = ["doc_id", "first_word", "end", "keeper", "kept_word", "kept_end"]
    schema = pa.schema([(name, pa.int64()) for name in names])
    for batch in batches:
        rows = []
        for doc_id, seeds, blocks in zip(*(batch.column(n).to_pylist() for n in range(3))):
            by_source, by_keeper, found = defaultdict(list), defaultdict(list), []
            for one in blocks:
                by_source[one["source"]].append(one)
            for one in seeds:
                by_keeper[one["keeper"]].append((one["first_word"], one["kept_word"]))
            start, words = _joined(by_source[doc_id], 0)
            for keeper, places in by_keeper.items():
                kept_start, kept = _joined(by_source[keeper], 1)
                for a, b, c, d in shared_stretches(words, kept, [(i - start, j - kept_start) for i, j in places]):
                    found.append((a + start, -b - start, keeper, c + kept_start, d + kept_start))
            reached = 0
            for first, end, *kept in sorted(found):
                if -end > reached:  # else it lies inside another stretch
                    reached = -end
                    rows.append((doc_id, first, -end, *kept))
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)


def _repeated_seeds(seeds: DataFrame, staging: Staging) -> DataFrame:
    """The seeds that several documents hold.

    Their hashes are stored before the seeds are searched for them, so the
    shuffles of the two steps need not lie on disk together.
    """
    common = seeds.groupBy("piece").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    common = staging.save(common.where(F.col("first") < F.col("last")).select("piece"))
    held = staging.save(seeds.select("doc_id", "first_word", "piece").join(common, "piece").select("doc_id", "first_word", "piece"))
    staging.drop(common)
    return held


def _shared_passages(texts: DataFrame, held: DataFrame, staging: Staging) -> DataFrame:
    """Passages around the shared seeds `held`, each compared with the first document that holds the seed.

    That document may hold no more than a short quote. Two seeds that together
    span a whole passage are therefore a seed as well: its first holder always
    shares enough words to be reported.
    """
    apart = PASSAGE_WORDS - SEED_WORDS
    ahead = Window.partitionBy("doc_id").orderBy("first_word").rangeBetween(apart, apart + REACH)
    pairs = held.withColumn("next", F.first(F.struct("piece", "first_word")).over(ahead)).where(F.col("next").isNotNull())
    spans = F.xxhash64("piece", "next.piece", F.col("next.first_word") - F.col("first_word"))
    keys = staging.save(held.unionByName(pairs.select("doc_id", "first_word", spans.alias("piece"))))
    holders = keys.groupBy("piece").agg(F.min(F.struct("doc_id", "first_word")).alias("kept"), F.max("doc_id").alias("last"))
    shared = holders.where(F.col("kept.doc_id") < F.col("last")).select(
        "piece", F.col("kept.doc_id").alias("keeper"), F.col("kept.first_word").alias("kept_word")
    )
    matches = staging.save(
        keys.join(shared, "piece")
        .where(F.col("doc_id") > F.col("keeper"))
        .select("doc_id", "first_word", "keeper", "kept_word")
        .distinct()
    )
    staging.drop(held)
    staging.drop(keys)

    def around(source: str, word: str) -> DataFrame:
        first = F.greatest(F.col(word) - MARGIN_WORDS, F.lit(0)) / BLOCK_WORDS
        last = (F.col(word) + SEED_WORDS + MARGIN_WORDS) / BLOCK_WORDS
        blocks = F.explode(F.sequence(F.floor(first).cast("int"), F.floor(last).cast("int")))
        return matches.select("doc_id", F.col(source).alias("source"), blocks.alias("block"))

    wanted = staging.save(around("doc_id", "first_word").unionByName(around("keeper", "kept_word")).distinct())
    by_text = staging.save(wanted.groupBy("source").agg(F.collect_set("block").alias("blocks")))
    blocks = staging.save(
        texts.withColumnRenamed("doc_id", "source")
        .join(by_text, "source")
        .select("source", "text", "blocks")
        .mapInArrow(_read_blocks, "source bigint, block int, words binary")
        .dropDuplicates(["source", "block"])
    )
    contents = wanted.join(blocks, ["source", "block"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("source", "block", "words")).alias("blocks")
    )
    places = matches.groupBy("doc_id").agg(F.collect_set(F.struct("keeper", "first_word", "kept_word")).alias("seeds"))
    stretches = staging.save(
        places.join(contents, "doc_id")
        .select("doc_id", "seeds", "blocks")
        .mapInArrow(_align, "doc_id bigint, first_word bigint, end bigint, keeper bigint, kept_word bigint, kept_end bigint")
    )
    for stored in (matches, wanted, by_text, blocks):
        staging.drop(stored)
    # Stretches of a keeper that overlap are one passage.
    kept = ["keeper", "kept_word", "kept_end"]
    in_order = Window.partitionBy("keeper").orderBy("kept_word", "kept_end")
    reached = F.max("kept_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached > F.col("kept_word"), None).otherwise(F.col("kept_word"))
    passages = staging.save(
        stretches.select(*kept).distinct()
        .withColumn("opens", opens)
        .withColumn("passage_word", F.last("opens", ignorenulls=True).over(in_order))
        .select(*kept, "passage_word", F.xxhash64("keeper", "passage_word").alias("passage_id"))
    )
    copies = stretches.join(passages, kept).select(
        "doc_id", "first_word", F.col("end"), "passage_id", F.col("keeper").alias("first_doc_id")
    )
    originals = passages.groupBy("keeper", "passage_word", "passage_id").agg(F.max("kept_end").alias("end")).select(
        F.col("keeper").alias("doc_id"), F.col("passage_word").alias("first_word"), "end", "passage_id", F.col("keeper").alias("first_doc_id")
    )
    return copies.unionByName(originals).select(
        "doc_id",
        F.col("first_word").cast("int").alias("first_word"),
        (F.col("end") - F.col("first_word")).cast("int").alias("n_words"),
        "passage_id",
        "first_doc_id",
    )


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and passage that another document holds too, or nearly so.

    Columns: `doc_id`, `first_word` (from 0), `n_words`, `passage_id` (equal
    for all copies of a passage), `first_doc_id` (the document that keeps it)
    and `removed`, false there and true elsewhere. Words are compared without
    case and ASCII signs. Passages of a document may overlap, and a document
    can keep one passage and hold a copy of another in the same place; of all
    copies that are similar, one is never removed.

    What stands in one document only, however often, is no repeat. Null, empty
    and short texts have no passages; rows with a null id are left out, and
    repeated rows count as one document.
    """
    staging = Staging(docs.sparkSession, "passages")
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text")
    )
    pieces = staging.save(
        texts.mapInArrow(_cut, "doc_id bigint, first_word int, n_words int, piece bigint, bands array<bigint>")
    )
    held = _repeated_seeds(pieces.where(F.col("bands").isNull()), staging)
    paragraphs = staging.save(pieces.where(F.col("bands").isNotNull()))
    staging.drop(pieces)
    links = _similar_paragraphs(texts, paragraphs, staging)
    classes = connected_components(links, staging).withColumnRenamed("node", "piece")
    columns = ["doc_id", "first_word", "n_words"]
    placed = paragraphs.join(classes, "piece", "left").select(*columns, F.coalesce("component", "piece").alias("passage_id"))
    holders = placed.groupBy("passage_id").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
    repeated = staging.save(holders.where(F.col("first_doc_id") < F.col("last_doc_id")).drop("last_doc_id"))
    found = placed.join(repeated, "passage_id").select(*columns, "passage_id", "first_doc_id")
    found = found.unionByName(_shared_passages(texts, held, staging)).distinct()
    return found.withColumn("removed", F.col("doc_id") > F.col("first_doc_id"))


def repeated_passages_job(spark, tables_dir: str) -> DataFrame:
    """Find the passages that several documents share."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
