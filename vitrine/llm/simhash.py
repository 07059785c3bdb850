"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Every text gets a 64-bit fingerprint. Fingerprints are first dealt out by
blocks of equal bits: cut into `max_bits + 2` blocks, two fingerprints within
`max_bits` of each other agree in two whole blocks at least, so one shard for
each pair of blocks and their value loses no pair. Inside a shard a vantage
point orders the members by their distance from it; the triangle inequality
then leaves only a narrow band of shells to compare with each member.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.sources.staging import Staging

# Most fingerprints of one shard that meet in a task; larger shards are split.
SHARD_SIZE = 20_000

# Shingles hashed at a time, which bounds the memory a very long text takes.
SHINGLE_BLOCK = 65_536

HASH_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer; 0 without words.

    Words are runs of non-space characters, A-Z lower-cased. A shorter text is
    one shingle. A bit is set when more than half of the shingle hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(len(words) - shingle_words, 0) + 1].tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLE_BLOCK):
        spans = zip(starts[at : at + SHINGLE_BLOCK], ends[at : at + SHINGLE_BLOCK])
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in spans], np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(texts, shingle_words: int):
    """The column of fingerprints of a text column."""

    @F.arrow_udf("bigint")
    def simhash_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text_fingerprint(text.as_py(), shingle_words) for text in batch], pa.int64())

    return simhash_of(texts)


def block_masks(max_bits: int) -> list[int]:
    """Masks over two of `max_bits + 2` blocks; close fingerprints agree under one of them."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [one | other for one, other in combinations(blocks, 2)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def spanning_links(points: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all points within `max_bits` of each other, directly or by steps.

    The first point is the vantage point. A point at distance d from it can
    only be near points at distances d - max_bits to d + max_bits, so only
    that band is searched. Points already reached are not compared again.
    """
    shells = np.bitwise_count(points ^ points[0]).astype(np.int64)
    order = np.argsort(shells, kind="stable")
    points, nodes, shells = points[order], nodes[order], shells[order]
    bounds = np.searchsorted(shells, np.arange(-max_bits, 66 + max_bits))
    waiting = np.ones(len(points), bool)
    near_from, near_to = [], []
    for seed in range(len(points)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached = [seed]
        while reached:
            at = reached.pop()
            low, high = bounds[shells[at]], bounds[shells[at] + 2 * max_bits + 1]
            band = np.flatnonzero(waiting[low:high]) + low
            near = band[np.bitwise_count(points[band] ^ points[at]) <= max_bits]
            if len(near):
                waiting[near] = False
                reached.extend(near.tolist())
                near_from.append(np.full(len(near), nodes[at]))
                near_to.append(nodes[near])
    if not near_from:
        return nodes[:0], nodes[:0]
    return np.concatenate(near_from), np.concatenate(near_to)


def _links_of_shards(max_bits: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch.column(0)
            edges = shards.offsets.to_numpy()
            points = shards.values.field("fp").to_numpy(zero_copy_only=False).view(np.uint64)
            nodes = shards.values.field("node").to_numpy(zero_copy_only=False)
            starts, sizes = edges[:-1], np.diff(edges)
            pairs = starts[sizes == 2]
            close = pairs[np.bitwise_count(points[pairs] ^ points[pairs + 1]) <= max_bits]
            found = [(nodes[close], nodes[close + 1])]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                found.append(spanning_links(points[start : start + size], nodes[start : start + size], max_bits))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([pair[side] for pair in found])) for side in (0, 1)], names=["a", "b"]
            )

    return find


def near_fingerprint_links(points: DataFrame, max_bits: int, staging: Staging) -> DataFrame:
    """Links `a`, `b` between the nodes of distinct fingerprints (`fp`, `node`) within `max_bits`.

    The links connect exactly what all close pairs would connect. A shard of
    more than SHARD_SIZE members is cut into parts, and each pair of parts
    meets in a task of its own.
    """
    keys = [
        F.struct(F.lit(table).alias("block"), F.col("fp").bitwiseAND(F.lit(mask).cast("bigint")).alias("value"))
        for table, mask in enumerate(block_masks(max_bits))
    ]
    members = points.select("fp", "node", F.explode(F.array(*keys)).alias("key")).select("fp", "node", "key.*")
    # At most one row for every SHARD_SIZE members. Stored, its size is known and decides how it is joined.
    large = staging.save(
        members.groupBy("block", "value")
        .agg(F.ceil(F.count("*") / SHARD_SIZE).cast("int").alias("parts"))
        .where(F.col("parts") > 1)
    )
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts") > 1, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.lit(0))))
    split = (
        members.join(large, ["block", "value"], "left")
        .withColumn("part", F.coalesce(part, F.lit(0)))
        .withColumn("other", other)
    )
    shards = (
        split.groupBy("block", "value", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
        .agg(F.collect_list(F.struct("fp", "node")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )
    return shards.mapInArrow(_links_of_shards(max_bits), "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: `doc_id`, `fingerprint` (16 hex digits), `component_id`.

    Documents whose fingerprints differ in at most `max_bits` bits are linked;
    component_id is the smallest id reachable over links, the document's own
    included. A null or empty text has fingerprint zero and links like any
    other. Repeated rows stay. A row with a null id links nothing; it gets the
    component of its fingerprint, or null if no other row has that fingerprint.
    Other columns of `docs` are ignored.
    """
    staging = Staging(docs.sparkSession, "simhash")
    marked = staging.save(
        docs.select(F.col(id_column).alias("doc_id"), fingerprints(F.col(text_column), shingle_words).alias("fp"))
    )
    points = staging.save(marked.groupBy("fp").agg(F.min("doc_id").cast("bigint").alias("node")))
    links = near_fingerprint_links(points.where(F.col("node").isNotNull()), max_bits, staging)
    components = connected_components(links, staging)
    classes = points.join(components, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return marked.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates_job(spark, tables_dir: str) -> DataFrame:
    """Group the documents that are near copies of each other."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
