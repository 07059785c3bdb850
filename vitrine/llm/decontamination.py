"""Finding benchmark items inside documents.

A document is compared with an item through windows of the item's own length.
Only windows that share a word shingle with the item can resemble it, so only
those are fingerprinted. Blocks of fingerprint bits lead to every item within
the search radius, and the exact weighted similarity of the shingles decides.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Shingle sets this similar differ in about 10 of 64 bits; hardly any pair reaches 20.
SEARCH_BITS = 20

# Items searched for in one pass over the documents, as text bytes; more take more passes.
PASS_BYTES = 32 << 20

# ASCII signs and control characters separate words.
SEPARATORS = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256))

MATCHES = pa.list_(
    pa.struct(
        [("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())]
    )
)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, ignoring case and ASCII signs."""
    words = (text or "").lower().encode().translate(SEPARATORS).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` words."""
    hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for offset in range(width if len(hashes) else 0):
        hashes = (hashes + words[offset : offset + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def fingerprint(shingles: np.ndarray) -> np.uint64:
    """SimHash of shingle hashes, repeats included."""
    ones = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(shingles)).view(np.uint64)[0]


def weighted_similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Shared shingles over all shingles, each weighing as often as it occurs."""
    left, right = Counter(one.tolist()), Counter(other.tolist())
    return (left & right).total() / (left | right).total()


class Items:
    """Benchmark items, findable by a shingle and by fingerprint."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        words = [word_hashes(text) for text in texts]
        self.ids = [item_id for item_id, hashes in zip(ids, words) if len(hashes)]
        words = [hashes for hashes in words if len(hashes)]
        self.sizes = [len(hashes) for hashes in words]
        self.widths = [min(SHINGLE_WORDS, size) for size in self.sizes]
        self.shingles = [shingle_hashes(hashes, width) for hashes, width in zip(words, self.widths)]
        self.fingerprints = np.array([fingerprint(shingles) for shingles in self.shingles], np.uint64)
        # By width: where each shingle occurs, and a small table that most other shingles miss.
        self.places = {width: defaultdict(list) for width in sorted(set(self.widths))}
        self.seen = {width: np.zeros(1 << 20, bool) for width in self.places}
        for item, (shingles, width) in enumerate(zip(self.shingles, self.widths)):
            self.seen[width][shingles >> np.uint64(44)] = True
            for offset, shingle in enumerate(shingles.tolist()):
                self.places[width][shingle].append((item, offset))
        # With one block more than bits may differ, one block at least is equal.
        edges = np.linspace(0, 64, SEARCH_BITS + 2).round().astype(int).tolist()
        self.blocks = [(np.uint64(low), np.uint64((1 << high - low) - 1)) for low, high in zip(edges, edges[1:])]
        self.by_block = defaultdict(set)
        for item, value in enumerate(self.fingerprints):
            for block, (shift, mask) in enumerate(self.blocks):
                self.by_block[block, int(value >> shift & mask)].add(item)

    def near(self, value: np.uint64) -> list[int]:
        """All items whose fingerprint is within SEARCH_BITS of `value`."""
        keys = ((block, int(value >> shift & mask)) for block, (shift, mask) in enumerate(self.blocks))
        items = np.array(sorted(set().union(*(self.by_block.get(key, ()) for key in keys))), np.int64)
        return items[np.bitwise_count(self.fingerprints[items] ^ value) <= SEARCH_BITS].tolist()

    def windows(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """First word, size and shingle width of each window that may hold an item."""
        found = set()
        for width, places in self.places.items():
            shingles = shingle_hashes(words, width)
            for at in np.flatnonzero(self.seen[width][shingles >> np.uint64(44)]).tolist():
                for item, offset in places.get(int(shingles[at]), ()):
                    size = min(self.sizes[item], len(words))
                    found.add((min(max(at - offset, 0), len(words) - size), size, width))
        yield from sorted(found)

    def matches(self, text: str | None) -> list[dict]:
        """The items that a text holds, each at the window most like it."""
        words = word_hashes(text)
        best = {}
        for first, size, width in self.windows(words):
            shingles = shingle_hashes(words[first : first + size], width)
            for item in self.near(fingerprint(shingles)):
                if self.widths[item] != width:
                    continue
                similarity = weighted_similarity(shingles, self.shingles[item])
                if similarity >= SIMILARITY and similarity > best.get(item, (0.0,))[0]:
                    best[item] = similarity, first, size
        return [
            {"item_id": self.ids[item], "first_word": first, "n_words": size, "similarity": similarity}
            for item, (similarity, first, size) in sorted(best.items())
        ]


@lru_cache(maxsize=1)
def _items(ids: tuple, texts: tuple) -> Items:
    return Items(list(ids), list(texts))


def _passes(benchmark: DataFrame) -> Iterator[tuple[tuple, tuple]]:
    """The benchmark's items, in parts small enough to send to every task."""
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // PASS_BYTES + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).distinct().orderBy("item_id", "text").toArrow()
        yield tuple(rows["item_id"].to_pylist()), tuple(rows["text"].to_pylist())


def _finder(shared):
    """A function column of the items, out of one broadcast part, that a text holds."""

    @F.arrow_udf("array<struct<item_id: bigint, first_word: bigint, n_words: bigint, similarity: double>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = _items(*shared.value)
        for batch in batches:
            yield pa.array([items.matches(text.as_py()) for text in batch], MATCHES)

    return find


def matches_in(texts, benchmark: DataFrame):
    """A column of all benchmark items found in a text column."""
    context = benchmark.sparkSession.sparkContext
    return F.concat(*[_finder(context.broadcast(part))(texts) for part in _passes(benchmark)])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it holds.

    Columns: `doc_id`, `item_id`, `first_word` (from 0), `n_words`, `similarity`.
    Documents that hold no item have no row. Null and empty texts and items
    match nothing; an item of fewer than five words counts as one shingle.
    Repeated documents are reported as often as they occur, repeated items
    once. Other columns of either table are ignored.
    """
    found = F.explode(matches_in(F.col("text"), benchmark))
    return docs.select("doc_id", found.alias("match")).select("doc_id", "match.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return docs.where(F.size(matches_in(F.col("text"), benchmark)) == 0)


def benchmark_matches_job(spark, tables_dir: str) -> DataFrame:
    """Find the documents that hold items of the benchmark."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return benchmark_matches(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
