"""Token-id files: concatenated ids with compressed document boundaries.

A token table holds blocks of consecutive documents in ascending id order. A
block has one array of 16-bit (or 32-bit) token ids and, instead of a table of
64-bit offsets, two Elias-Fano sequences: where each document ends and which
id it has. They take about two bits for each document more than the bits that
tell neighbours apart, and any entry can be read without unpacking the others.
"""

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm.byte_bpe import CHARACTERS
from vitrine.session import work_dir

# A block is closed once it holds this many ids; a document is never cut.
BLOCK_TOKENS = 1_000_000

# Every so many set bits, the position of one is stored, from which select starts.
SELECT_STEP = 256

# Words remembered by a Python worker; it forgets them all beyond that.
REMEMBERED = 1_000_000

# Lower-case Latin letters with at most one point or comma after them.
PLAIN_WORD = re.compile("([a-zß-öø-ÿ]+)([.,]?)").fullmatch

BLOCK_SCHEMA = (
    "part int, block int, first_token bigint, n_docs int, n_null_ids int, n_tokens bigint, "
    "id_bytes int, ids binary, ends binary, doc_ids binary"
)


def elias_fano(values: np.ndarray) -> bytes:
    """A non-decreasing array of integers in near-minimal space."""
    n = len(values)
    if not n:
        return struct.pack("<qqBQ", 0, 0, 0, 0)
    least = int(values[0])
    gaps = values.astype(np.int64).view(np.uint64) - np.uint64(least % (1 << 64))
    low_bits = max(0, (int(gaps[-1]) // n).bit_length() - 1)
    low = (gaps[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    ones = (gaps >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1, np.uint8)
    high[ones] = 1
    packed_low = np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes()
    samples = ones[::SELECT_STEP].astype("<u4").tobytes()
    head = struct.pack("<qqBQ", n, least, low_bits, len(packed_low))
    return head + packed_low + samples + np.packbits(high, bitorder="little").tobytes()


class EliasFano:
    """Reads what `elias_fano` wrote: one entry with `select`, or all with `values`."""

    def __init__(self, data: bytes):
        self.n, self.least, self.low_bits, size = struct.unpack_from("<qqBQ", data)
        at = struct.calcsize("<qqBQ")
        n_samples = -(-self.n // SELECT_STEP)
        self.low = np.frombuffer(data, np.uint8, size, at)
        self.samples = np.frombuffer(data, "<u4", n_samples, at + size)
        self.high = np.frombuffer(data, np.uint8, offset=at + size + 4 * n_samples)

    def select(self, index: int) -> int:
        """Entry `index`, read from the stored sample before it."""
        sample, skipped = divmod(index, SELECT_STEP)
        start = int(self.samples[sample])
        bits, at = np.unpackbits(self.high[start // 8 : start // 8 + 64], bitorder="little"), start // 8
        ones = np.flatnonzero(bits[start % 8 :]) + start
        while len(ones) <= skipped:  # further on where the entries lie far apart
            at += 64
            more = np.unpackbits(self.high[at : at + 64], bitorder="little")
            ones = np.concatenate([ones, np.flatnonzero(more) + 8 * at])
        first = index * self.low_bits
        low_bytes = self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes()
        low = int.from_bytes(low_bytes, "little") >> first % 8 & (1 << self.low_bits) - 1
        return self.least + ((int(ones[skipped]) - index) << self.low_bits | low)

    def values(self) -> np.ndarray:
        """All entries as 64-bit integers."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        bits = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        gaps = (ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits) | low
        return (gaps + np.uint64(self.least % (1 << 64))).view(np.int64)


class WordEncoder:
    """Encodes texts word by word with a tokenizer of lower-case words and remembers words.

    The tokenizer drops white space and no token spans it, so the ids of a
    text are those of its words between blanks and line ends, in order. Most
    new words are plain letters, which go straight to the tokenizer's model;
    its normalisation and splitting would leave them as they are.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.type).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        known, others = self.known, []
        for word in words:
            plain = PLAIN_WORD(word.lower()) if "İ" not in word else None
            if not plain:
                others.append(word)
                continue
            letters, sign = plain.groups()
            if letters not in known:
                mapped = letters if letters.isascii() else letters.encode().decode("latin-1").translate(CHARACTERS)
                known[letters] = self._pack([token.id for token in self.model.tokenize(mapped)])
            if sign and sign not in known:
                known[sign] = self._pack(self.tokenizer.encode(sign, add_special_tokens=False).ids)
            known[word] = known[letters] + known[sign] if sign else known[letters]
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        known.update((word, self._pack(one.ids)) for word, one in zip(others, encoded))

    def encode(self, text: str) -> bytes:
        """The ids of a text, packed as `type`."""
        if "<|" in text:  # perhaps a special token, which the tokenizer looks for before it ignores case
            return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if text.isascii():
            text = text.lower()  # the tokenizer ignores case; fewer words to remember
        words = text.replace("\n", " ").split(" ")
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = list(set(words))
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def _block(part: int, number: int, first_token: int, doc_ids: list, texts: list[bytes], kind: np.dtype) -> dict:
    nulls = sum(doc_id is None for doc_id in doc_ids)
    ends = np.cumsum([len(text) // kind.itemsize for text in texts], dtype=np.int64)
    return {
        "part": part, "block": number, "first_token": first_token, "n_docs": len(texts), "n_null_ids": nulls,
        "n_tokens": int(ends[-1]), "id_bytes": kind.itemsize, "ids": b"".join(texts), "ends": elias_fano(ends),
        "doc_ids": elias_fano(np.array(doc_ids[nulls:], np.int64)),
    }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every text, append `end_id` and store the ids at `path` in ascending document order.

    Null and empty texts are stored as the end id alone. Rows with a null id
    come first; repeated ids are stored as often as they occur.
    """
    with open(tokenizer_file, encoding="utf-8") as definition:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(definition.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json.value)
        end = np.array([end_id], encoder.type).tobytes()
        part = TaskContext.get().partitionId()
        number = first_token = size = 0
        doc_ids, texts = [], []
        schema = pa.schema(
            [("part", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("n_docs", pa.int32()),
             ("n_null_ids", pa.int32()), ("n_tokens", pa.int64()), ("id_bytes", pa.int32()), ("ids", pa.binary()),
             ("ends", pa.binary()), ("doc_ids", pa.binary())]
        )
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text.as_py() or "") + end)
                size += len(texts[-1]) // encoder.type.itemsize
                if size >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_pylist([_block(part, number, first_token, doc_ids, texts, encoder.type)], schema)
                    number, first_token, size, doc_ids, texts = number + 1, first_token + size, 0, [], []
        if texts:
            yield pa.RecordBatch.from_pylist([_block(part, number, first_token, doc_ids, texts, encoder.type)], schema)

    (
        docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(pack, BLOCK_SCHEMA)
        .write.parquet(path)
    )


def read_token_files(spark, path: str) -> DataFrame:
    """One row per stored document: `doc_id`, `start`, `n_tokens` and `token_ids`.

    start counts the ids of all documents before it; token_ids are
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    # One row for each writing task, so a single ordered window over them stays small.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    placed = blocks.join(F.broadcast(starts), "part").withColumn("first_token", F.expr("first_token + part_start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ends = EliasFano(block["ends"]).values()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}")
                doc_ids = [None] * block["n_null_ids"] + EliasFano(block["doc_ids"]).values().tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()),
                        pa.array(starts + block["first_token"], pa.int64()),
                        pa.array(ends - starts, pa.int64()),
                        pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "token_ids"],
                )

    columns = ["first_token", "id_bytes", "ids", "ends", "doc_ids", "n_null_ids"]
    return placed.select(*columns).mapInArrow(unpack, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary")


def token_file_digests(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the token files, read them back and describe each document's ids by a checksum.

    Columns: `doc_id`, `start`, `n_tokens`, `ids_crc32`.
    """
    write_token_files(docs, path, tokenizer_file, end_id)
    stored = read_token_files(docs.sparkSession, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def token_files_job(spark, tables_dir: str) -> DataFrame:
    """Store the token ids of every document, each followed by the end id 2."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_file_digests(docs, work_dir(spark, "tokens"), tokenizer_file, end_id=2)
