"""Byte-level BPE through sentencepiece, from a vocabulary of ranked byte strings.

A ranked vocabulary is written out as a sentencepiece BPE model: each byte
string becomes a piece of printable characters, one for each byte, scored by
its negative rank, so that the merge of lowest rank always comes first. Texts
are cut into pre-tokens, each is encoded on its own, and ids are decoded by
mapping the pieces' characters back to bytes.
"""

import base64
import hashlib
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Contractions, letters, digits and signs, each with one space before, then white space.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pre-tokens remembered by a Python worker; it forgets them all beyond that.
REMEMBERED = 200_000

UNKNOWN = "<unk>"


def byte_characters() -> list[str]:
    """A printable character for each byte; the printable Latin-1 bytes stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte) if byte in printable else chr(next(others)) for byte in range(256)]


CHARACTERS = dict(enumerate(byte_characters()))
BYTES = {ord(character): byte for byte, character in CHARACTERS.items()}


def read_ranks(path: str) -> list[bytes]:
    """Byte strings in order of rank, from lines of a base64 string and its rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[rank] for rank in range(len(ranks))]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _message(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


def _piece(text: str, score: float, kind: int) -> bytes:
    return _message(1, _message(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, kind))


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks of `tokens`.

    The one id after the last rank is the unknown piece, which sentencepiece
    asks for and no text ever yields. Normalisation leaves a text as it is.
    """
    normal, unknown, bpe = 1, 2, 2
    pieces = [_piece(token.decode("latin-1").translate(CHARACTERS), -rank, normal) for rank, token in enumerate(tokens)]
    absent = (1 << 64) - 1  # -1: the model has no such piece
    trainer = _number(3, bpe) + _number(4, len(tokens) + 1) + _number(40, len(tokens))
    trainer += b"".join(_number(field, absent) for field in (41, 42, 43))
    normalizer = _message(1, b"identity") + b"".join(_number(field, 0) for field in (3, 4, 5))
    return b"".join([*pieces, _piece(UNKNOWN, 0.0, unknown), _message(2, trainer), _message(3, normalizer)])


class ByteBpe:
    """Encodes and decodes texts with a model made by `sentencepiece_model`."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(PRE_TOKENS).findall
        self.known: dict[str, bytes] = {}
        vocabulary = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size() - 1))
        self.token_bytes = [bytes(map(BYTES.__getitem__, map(ord, piece))) for piece in vocabulary]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        tokens = self.split(text)
        new = list(set(tokens).difference(self.known))
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = list(set(tokens))
            mapped = [token.encode().decode("latin-1").translate(CHARACTERS) for token in new]
            ids = self.pieces.encode(mapped, num_threads=1)
            self.known.update(zip(new, (struct.pack(f"<{len(one)}I", *one) for one in ids)))
        return b"".join(map(self.known.__getitem__, tokens))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=1)
def coder(model: bytes) -> ByteBpe:
    """One coder for each Python worker, kept from task to task."""
    return ByteBpe(model)


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: `doc_id` and `token_ids`, little-endian unsigned 32-bit integers.

    `vocabulary` is a file of base64 byte strings and ranks. Null and empty
    texts have no ids; repeated rows and rows with a null id are encoded like
    any other. Strings of special tokens are ordinary text.
    """
    model = docs.sparkSession.sparkContext.broadcast(sentencepiece_model(read_ranks(vocabulary)))

    @F.arrow_udf("binary")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = coder(model.value).encode
        for batch in batches:
            yield pa.array([encode(text.as_py() or "") for text in batch], pa.binary())

    return docs.select(F.col(id_column).alias("doc_id"), ids_of(F.col(text_column)).alias("token_ids"))


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds `decoded`, the bytes that `token_ids` stand for, to the result of `encode_texts`."""
    model = encoded.sparkSession.sparkContext.broadcast(sentencepiece_model(read_ranks(vocabulary)))

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = coder(model.value).decode
        for batch in batches:
            yield pa.array([decode(np.frombuffer(ids.as_py() or b"", "<u4").tolist()) for ids in batch], pa.binary())

    return encoded.withColumn("decoded", bytes_of("token_ids"))


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and `token_ids`.

    Encodes each text, decodes the ids again and returns digests of both, so
    that an encoding can be compared without moving it.
    """
    model = docs.sparkSession.sparkContext.broadcast(sentencepiece_model(read_ranks(vocabulary)))

    # One function for both ways, so that a task needs one Python worker and one vocabulary.
    @F.arrow_udf("struct<token_ids: binary, decoded_sha256: string>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = coder(model.value)
        for batch in batches:
            ids = [bpe.encode(text.as_py() or "") for text in batch]
            digests = [hashlib.sha256(bpe.decode(np.frombuffer(one, "<u4").tolist())).hexdigest() for one in ids]
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(digests, pa.string())], ["token_ids", "decoded_sha256"]
            )

    both = docs.select("doc_id", round_trip(F.col("text")).alias("both"))
    return both.select(
        "doc_id",
        F.expr("octet_length(both.token_ids) div 4").alias("n_tokens"),
        F.sha2("both.token_ids", 256).alias("ids_sha256"),
        "both.decoded_sha256",
        "both.token_ids",
    )


def vocabulary_path(folder: str | None = None) -> str:
    """The ranked byte vocabulary in a tokenizer folder, TOKENIZER_DIR by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_bpe_job(spark, tables_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encoding_digests(docs, vocabulary_path()).drop("token_ids")
