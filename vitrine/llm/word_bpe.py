"""BPE encoding in one pass over a word, without replaying its merges.

Of all tokens that end a prefix of a word, exactly one is the last token of
that prefix's encoding: the one that can follow the last token of the shorter
prefix before it. An automaton finds the tokens that end at each character, a
test of two neighbours picks the right one, and the stored last tokens lead
back from the end of the word to its ids. The time grows with the length of
the word, also for words of millions of characters.
"""

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Words, and pairs of neighbours, that a Python worker remembers; it forgets them all beyond that.
REMEMBERED = 500_000

# The last character of a word is another symbol than the same character inside it.
WORD_END = 0x1000

# Ids in memory are 32-bit integers.
ID_TYPE, ID_CODE = "array<int>", "i"

# ASCII letters with signs behind them, which form two words at most.
PLAIN_PIECE = re.compile("([a-z]+)([.,;:!?]*)").fullmatch


class MergeTable:
    """Tokens with the merge that makes each, and the test whether two can stand side by side."""

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        self.made_by = {}
        self.parts = {}
        for number, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            token = vocabulary[left + right]
            self.made_by[vocabulary[left], vocabulary[right]] = number, token
            self.parts[token] = number, vocabulary[left], vocabulary[right]
        self.symbols = {token: self._symbols(text, suffix) for text, token in vocabulary.items()}
        self.known = {}

    @staticmethod
    def _symbols(text: str, suffix: str) -> str:
        if not suffix or not text.endswith(suffix) or text == suffix:
            return text
        text = text.removesuffix(suffix)
        return text[:-1] + chr(ord(text[-1]) + WORD_END)

    def _stay_apart(self, left: int, right: int, due: int) -> bool:
        """True when no merge across the border comes before number `due`, nor before any that made the two tokens.

        Their merges are undone, the latest first.
        """
        while True:
            crossing = self.made_by.get((left, right))
            if crossing and crossing[0] < due:
                return False
            left_merge, right_merge = self.parts.get(left), self.parts.get(right)
            if not left_merge and not right_merge:
                return True
            if not right_merge or left_merge and left_merge[0] > right_merge[0]:
                # Of equal merges the first in the text comes first: this one, before one at the border.
                due, left = left_merge[0], left_merge[2]
            else:
                due, right = right_merge[0] + 1, right_merge[1]

    def can_follow(self, left: int, right: int) -> bool:
        """True when the encoding of both tokens' text together is these two tokens; remembered in `known`."""
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        answer = self.known[left, right] = self._stay_apart(left, right, len(self.parts) + 1)
        return answer

    def is_reachable(self, token: int) -> bool:
        """True when the encoding of the token's own text is the token."""
        if token not in self.parts:
            return len(self.symbols[token]) == 1
        number, left, right = self.parts[token]
        return self._stay_apart(left, right, number)


class WordBpe:
    """Encodes and decodes texts by a tokenizer definition of the byte-level BPE kind.

    The definition's own rules normalise a text and cut it into words; white
    space must end a word and belong to none. Ids decode to their tokens,
    joined by blanks, which is what a definition without a decoder asks for.
    """

    def __init__(self, definition: str):
        content = json.loads(definition)
        model = content["model"]
        unsupported = [name for name in ("dropout", "unk_token", "continuing_subword_prefix", "ignore_merges") if model.get(name)]
        if model["type"] != "BPE" or unsupported or content["decoder"] or not content["normalizer"]:
            raise ValueError("only plain BPE with a normaliser and without a decoder can be used")
        self.rules = Tokenizer.from_str(definition)
        self.suffix = model.get("end_of_word_suffix") or ""
        self.merges = MergeTable(model["vocab"], model["merges"], self.suffix)
        self.automaton = ahocorasick.Automaton()
        for token, symbols in self.merges.symbols.items():
            if self.merges.is_reachable(token):
                self.automaton.add_word(symbols, (token, len(symbols)))
        self.automaton.make_automaton()
        self.special = {one["content"]: one["id"] for one in content["added_tokens"]}
        self.cut = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        size = max([*model["vocab"].values(), *self.special.values()]) + 1
        self.texts = [""] * size
        for text, token in [*model["vocab"].items(), *self.special.items()]:
            self.texts[token] = text
        self.plain = self._is_plain()
        # Ids are kept as packed bytes, which Python's garbage collector need not visit.
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def _is_plain(self) -> bool:
        """True when case is ignored and ASCII letters are one word, the signs behind them another."""
        return all(self._words(word) == ["word", ".,;:!?"] for word in ("word.,;:!?", "WORD.,;:!?"))

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))]

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, given in the printable characters of its bytes."""
        if not word:
            return []
        if self.suffix:
            word = word[:-1] + chr(ord(word[-1]) + WORD_END)
        last: list[int | None] = [None] * (len(word) + 1)
        sizes = [0] * (len(word) + 1)
        tested, can_follow = self.merges.known.get, self.merges.can_follow
        for end, (token, size) in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                before = last[end - size]
                if before is not None:
                    fits = tested((before, token))
                    if fits is None:
                        fits = can_follow(before, token)
                else:
                    fits = end == size
                if fits:
                    last[end], sizes[end] = token, size
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at -= sizes[at]
        return ids[::-1]

    def _encode_words(self, words: Iterable[str]) -> bytes:
        ids, known = b"", self.known_words
        for word in words:
            found = known.get(word)
            if found is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                found = known[word] = array(ID_CODE, self.encode_word(word)).tobytes()
            ids += found
        return ids

    def _encode_piece(self, piece: str) -> bytes:
        """The ids of text without blanks, which may hold several words and special tokens."""
        plain = self.plain and PLAIN_PIECE(piece)
        if plain:
            return self._encode_words(plain.groups())
        ids, at = b"", 0
        for special in self.cut.finditer(piece):
            ids += self._encode_words(self._words(piece[at : special.start()]))
            ids += array(ID_CODE, [self.special[special.group()]]).tobytes()
            at = special.end()
        return ids + self._encode_words(self._words(piece[at:]))

    def encode(self, text: str) -> list[int]:
        """The ids of a text; strings of special tokens become their ids."""
        lowered = text.lower() if self.plain and text.isascii() else text
        if not self.cut.search(lowered):  # lower case must not make a special token
            text = lowered  # fewer words to remember
        pieces = text.replace("\n", " ").split(" ")
        known = self.known
        new = set(pieces).difference(known)
        if new:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = set(pieces)
            known.update((piece, self._encode_piece(piece)) for piece in new)
        return array(ID_CODE, b"".join(map(known.__getitem__, pieces))).tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of the ids, special ones included, joined by blanks."""
        return " ".join(map(self.texts.__getitem__, ids))


@lru_cache(maxsize=1)
def word_coder(definition: str) -> WordBpe:
    """One coder for each Python worker, kept from task to task."""
    return WordBpe(definition)


def _shared_definition(df: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as definition:
        return df.sparkSession.sparkContext.broadcast(definition.read())


def encode_words(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: `doc_id` and `token_ids`, the ids of its whole text.

    Null and empty texts, and those of white space alone, have no ids.
    Repeated rows and rows with a null id are encoded like any other; other
    columns are ignored. A text of any length is encoded whole.
    """
    definition = _shared_definition(docs, tokenizer_file)

    @F.arrow_udf(ID_TYPE)
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = word_coder(definition.value)
        for batch in batches:
            yield pa.array([coder.encode(text.as_py() or "") for text in batch], pa.list_(pa.int32()))

    return docs.select(F.col(id_column).alias("doc_id"), ids_of(F.col(text_column)).alias("token_ids"))


def decode_words(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds `decoded`, the text that `token_ids` stand for, to the result of `encode_words`; null ids give an empty text."""
    definition = _shared_definition(encoded, tokenizer_file)

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = word_coder(definition.value)
        for batch in batches:
            yield pa.array([coder.decode(ids.as_py() or ()) for ids in batch], pa.string())

    return encoded.withColumn("decoded", text_of("token_ids"))


def word_encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per document: `doc_id`, `n_tokens`, `ids_sha256` (of the ids as text) and `decoded_sha256`.

    Encodes each text and decodes its ids again. Both happen in one Python
    worker, so that ids and texts don't travel between processes.
    """
    definition = _shared_definition(docs, tokenizer_file)

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = word_coder(definition.value)
        numbers = list(map(str, range(len(coder.texts))))
        for batch in batches:
            sizes, ids_digests, text_digests = [], [], []
            for text in batch:
                ids = coder.encode(text.as_py() or "")
                sizes.append(len(ids))
                ids_digests.append(sha256(" ".join(map(numbers.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(sha256(coder.decode(ids).encode()).hexdigest())
            columns = [pa.array(sizes, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", round_trip(F.col("text")).alias("both")).select("doc_id", "both.*")


def word_bpe_job(spark, tables_dir: str) -> DataFrame:
    """Encode every document with word-end BPE and decode it again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return word_encoding_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
