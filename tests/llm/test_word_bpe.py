"""One-pass BPE against the tokenizers library. All texts are made up for the test."""

import json
import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from vitrine.llm import word_bpe

SPECIAL = ["<|endoftext|>", "a<|startoftext|>B<|endoftext|>", "<|ENDOFTEXT|>", "<|endoftext|", "x <|endoftext|><|endoftext|> y"]
TEXTS = [
    None, "", " \n\t", "Don't we'LL 123 abc1d", "ΑΣ ΌΔΟΣ İstanbul é ́x", "한국어 中文", "\x00 \x1f\x85　a", "a" * 50_001,
    "haha" * 500, "''''s's't", *SPECIAL,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_equals_the_library(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as definition:
        coder = word_bpe.WordBpe(definition.read())
    library, rng = Tokenizer.from_file(tokenizer_file), random.Random(2)
    texts = [text or "" for text in TEXTS]
    texts += ["".join(rng.choice("abcdeinthr aeiou'.") for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randrange(0x3000), rng.randrange(0xE000, 0x20000)])) for _ in range(12)) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text) == ids
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_small_memory_gives_the_same_ids(tokenizer_file, monkeypatch):
    monkeypatch.setattr(word_bpe, "REMEMBERED", 3)
    with open(tokenizer_file, encoding="utf-8") as definition:
        coder = word_bpe.WordBpe(definition.read())
    text = "seven different words are more than three, aren't they"
    assert coder.encode(text) == Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids


def test_other_definitions_are_refused(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as definition:
        content = json.load(definition)
    content["model"]["dropout"] = 0.5
    with pytest.raises(ValueError):
        word_bpe.WordBpe(json.dumps(content))


def test_documents(spark, tokenizer_file):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(None, "null id", None), (3, TEXTS[3], None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, token_ids string")
    library = Tokenizer.from_file(tokenizer_file)
    both = word_bpe.decode_words(word_bpe.encode_words(docs, tokenizer_file), tokenizer_file).collect()
    digests = word_bpe.word_encoding_digests(docs, tokenizer_file).collect()
    assert len(both) == len(digests) == len(rows)
    for (doc_id, text, _), row, digest in zip(rows, both, digests):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.doc_id, row.token_ids, row.decoded) == (doc_id, ids, decoded)
        assert digest.n_tokens == len(ids) and digest.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digest.decoded_sha256 == sha256(decoded.encode()).hexdigest()
    assert word_bpe.encode_words(docs.limit(0), tokenizer_file).count() == 0
