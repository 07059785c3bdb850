"""Phrase counts and scores against a plain count of all phrases. All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from vitrine.llm import collocations


def plain_collocations(rows, most):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, often in counts.items():
        candidates = {phrase: a for phrase, a in often.items() if len(phrase) > 1 and a >= 10}
        scored = []
        for phrase, a in candidates.items():
            if len(phrase) == 2 and any(phrase in (p[:2], p[1:]) and 100 * b >= 50 * a for p, b in candidates.items() if len(p) == 3):
                continue
            score, cut = min((1_000_000 * a * a // (often[phrase[:k]] * often[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), often[phrase[:cut]], often[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["New", "york", "é", "É", "a", "a", "the", "city", " x", "b-c", "𝄞"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "\t", "  ", " ", ". ", "\n", ","]) for _ in range(60)) for _ in range(120)]
    made_up = [(text, rng.choice(["en", "en", "de", None, "und"])) for text in texts]
    return [*made_up, *made_up[:5], (None, "en"), ("", "fr"), (" \n.", "fr"), ("once only", "fr"), ("a a a " * 3000, "x")]


@pytest.mark.parametrize("group, chunk, most", [(1_000_000, 1_000_000, 2000), (700, 300, 7)])
def test_equals_a_plain_count(spark, rows, monkeypatch, group, chunk, most):
    # Small groups split common words by their second word; small chunks cut long texts.
    monkeypatch.setattr(collocations, "GROUP_WORDS", group)
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(collocations, "SLICE_WORDS", chunk)
    docs = spark.createDataFrame([(*row, 1, "clash") for row in rows], "text string, lang string, n int, phrase string")
    got = collocations.collocations(docs.repartition(3), most).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, most)


def test_large_counts_stay_exact(spark):
    # Products of counts beyond 64 bits.
    a, left, right = 3 * 10**12 + 1, 3 * 10**12 + 7, 3 * 10**12 + 9
    counts = spark.createDataFrame([(a, left, right)], "a bigint, l bigint, r bigint")
    assert counts.select(collocations.score("a", "l", "r")).first()[0] == 1_000_000 * a * a // (left * right)


def test_no_text(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations.collocations(empty).count() == 0
