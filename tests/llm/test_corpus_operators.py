"""Corpus operators against plain-Python readings of their rules. All texts are made up for the test."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from vitrine.llm import decontamination, languages, licences, lines, mixture, passages, quality, simhash
from vitrine.llm.token_files import EliasFano, elias_fano
from vitrine.session import checkpoint_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, node string, shard string"
RNG = random.Random(5)


def words(n):
    return [RNG.choice("abcdefgh") + str(RNG.randrange(10**6)) for _ in range(n)]


def text(n):
    return " ".join(words(n))


LONG = text(300)
PASSAGE = text(60)
TEXTS = [
    None, "", " \n\t\n", "!!! ...", "one", "One two", LONG, LONG, LONG + " end", text(3000),
    f"{text(30)} {PASSAGE} {text(30)}", f"{text(80)} {PASSAGE}", "Shared line here\nown line no 1\nOwn line no 1",
    "own first\n  shared LINE here\t\n\nshort", "ÉÉ shared long line\nx", "éé shared long line\nx", "a b c " * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, ["s", None, "t"][i % 3], None, "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], (None, LONG, None, None, None, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_fingerprint(value, size=4):
    found = (value or "").encode().lower().split()
    shingles = [b" ".join(found[i : i + size]) for i in range(max(len(found) - size, 0) + 1)] if found else []
    hashes = [xxhash.xxh64_intdigest(one, 42) for one in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs, empty):
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(TEXTS)}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in rows if r.doc_id is not None) == Counter(
        (i, f"{prints[i]:016x}", root[i]) for i in [*prints, 6]
    )
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_vantage_search_connects_what_brute_force_connects():
    points = np.unique(np.bitwise_xor.accumulate(np.uint64(1) << np.random.default_rng(1).integers(0, 64, 400).astype(np.uint64)))
    a, b = simhash.spanning_links(points, np.arange(len(points)), 4)
    root = np.arange(len(points))
    for _ in range(len(points)):
        near = [np.bitwise_count(points ^ p) <= 4 for p in points]
        root = np.array([root[n].min() for n in near])
    linked = np.arange(len(points))
    for _ in range(len(points)):
        np.minimum.at(linked, a, linked[b])
        np.minimum.at(linked, b, linked[a])
    assert len({*zip(linked, root)}) == len(set(root)) == len(set(linked))


def test_repeated_lines(docs, empty):
    got = {r.doc_id: r for r in lines.line_digests(docs).collect()}
    assert got[13].n_lines == 4 and got[13].n_dropped == 1
    assert got[13].kept_sha256 == hashlib.sha256(b"own first\n\nshort").hexdigest()
    assert got[12].n_dropped == 0 and got[14].n_dropped == got[15].n_dropped == 0
    assert got[0].n_lines == got[1].n_lines == 1 and got[7].n_dropped == 1 and got[6].n_dropped == 0
    kept = lines.drop_repeated_lines(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert lines.drop_repeated_lines(empty).count() == 0


def test_repeated_passages(docs, empty):
    found = passages.repeated_passages(docs).collect()
    by_passage = {}
    for row in found:
        by_passage.setdefault(row.passage_id, set()).add(row.doc_id)
    assert {10, 11} in by_passage.values() and any({6, 7, 8} <= ids for ids in by_passage.values())
    assert {i for ids in by_passage.values() for i in ids} == {6, 7, 8, 10, 11}
    assert passages.repeated_passages(empty).count() == 0


def test_near_copies_inside_other_text(spark):
    # Made-up texts: a passage of 60 words in other text, one word changed at each place, also in short lines.
    rows, changed = [(0, f"{text(50)} {PASSAGE} {text(50)}")], PASSAGE.split()
    for i in range(60):
        copy = [*changed[:i], "other", *changed[i + 1 :]]
        copy = "\n".join(" ".join(copy[k : k + 9]) for k in range(0, 60, 9)) if i % 2 else " ".join(copy)
        rows.append((i + 1, f"{text(40)} {copy} {text(70)}"))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    covered = {i: set() for i, _ in rows}
    for row in found:
        covered[row.doc_id] |= set(range(row.first_word, row.first_word + row.n_words))
        assert row.removed == (row.doc_id > row.first_doc_id)
    for i in range(60):
        # Fewer than five words beyond the changed one are no shingle.
        first, end = i + 1 if i < 5 else 0, i if i > 54 else 60
        assert covered[i + 1] == set(range(40 + first, 40 + end))


def test_whole_passages_are_covered(spark):
    rows = [(i, f"{text(30 + i)} {PASSAGE} {text(90)}") for i in range(20)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.first_doc_id) for r in found) == [(i, 30 + i, 60, 0) for i in range(20)]
    assert len({r.passage_id for r in found}) == 1


def test_benchmark_matches(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (1, PASSAGE.upper()), (2, None), (3, ""), (4, text(40))], "item_id int, text string")
    found = decontamination.benchmark_matches(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found] == [(10, 1, 30, 60), (11, 1, 80, 60)]
    kept = decontamination.without_benchmark(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert decontamination.without_benchmark(docs, items.limit(0)).count() == docs.count()
    assert decontamination.benchmark_matches(empty, items).count() == 0


def test_quality_and_hosts(docs, empty):
    got = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert got[16].n_repeat_words == 120 and got[16].base_failed and not got[16].kept
    assert got[0].n_words == got[2].n_words == 0 and got[5].word_chars == 6
    assert not got[9].base_failed and quality.judge_documents(empty).count() == 0


def plain_measures(value):
    value = value or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", value)
    lines = [line for line in value.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    often = {window for window, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, window in enumerate(windows) if window in often for k in range(3)}
    symbols = sum(value.count(symbol) for symbol in "#*$%&|<>")
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_reading(spark):
    # Made-up lines that differ only in white space at the ends of a text are different lines.
    made_up = [*TEXTS, "  a b\n  a b", "a b \n a b\na b ", " a b\na b", "x\n\n \nx\r\nx", "#a $$ <b> %|&*", "é𝄞\u00a0é a a a a a"]
    rows = spark.createDataFrame([(i, t, "s") for i, t in enumerate(made_up)], "doc_id int, text string, source string")
    got = {r[0]: tuple(r[1:]) for r in quality.measure(rows).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(made_up)}


def test_licence_notices(spark, empty):
    made_up = [
        "Licensed under the GNU General Public License, version 3.", "CC-BY cc by\nAll rights  reserved", None, "ccby accby",
        "Licensed under CC BY-NC 4.0.", "no notice but a licence",
    ]
    got = licences.licence_notices(spark.createDataFrame(list(enumerate(made_up)), "doc_id int, text string")).collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got] == [
        (9, 1, 4, 4, "gpl", "gpl,gpl-3.0"), (7, 3, 0, 4, "cc-by,reserved", "cc-by,reserved"), (0, 0, None, None, "", ""),
        (2, 0, None, None, "", ""), (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0"), (5, 0, None, None, "", ""),
    ]
    assert licences.licence_notices(empty).count() == 0


def test_short_identifiers_are_searched(spark):
    # Made-up notices, one for each short identifier, in a grant and alone; "mit" alone is a common word.
    made_up = [(label, f"Released under {short.upper()}") for label, short, _ in licences.LICENCES]
    made_up += [(label, f"see {short.replace(' ', '-')}.") for label, short, _ in licences.LICENCES if short != "mit"]
    made_up += [("", "Wir gehen mit"), ("apache-2.0", "Released under Apache 2.0"), ("gpl-3.0", "Distributed under GPL 3.0")]
    rows = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(made_up)], "doc_id int, text string")
    got = {r.doc_id: r.labels.split(",") for r in licences.licence_notices(rows).collect()}
    assert [made_up[i] for i in got if made_up[i][0] not in got[i]] == []


def test_common_words_are_no_licence(spark):
    # Made-up texts: the German word "mit" beside a copyright line, and true notices.
    made_up = ["Wir gehen mit dir. Copyright 2020 Verlag", "Copyright 2020. The MIT License", "Copyright 2020. Released under MIT", "SPDX-License-Identifier: MIT"]
    got = licences.licence_notices(spark.createDataFrame(list(enumerate(made_up)), "doc_id int, text string")).collect()
    assert [row.labels for row in sorted(got)] == ["copyright", "copyright,mit", "copyright,mit", "mit"]


def test_shards_match_the_mixture(spark, empty):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("source"))
    dealt = mixture.assign_shards(rows.union(rows.limit(5)), 8).collect()
    sizes = Counter(r.shard for r in dealt)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(dealt) == 1005
    assert all(sorted(r.slot for r in dealt if r.shard == s) == list(range(n)) for s, n in sizes.items())
    hot = Counter(r.shard for r in dealt if r.source)
    assert max(hot.values()) - min(hot.values()) <= 2
    assert mixture.assign_shards(empty, 8).count() == 0


def test_small_sources_spread_over_shards(spark):
    source = F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).otherwise("large")
    dealt = mixture.assign_shards(spark.range(6000).select(F.col("id").alias("doc_id"), source.alias("source")), 8).collect()
    small = Counter(r.shard for r in dealt if r.source != "large")
    assert len(small) == 8 and all(200 <= n <= 300 for n in small.values())


def test_stored_shards_hold_whole_documents(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    before = set(os.listdir(checkpoint_dir(spark).removeprefix("file:")))
    got = mixture.document_shards_job(spark, str(tmp_path)).collect()
    sizes = Counter((r.doc_id, r.size) for r in got)
    assert sizes == Counter((r.doc_id, len((r.text or "").encode()) + 1) for r in docs.collect())
    new = set(os.listdir(checkpoint_dir(spark).removeprefix("file:"))) - before
    path = next(name for name in new if name.startswith("corpus-shards"))
    stored = spark.read.parquet(f"{checkpoint_dir(spark)}/{path}")
    assert Counter(r.text for r in stored.collect()) == Counter(r.text for r in docs.collect())


def test_languages_of_spans(spark, empty):
    one, other = ["the", "and", "house", "with"], ["και", "το", "σπίτι"]
    say = lambda vocabulary, n: " ".join(RNG.choice(vocabulary) for _ in range(n))
    rows = [(i, say(one if i % 2 else other, 40), "en" if i % 2 else "el") for i in range(60)]
    rows += [(100, None, None), (101, "12 !?", None), (102, say(one, 30) + " " + say(other, 10), None)]
    got = {r.doc_id: r for r in languages.identify_documents(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()}
    assert all(got[i].lang_pred == ("en" if i % 2 else "el") and got[i].score == 1 for i in range(60))
    assert got[100].lang_pred == got[101].lang_pred == "und"
    assert got[102].lang_pred == "en" and [s.lang for s in got[102].spans] == ["en", "el"]
    assert languages.identify_documents(empty).count() == 0


def test_long_texts_are_one_sequence():
    # A made-up model: the word "bbb" speaks for the second language, but not enough for two switches.
    model = {"languages": ["a", "b"], "scores": np.zeros((languages.BUCKETS, 2), np.float32)}
    model["uses"] = np.ones((languages.OTHER_SCRIPT + 1, 2), bool)
    for word, other in (("aaa", 1), ("bbb", 0)):
        model["scores"][languages._words(word)[3], other] = -6
    for place in (4095, 4096, 5000):
        value = " ".join(["aaa"] * place + ["bbb"] + ["aaa"] * 4000)
        found = languages._identify_block(["", value, "bbb"], model)
        assert [len(one["spans"]) for one in found] == [0, 1, 1] and found[2]["lang"] == "b"


def test_more_than_256_languages():
    # A made-up model of 300 languages with one word each.
    names = [f"l{i:03d}" for i in range(300)]
    said = ["".join(RNG.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in names]
    model = {"languages": names, "scores": np.full((languages.BUCKETS, 300), -9, np.float32)}
    model["uses"] = np.ones((languages.OTHER_SCRIPT + 1, 300), bool)
    for number, word in enumerate(said):
        model["scores"][languages._words(word)[3], number] = 0
    found = languages._identify_block([f"{word} {word}" for word in said], model)
    assert [one["lang"] for one in found] == names


@pytest.mark.parametrize("values", [[], [7], [5, 5, 5], [-9, 0, 3, 2**61], list(range(1500)), [0] * 700 + [10**9] * 5])
def test_compressed_sequences(values):
    stored = EliasFano(elias_fano(np.array(values, np.int64)))
    assert stored.values().tolist() == values == [stored.select(i) for i in range(len(values))]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_ids(docs, empty, tmp_path):
    import tiktoken
    from tokenizers import Tokenizer

    from vitrine.llm import byte_bpe, token_files

    path = byte_bpe.vocabulary_path()
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(path))}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    both = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path)
    for row in both.where("doc_id is not null").collect():
        value = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(value)
        assert bytes(row.decoded) == value.encode()
    assert byte_bpe.encoding_digests(empty, path).count() == 0

    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), model, 2)
    stored = token_files.read_token_files(docs.sparkSession, str(tmp_path / "ids")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(model), 0
    assert [r.doc_id for r in stored] == sorted([*range(len(TEXTS)), 6, None], key=lambda i: -1 if i is None else i)
    for row in stored:
        value = LONG if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == [*tokenizer.encode(value, add_special_tokens=False).ids, 2]
        assert row.start == start
        start += row.n_tokens
    encoder = token_files.WordEncoder(tokenizer.to_str())
    for value in ("<|ENDOFTEXT|> A", "a<|endoftext|>B", "x <| Y |>"):
        assert np.frombuffer(encoder.encode(value), encoder.type).tolist() == tokenizer.encode(value, add_special_tokens=False).ids
    token_files.write_token_files(empty, str(tmp_path / "none"), model, 2)
    assert token_files.read_token_files(docs.sparkSession, str(tmp_path / "none")).count() == 0


def test_copies_are_found_though_earlier_documents_quote_every_piece(spark):
    passage = text(80).split()
    quotes = [f"{text(20)} {' '.join(passage[i : i + 25])} {text(20)}" for i in range(56)]
    rows = list(enumerate([*quotes, f"{text(30)} {' '.join(passage)} {text(10)}", f"{text(7)} {' '.join(passage)} {text(50)}"]))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert (57, 7, 80, 56) in {(r.doc_id, r.first_word, r.n_words, r.first_doc_id) for r in found}


def test_seeds_held_once_are_deleted_before_texts_are_compared(spark, monkeypatch):
    compare, unused = passages._shared_passages, []

    def watched(texts, held, staging):
        tables = [spark.read.parquet(path) for path in staging._paths.values()]
        unused.extend(row for table in tables if "bands" in table.columns for row in table.where("bands is null").collect())
        return compare(texts, held, staging)

    monkeypatch.setattr(passages, "_shared_passages", watched)
    shared = " ".join(f"word{n}" for n in range(60))
    docs = spark.createDataFrame([(1, f"{shared} one"), (2, f"start {shared}"), (3, "nothing of it")], "doc_id long, text string")
    found = passages.repeated_passages(docs)
    assert {(row.doc_id, row.removed) for row in found.collect()} == {(1, False), (2, True)}
    assert not unused
