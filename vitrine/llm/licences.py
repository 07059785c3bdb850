"""Licence notices in texts, found by ordered signature rules.

A text is searched only if a keyword occurs in it, and a rule is tried only at
its own first words. Rules overlap: "gnu general public license version 3" also
holds "general public license". A detection inside one of a rule of higher
priority is dropped.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.lines import lower_ascii

# Characters that separate words: ASCII other than letters and digits.
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"

# Longest notice, in words.
NOTICE_WORDS = 24

VERSION = "(?: version| v)?"

# Label, short identifier and full name of each licence, as words in lower case.
LICENCES = [
    ("mit", "mit", "mit(?: x11)? licen[sc]e"),
    ("x11", "x11", "x11 licen[sc]e"),
    ("isc", "isc", "isc licen[sc]e"),
    ("zlib", "zlib", "zlib licen[sc]e"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "do what the fuck you want to public licen[sc]e"),
    ("0bsd", "0bsd", "zero clause bsd licen[sc]e"),
    ("bsd-2-clause", "bsd 2 clause", "simplified bsd licen[sc]e"),
    ("bsd-3-clause", "bsd 3 clause", "modified bsd licen[sc]e"),
    ("bsd-4-clause", "bsd 4 clause", "original bsd licen[sc]e"),
    ("bsd", "bsd", "bsd licen[sc]e"),
    ("apache-1.1", "apache 1 1", f"apache(?: software)? licen[sc]e{VERSION} 1 1"),
    ("apache-2.0", "apache 2 0", f"apache(?: software)? licen[sc]e{VERSION} 2(?: 0)?"),
    ("gpl-1.0", "gpl 1 0", f"gnu general public licen[sc]e{VERSION} 1(?: 0)?"),
    ("gpl-2.0", "gpl 2 0", f"gnu general public licen[sc]e{VERSION} 2(?: 0)?"),
    ("gpl-3.0", "gpl 3 0", f"gnu general public licen[sc]e{VERSION} 3(?: 0)?"),
    ("lgpl-2.0", "lgpl 2 0", f"gnu library general public licen[sc]e{VERSION} 2(?: 0)?"),
    ("lgpl-2.1", "lgpl 2 1", f"gnu lesser general public licen[sc]e{VERSION} 2 1"),
    ("lgpl-3.0", "lgpl 3 0", f"gnu lesser general public licen[sc]e{VERSION} 3(?: 0)?"),
    ("agpl-3.0", "agpl 3 0", f"gnu affero general public licen[sc]e{VERSION} 3(?: 0)?"),
    ("gfdl-1.2", "gfdl 1 2", f"gnu free documentation licen[sc]e{VERSION} 1 2"),
    ("gfdl-1.3", "gfdl 1 3", f"gnu free documentation licen[sc]e{VERSION} 1 3"),
    ("mpl-1.1", "mpl 1 1", f"mozilla public licen[sc]e{VERSION} 1 1"),
    ("mpl-2.0", "mpl 2 0", f"mozilla public licen[sc]e{VERSION} 2(?: 0)?"),
    ("epl-1.0", "epl 1 0", f"eclipse public licen[sc]e{VERSION} 1(?: 0)?"),
    ("epl-2.0", "epl 2 0", f"eclipse public licen[sc]e{VERSION} 2(?: 0)?"),
    ("cddl-1.0", "cddl 1 0", f"common development and distribution licen[sc]e{VERSION} 1(?: 0)?"),
    ("cpl-1.0", "cpl 1 0", f"common public licen[sc]e{VERSION} 1(?: 0)?"),
    ("eupl-1.1", "eupl 1 1", f"european union public licen[sc]e{VERSION} 1 1"),
    ("eupl-1.2", "eupl 1 2", f"european union public licen[sc]e{VERSION} 1 2"),
    ("artistic-1.0", "artistic 1 0", f"artistic licen[sc]e{VERSION} 1(?: 0)?"),
    ("artistic-2.0", "artistic 2 0", f"artistic licen[sc]e{VERSION} 2(?: 0)?"),
    ("bsl-1.0", "bsl 1 0", f"boost software licen[sc]e{VERSION} 1(?: 0)?"),
    ("ms-pl", "ms pl", "microsoft public licen[sc]e"),
    ("ms-rl", "ms rl", "microsoft reciprocal licen[sc]e"),
    ("osl-3.0", "osl 3 0", f"open software licen[sc]e{VERSION} 3(?: 0)?"),
    ("afl-3.0", "afl 3 0", f"academic free licen[sc]e{VERSION} 3(?: 0)?"),
    ("ofl-1.1", "ofl 1 1", f"sil open font licen[sc]e{VERSION} 1 1"),
    ("odbl-1.0", "odbl 1 0", f"open (?:data commons open )?database licen[sc]e{VERSION}(?: 1 0)?"),
    ("psf-2.0", "psf 2 0", f"python software foundation licen[sc]e{VERSION}(?: 2)?"),
    ("cc0-1.0", "cc0 1 0", "creative commons zero"),
]

# Creative Commons licences are named by their conditions and version.
LICENCES += [
    (f"cc-{conditions.replace(' ', '-')}-{version}", f"cc {conditions} {version.replace('.', ' ')}", f"creative commons {name} {version.replace('.', ' ')}")
    for conditions, name in (
        ("by", "attribution"),
        ("by sa", "attribution share ?alike"),
        ("by nd", "attribution no ?deriv(?:ative)?s"),
        ("by nc", "attribution non ?commercial"),
        ("by nc sa", "attribution non ?commercial share ?alike"),
        ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s"),
    )
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
]

# Phrases that are reported wherever they stand, whatever else is found there.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

GRANTED = ["licensed", "released", "distributed", "published", "available"]
GRANT = f"(?:{'|'.join(GRANTED)}) under (?:the )?(?:terms of (?:the )?)?"

# Short identifiers that are also common words; alone they are no sign of a notice.
COMMON_WORDS = ["mit"]


def keywords() -> str:
    """A text in which this occurs nowhere holds no notice: every rule needs one of the words or identifiers."""
    always = "licen[sc]e|copyright|copyleft|rights reserved|\\bcc by|\\bcc0|public domain|creative commons|spdx"
    short = "|".join(sorted({short for _, short, _ in LICENCES} - set(COMMON_WORDS)))
    return f"(?i){always}|\\b(?:{short})(?= |$)|\\b{GRANT}(?:{'|'.join(COMMON_WORDS)})(?= |$)"


# How certain the rules of each priority are; priority 1 goes first.
CERTAINTY = {1: 1.0, 2: 0.95, 3: 0.8, 4: 0.5}


def rules() -> list[dict]:
    """Every rule: the words it can start with, its pattern, priority and label.

    Each licence can be declared by a tag, granted in a sentence, or only named.
    """
    found = []
    for label, short, name in LICENCES:
        either = f"(?:{name}|{short})"
        named = sorted({short.split()[0], name.split()[0]})
        found.append({"starts": ["spdx"], "pattern": f"spdx licen[sc]e identifier {short}", "priority": 1, "label": label})
        found.append({"starts": GRANTED, "pattern": GRANT + either, "priority": 2, "label": label})
        # A common word names a licence only with the word "licence" behind it.
        alone = name if short in COMMON_WORDS else either
        found.append({"starts": named, "pattern": alone, "priority": 3, "label": label})
    phrases = PHRASES | {"public domain": "public-domain", "copyright (?:c )?(?:19|20)[0-9]{2}": "copyright"}
    found += [{"starts": [p.split()[0]], "pattern": p, "priority": 4, "label": label} for p, label in phrases.items()]
    return [rule | {"pattern": f"^{rule['pattern']}(?= )"} for rule in found]


def _detections(words: Column) -> Column:
    """Start, end (as a negative number, so that longer ones sort first), priority and label of every match."""
    table = rules()
    known = F.from_json(
        F.lit(json.dumps(table)), "array<struct<starts: array<string>, pattern: string, priority: int, label: string>>"
    )
    starts = F.array(*map(F.lit, sorted({word for rule in table for word in rule["starts"]})))
    places = F.filter(
        F.transform(words, lambda word, place: F.struct(word.alias("word"), place.alias("place"))),
        lambda at: F.array_contains(starts, at["word"]),
    )

    def matches(at: Column) -> Column:
        notice = F.concat(F.array_join(F.slice(words, at["place"] + 1, NOTICE_WORDS), " "), F.lit(" "))
        tried = F.filter(known, lambda rule: F.array_contains(rule["starts"], at["word"]) & F.rlike(notice, rule["pattern"]))
        return F.transform(
            tried,
            lambda rule: F.struct(
                at["place"].alias("start"),
                (-at["place"] - F.size(F.split(F.regexp_substr(notice, rule["pattern"]), " "))).alias("end"),
                rule["priority"].alias("priority"),
                rule["label"].alias("label"),
            ),
        )

    return F.sort_array(F.flatten(F.transform(places, matches)))


def _outermost(detections: Column) -> Column:
    """Labels and best certainty of the detections that lie in none of higher priority.

    In the order of starts, longer ones first, a detection lies inside an
    earlier one if that one reaches as far. `reach` holds how far the
    detections of each priority went.
    """
    certainty = F.create_map(*[F.lit(value) for pair in CERTAINTY.items() for value in pair])
    start = F.struct(
        F.array().cast("array<string>").alias("labels"),
        F.lit(0.0).alias("score"),
        F.array(*[F.lit(0) for _ in CERTAINTY]).alias("reach"),
    )

    def add(seen: Column, found: Column) -> Column:
        end, priority = -found["end"], found["priority"]
        inside = F.exists(F.slice(seen["reach"], F.lit(1), priority - 1), lambda reach: reach >= end)
        return F.struct(
            F.when(inside, seen["labels"]).otherwise(F.array_union(seen["labels"], F.array(found["label"]))).alias("labels"),
            F.when(inside, seen["score"]).otherwise(F.greatest(seen["score"], certainty[priority])).alias("score"),
            F.transform(
                seen["reach"], lambda reach, index: F.when(index + 1 == priority, F.greatest(reach, end)).otherwise(reach)
            ).alias("reach"),
        )

    return F.aggregate(detections, start, add)


def licence_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the licence notices in its text.

    `n_words` counts runs of ASCII letters and digits and of all other
    characters beyond ASCII. `n_base`, `first_word`, `last_word` and
    `base_labels` tell how often, where and which of the plain phrases occur;
    `labels` adds the licences that the rules find, and `score` (0 to 1) is the
    certainty of the surest rule. `detections` has every match before any is
    dropped: first word, end, priority and label. A null text is empty.
    """
    cleaned = docs.select(
        F.col(id_column).alias("doc_id"),
        F.btrim(F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), SEPARATORS, " ")).alias("text"),
    )
    blanks = F.octet_length("text") - F.octet_length(F.replace(F.col("text"), F.lit(" "), F.lit("")))
    searched = cleaned.select(
        "doc_id",
        F.when(F.col("text") == "", 0).otherwise(blanks + 1).cast("bigint").alias("n_words"),
        F.when(F.rlike("text", F.lit(keywords())), F.split(lower_ascii(F.col("text")), " "))
        .otherwise(F.array().cast("array<string>"))
        .alias("words"),
    )
    found = searched.select("doc_id", "n_words", _detections(F.col("words")).alias("detections"))
    base = F.filter("detections", lambda one: one["label"].isin(*PHRASES.values()) & (one["priority"] == 4))
    judged = found.select("doc_id", "n_words", "detections", base.alias("base"), _outermost(F.col("detections")).alias("best"))
    base_labels = F.array_distinct(F.transform("base", lambda one: one["label"]))
    return judged.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.get("base", F.lit(0))["start"].cast("bigint").alias("first_word"),
        F.get("base", F.size("base") - 1)["start"].cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base_labels, F.col("best.labels"))), ",").alias("labels"),
        F.col("best.score").alias("score"),
        F.transform(
            "detections",
            lambda one: F.struct(one["start"].alias("start"), (-one["end"]).alias("end"), one["priority"], one["label"]),
        ).alias("detections"),
    )


def licence_notices_job(spark, tables_dir: str) -> DataFrame:
    """Find the licence notices in every document."""
    return licence_notices(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("detections")
