"""Quality rules for documents, and a verdict on the hosts they come from.

Every document is measured and held against a few rules. The share of a host's
documents that fail is shrunk towards the share that is usual among all hosts,
so that a few documents cannot condemn a small host. Documents of a host where
failing is the rule are dropped, whether they fail themselves or not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.lines import WHITE_SPACE, text_lines
from vitrine.sources.staging import Staging

BLANKS = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Rules that count against a host but do not fail a document by themselves.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_REPEATED_LINES = 0.3
WORD_LENGTHS = (3.0, 12.0)

# A host fails when a document of it is more likely than this to fail.
MAX_HOST_RATE = 0.5


def _repeated_windows(words: Column) -> Column:
    """Hash and place of each window of three words."""
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, place: F.struct(
            F.xxhash64(word, F.get(words, place + 1), F.get(words, place + 2)).alias("hash"), place.alias("place")
        ),
    )


def _covered_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more; `windows` is sorted by hash and place."""
    repeated = F.filter(
        windows,
        lambda window, index: F.get(windows, index - 1)["hash"].eqNullSafe(window["hash"])
        | F.get(windows, index + 1)["hash"].eqNullSafe(window["hash"]),
    )
    places = F.sort_array(F.transform(repeated, lambda window: window["place"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
    return F.aggregate(
        places,
        start,
        lambda seen, place: F.struct(
            (seen["words"] + F.least(F.lit(3), place - seen["last"])).alias("words"), place.alias("last")
        ),
    )["words"]


def measure(docs: DataFrame) -> DataFrame:
    """The measures that the rules read, by document, with its `host`.

    Words are runs of characters other than ASCII white space; a null text has none.
    """
    texts = docs.select("doc_id", F.col("source").alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    split = texts.select(
        "doc_id",
        "host",
        "text",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS)).alias("words"),
        F.filter(text_lines(F.col("text")), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"),
    )
    counted = split.select(
        "doc_id",
        "host",
        F.size("words").cast("bigint").alias("n_words"),
        F.aggregate("words", F.lit(0), lambda total, word: total + F.char_length(word)).cast("bigint").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.sort_array(_repeated_windows(F.col("words"))).alias("windows"),
    )
    return counted.withColumn("n_repeat_words", _covered_words(F.col("windows")).cast("bigint")).drop("windows")


def with_failures(measured: DataFrame) -> DataFrame:
    """Adds `base_failed` and `any_failed`, which also counts the rules for hosts."""
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    others = (
        (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
        | (F.col("n_dup_lines") > MAX_REPEATED_LINES * F.col("n_lines"))
        | ~F.col("word_chars").between(WORD_LENGTHS[0] * F.col("n_words"), WORD_LENGTHS[1] * F.col("n_words"))
    )
    return measured.withColumn("base_failed", base).withColumn("any_failed", base | others)


def host_rates(failures: DataFrame, staging: Staging) -> DataFrame:
    """One row per host: `host`, `documents`, `failed` and its shrunken failure `rate`.

    The beta prior has the mean of all documents, and a weight that follows
    from how much the hosts' shares differ beyond what chance explains.
    """
    hosts = staging.save(
        failures.groupBy("host").agg(
            F.count("*").alias("documents"), F.sum(F.col("any_failed").cast("int")).alias("failed")
        )
    )
    rate = F.col("failed") / F.col("documents")
    totals = hosts.agg(
        F.sum("documents").alias("documents"),
        F.sum("failed").alias("failed"),
        F.count("*").alias("hosts"),
        F.sum(F.col("documents") * rate * rate).alias("squares"),
    ).first()
    documents = totals["documents"] or 1
    mean = (totals["failed"] or 0) / documents
    chance = mean * (1 - mean)
    spread = (totals["squares"] or 0) / documents - mean**2 - chance * totals["hosts"] / documents
    weight = min(max(chance / spread - 1, 1.0), 10_000.0) if spread > 0 else 10_000.0
    return hosts.withColumn("rate", (F.col("failed") + mean * weight) / (F.col("documents") + weight))


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document: its measures, `base_failed`, `host_rate` and `kept`.

    Reads `doc_id`, `text` and `source`, the host. A document is kept when it
    passes the base rules and its host passes. Documents without a host are
    judged together, as if they came from one. Repeated rows each count.
    """
    staging = Staging(docs.sparkSession, "quality")
    failures = staging.save(with_failures(measure(docs)))
    host = lambda: F.coalesce(F.concat(F.lit("="), F.col("host")), F.lit("")).alias("host_key")
    rates = host_rates(failures, staging).select(host(), F.col("rate").alias("host_rate"))
    judged = failures.withColumn("host_key", host()).join(rates, "host_key", "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("host_rate") <= MAX_HOST_RATE)).alias("kept"), "host_rate",
    )


def document_quality_job(spark, tables_dir: str) -> DataFrame:
    """Judge every document by quality rules and by the host it comes from."""
    return judge_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
