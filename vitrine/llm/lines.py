"""Removing lines that other documents hold already.

Only hashes of lines are compared and moved. What comes back for each document
is a compressed bitmap, the runs of lines it loses, which is then applied to
the text where it lies.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.staging import Staging

# Blank, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and everything else as it was."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def repeated_lines(
    docs: DataFrame, min_characters: int = 10, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document that loses lines: `doc_id`, `text_hash`, `dropped`.

    A line is compared without white space at its ends and without regard to
    the case of A-Z. One of at least `min_characters` found in two documents
    or more is dropped everywhere but in the document of smallest id.

    `dropped` is the document's bitmap in run-length form: the first and last
    place, from 0, of each run of dropped lines, in order. Rows with equal id
    and text share one bitmap. Rows with a null id lose nothing and do not
    count as documents.
    """
    staging = Staging(docs.sparkSession, "lines")
    lines = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("doc_id"),
        text_hash(F.col(text_column)).alias("text_hash"),
        F.posexplode(text_lines(F.col(text_column))).alias("place", "line"),
    )
    keys = lines.select("doc_id", "text_hash", "place", F.btrim("line", F.lit(WHITE_SPACE)).alias("key"))
    keys = keys.where(F.char_length("key") >= min_characters).withColumn("key", lower_ascii(F.col("key")))
    # Two hashes, 96 bits: even among a trillion lines no two are likely to be mistaken for each other.
    hashed = staging.save(
        keys.select(
            F.xxhash64("key").alias("hash"),
            F.crc32(F.col("key").cast("binary")).alias("check"),
            "doc_id",
            "text_hash",
            "place",
        )
    )
    # Each task sums up its own lines first, so a very common line sends one row from each.
    holders = hashed.groupBy("hash", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # Stored, so that the join below has its own shuffle, in which Spark splits such a line.
    repeated = staging.save(holders.where(F.col("first") < F.col("last")))
    later = hashed.join(repeated, ["hash", "check"]).where(F.col("doc_id") > F.col("first"))
    places = later.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("place")).alias("places"))
    return places.select("doc_id", "text_hash", _runs(F.col("places")).alias("dropped"))


def _runs(places: Column) -> Column:
    """The first and last of each run of consecutive numbers in a sorted array."""
    firsts = F.filter(places, lambda place, index: ~F.get(places, index - 1).eqNullSafe(place - 1))
    lasts = F.filter(places, lambda place, index: ~F.get(places, index + 1).eqNullSafe(place + 1))
    return F.zip_with(firsts, lasts, lambda first, last: F.struct(first.alias("first"), last.alias("last")))


def _kept(lines: Column, dropped: Column) -> Column:
    """The lines between the dropped runs, joined again."""

    def between(run: Column) -> Column:
        start = F.coalesce(F.get(dropped, run - 1)["last"], F.lit(-1)) + 1
        end = F.coalesce(F.get(dropped, run)["first"], F.size(lines))
        return F.slice(lines, start + 1, end - start)

    return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), between)), "\n")


def _with_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each document as `row`, with its `lines` and the `dropped` runs, if any."""
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
        F.col(id_column).alias("doc_id"),
        text_hash(F.col(text_column)).alias("text_hash"),
    )
    joined = rows.join(bitmaps, ["doc_id", "text_hash"], "left")
    return joined.select("row", "doc_id", "dropped", text_lines(F.col("row").getField(text_column)).alias("lines"))


def drop_repeated_lines(
    docs: DataFrame, min_characters: int = 10, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents, all columns as they were but for the text without its repeated lines."""
    bitmaps = repeated_lines(docs, min_characters, id_column, text_column)
    rows = _with_bitmaps(docs, bitmaps, id_column, text_column)
    text = F.when(F.col("dropped").isNull(), F.col("row").getField(text_column)).otherwise(
        _kept(F.col("lines"), F.col("dropped"))
    )
    return rows.select(*[(text if name == text_column else F.col("row").getField(name)).alias(name) for name in docs.columns])


def line_digests(docs: DataFrame, min_characters: int = 10) -> DataFrame:
    """One row per document: `doc_id`, `n_lines`, `n_dropped` and `kept_sha256` of the text that stays."""
    rows = _with_bitmaps(docs.select("doc_id", "text"), repeated_lines(docs, min_characters), "doc_id", "text")
    dropped = F.aggregate("dropped", F.lit(0), lambda total, run: total + run["last"] - run["first"] + 1)
    kept = F.when(F.col("dropped").isNull(), F.coalesce(F.col("row.text"), F.lit(""))).otherwise(
        _kept(F.col("lines"), F.col("dropped"))
    )
    return rows.select(
        "doc_id",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("bigint").alias("n_dropped"),
        F.sha2(kept.cast("binary"), 256).alias("kept_sha256"),
    )


def repeated_lines_job(spark, tables_dir: str) -> DataFrame:
    """Drop the lines that several documents share from all but the first of them."""
    return line_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
