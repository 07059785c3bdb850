"""Shards that all have the corpus's mixture of sources.

Each source's documents are shuffled and get the fraction of the source that
lies before them. Sorted by that fraction, every stretch of the corpus holds
each source in its due proportion, so equal cuts make equal shards.

Ranks are counted in bins: how many rows lie in earlier bins is known from
their sizes, and only the rows of one bin are sorted together.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import work_dir
from vitrine.sources.staging import Staging

# Rows that are ranked together, about.
BIN_ROWS = 5_000


def _ranked(rows: DataFrame, group: list[str], bin_column: str, order: list[str], name: str, staging: Staging) -> DataFrame:
    """Adds `name`, each row's place from 0 within its group, in the order of bins and then `order`."""
    keys = [*group, bin_column]
    sizes = staging.save(rows.groupBy(*keys).agg(F.count("*").alias("bin_rows")))
    earlier = Window.partitionBy(*group).orderBy(bin_column).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*keys, F.coalesce(F.sum("bin_rows").over(earlier), F.lit(0)).alias("rows_before"))
    within = Window.partitionBy(*keys).orderBy(*order)
    placed = rows.withColumn("place_in_bin", F.row_number().over(within) - 1).join(before, keys)
    return placed.withColumn(name, F.col("rows_before") + F.col("place_in_bin")).drop("rows_before", "place_in_bin")


def assign_shards(
    docs: DataFrame, n_shards: int, source_column: str = "source", id_column: str = "doc_id", seed: int = 0
) -> DataFrame:
    """All rows of `docs`, with `shard` (from 0) and `slot` (from 0 in each shard) in place of columns so named.

    Shards differ by one row at most. The order follows from the seed and the
    ids; rows that repeat an id are ordered by their other columns. Rows
    without a source are a source of their own. Places are found from the keys
    alone and then joined to the rows, so `docs` is read twice and must give
    the same rows each time.
    """
    staging = Staging(docs.sparkSession, "shards")
    columns = [name for name in docs.columns if name not in ("shard", "slot")]
    row = F.struct(*[F.col(f"`{name}`") for name in columns])
    keyed = docs.select(
        row.alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")).alias("source"),
        F.xxhash64(F.lit(seed), F.col(id_column)).alias("lot"),
        F.xxhash64(row).alias("tie"),
    )
    shuffled = staging.save(keyed.drop("row"))
    total = shuffled.count()
    bins = total // BIN_ROWS + 1
    # The upper 31 bits of the lot, moved to start at 0, cut into equal ranges.
    lot_bin = F.shiftright((F.shiftright("lot", 33) + (1 << 30)) * bins, 31)
    sizes = staging.save(shuffled.groupBy("source").agg(F.count("*").alias("source_rows")))
    ranked = _ranked(shuffled.withColumn("lot_bin", lot_bin), ["source"], "lot_bin", ["lot", "tie"], "rank", staging)
    # Each source starts at a place of its own, so that small ones do not all meet at the same fractions.
    start = (F.shiftright(F.xxhash64(F.lit(seed), F.col("source")), 33) + (1 << 30)) / F.lit(float(1 << 31))
    fraction = (F.col("rank") + start) / F.col("source_rows")
    mixed = staging.save(
        ranked.join(sizes, "source")
        .select("lot", "source", "tie", fraction.alias("fraction"), F.lit(0).alias("all"))
        .withColumn("fraction_bin", F.floor(F.col("fraction") * bins))
    )
    staging.drop(shuffled)
    placed = _ranked(mixed, ["all"], "fraction_bin", ["fraction", "source", "tie"], "place", staging)
    shard = F.expr(f"place * {n_shards} div {max(total, 1)}")
    cut = placed.select("lot", "tie", "place", shard.alias("shard"))
    first_place = F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")
    slot = F.struct(F.col("shard").cast("int").alias("shard"), (F.col("place") - first_place).alias("slot"))
    # Equal rows share their keys and take the places of these in any order.
    slots = cut.groupBy("lot", "tie").agg(F.collect_list(slot).alias("slots"))
    rows = keyed.groupBy("lot", "tie").agg(F.first("row").alias("row"))
    return rows.join(slots, ["lot", "tie"]).select("row", F.explode("slots").alias("at")).select(
        *[F.col("row").getField(name).alias(name) for name in columns], "at.shard", "at.slot"
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Store assigned rows as one folder for each shard, its files in the order of slots."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").option("compression", "zstd").parquet(path)


def read_shards(spark, path: str, schema) -> DataFrame:
    """The rows that `write_shards` stored; `schema` is that of the assigned rows."""
    return spark.read.schema(schema).parquet(path)


def text_size(text: Column) -> Column:
    """Bytes of a text as UTF-8 and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def document_shards_job(spark, tables_dir: str) -> DataFrame:
    """Store all documents in eight shards of equal mixture and describe what the shards hold."""
    assigned = assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), 8)
    path = work_dir(spark, "corpus-shards")
    write_shards(assigned, path)
    return read_shards(spark, path, assigned.schema).select(
        "doc_id",
        text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
