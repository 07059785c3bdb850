"""Which loads of a stored table may hold an id, without reading the table's ids.

Rows are stored under the name of their load (the partition column `load`). The
ids of a load are dealt to buckets by hash, and each bucket has a Bloom filter:
a bitmap in which every id sets a few bits. An id whose bits are not all set was
surely not stored by that load. For the others the load's own ids are read, so
answers are exact. Filters take about a fifth of the space of the ids and are
written before the rows, so that a stored row is always in its filter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources import store

# Bits of one filter, as Spark's bitmap functions build them, and bits that an id sets.
FILTER_BITS = 32_768
BITS_PER_ID = 8

# With so many ids in a filter, one unknown id in 20 million looks like a stored one.
IDS_PER_FILTER = 512


def _bits(event_id: Column) -> Column:
    return F.array(*[F.pmod(F.xxhash64(F.lit(number), event_id), F.lit(FILTER_BITS)).cast("int") for number in range(BITS_PER_ID)])


def _bucket(event_id: Column, buckets: Column) -> Column:
    return F.pmod(F.xxhash64(event_id), buckets)


def remember_ids(ids: DataFrame, root: str, name: str, load: str) -> None:
    """Store the filters of a load's ids; the same load replaces its own. Call it before the rows are stored."""
    buckets = 1 << max(0, (ids.count() // IDS_PER_FILTER)).bit_length()
    placed = ids.select(_bucket(F.col("id"), F.lit(buckets)).alias("bucket"), F.explode(_bits(F.col("id"))).alias("bit"))
    filters = placed.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    named = filters.select(F.lit(buckets).cast("bigint").alias("buckets"), "bucket", "bits", F.lit(load).alias("load"))
    store.replace_partitions(named, root, f"{name}_filter", ["load"], cluster=True)


def possible_loads(ids: DataFrame, root: str, name: str, load: str) -> DataFrame | None:
    """`id` and `load` wherever another load than `load` may have stored the id; None before the first load."""
    filters = store.read_stored(ids.sparkSession, root, f"{name}_filter")
    if filters is None:
        return None
    # Load names that look like numbers are read back as such.
    others = filters.withColumn("load", F.col("load").cast("string")).where(F.col("load") != load)
    # The numbers of buckets are powers of two, so there are few of them.
    sizes = [row.buckets for row in others.select("buckets").distinct().collect()]
    if not sizes:
        return None
    probes = ids.select("id", F.explode(F.array(*map(F.lit, sizes)).cast("array<bigint>")).alias("buckets"))
    probes = probes.withColumn("bucket", _bucket(F.col("id"), F.col("buckets")))
    is_set = "getbit(cast(conv(hex(substring(bits, bit div 8 + 1, 1)), 16, 10) as int), bit % 8) = 1"
    # Ids and filters both grow with the data: they meet in a shuffle, and neither is broadcast.
    met = probes.join(others.hint("merge"), ["buckets", "bucket"]).withColumn("set", _bits(F.col("id")))
    return met.where(F.expr(f"forall(set, bit -> {is_set})")).select("id", "load")


def stored_candidates(possible: DataFrame, root: str, name: str) -> DataFrame:
    """The stored rows of the loads that may hold one of the ids; no other load is read."""
    rows = store.read_stored(possible.sparkSession, root, name, "id string, load string")
    return store.restrict_to_partitions(rows.withColumn("load", F.col("load").cast("string")), possible, ["load"])


def unstored_rows(rows: DataFrame, root: str, name: str, load: str) -> DataFrame:
    """The rows whose `id` no other load has stored in the table; `rows` should be a stored table."""
    possible = possible_loads(rows.select("id"), root, name, load)
    if possible is None:
        return rows
    possible = store.materialize(possible)
    seen = stored_candidates(possible, root, name).select("id", "load").join(possible, ["id", "load"], "left_semi")
    return rows.join(seen.select("id").distinct(), "id", "left_anti")
