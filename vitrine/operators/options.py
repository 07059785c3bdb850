"""Flatten product options so that they fit a relational table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.schema import OPTION_KEYS


def event_options(events: DataFrame, *keep: str) -> DataFrame:
    """One row per option element, with pos counting from 0.

    Events with a NULL or empty option array give no rows; a NULL element
    gives a row of NULL values. Only the known option keys are kept, after
    the `keep` columns (by default the event id).
    """
    keep = keep or ("id",)
    exploded = events.select(*keep, F.posexplode("option").alias("pos", "opt"))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        *[F.col("opt").getItem(k).alias(k) for k in OPTION_KEYS],
    )
