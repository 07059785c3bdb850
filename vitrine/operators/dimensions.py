"""Dimension members: names seen in the data that a stored dimension lacks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.agents import browser_family, os_family


def members(df: DataFrame, column: str) -> DataFrame:
    """The column projected and renamed to match a dimension's 'name'."""
    return df.select(F.col(column).alias("name"))


def new_members(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct incoming names that no stored name equals exactly.

    Set difference (EXCEPT DISTINCT): repeated incoming names give one row,
    and NULL matches NULL, so a stored NULL never lets a NULL back in.
    Spark plans it as a null-safe anti join after partial de-duplication.
    """
    return members(incoming, "name").subtract(members(existing, "name"))


def agent_family_pairs(agents: DataFrame, column: str = "user_agent") -> DataFrame:
    """Each distinct user agent with its browser and OS family and its row count.

    Agents are grouped first and labelled once per distinct string, which
    saves the regular expressions on heavily repeated agents.
    """
    counted = agents.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        column,
        browser_family(F.col(column)).alias("browser"),
        os_family(F.col(column)).alias("os"),
        "count",
    )
