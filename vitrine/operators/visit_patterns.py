"""The sequences of actions that many visits share."""

from collections.abc import Iterator

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.filters import present
from vitrine.operators.visitors import VISIT_GAP_SECONDS, visit_starts
from vitrine.sources.store import materialize

# Steps of the longest pattern.
LONGEST = 5

# Share of the visits, in percent, that a pattern needs.
LEAST_PERCENT = 2

# Lengths of time, in seconds, whose steps are joined one after another, so that
# no task gets all events of a device that is never silent.
STRETCHES = (60, 86_400)


def join_steps(parts: list[list[str]], longest: int = LONGEST) -> list[str]:
    """One list of steps from consecutive parts, without steps that no pattern needs.

    Equal steps on both sides of a border are one step. For each step the
    shortest pattern is known that is complete only there; where that is over
    `longest`, every shorter pattern is complete earlier, and the step goes.
    The last step stays, since the next part may begin with it. What is left is
    bounded by the number of different steps, however long the visit.
    """
    joined: list[str] = []
    needless = False  # whether the last step only stays for the border
    shortest: dict[str, int] = {}  # per step, the shortest pattern that ends at its last place or later
    for part in parts:
        if joined and part[0] == joined[-1]:
            part = part[1:]
        for step in part:
            if needless:
                joined.pop()
            joined.append(step)
            length = shortest.get(step, 0) + 1
            needless = length > longest
            if not needless:
                shortest = {other: min(least, length) for other, least in shortest.items()}
                shortest[step] = length
    return joined


def _joined(parts: DataFrame, *keys: str) -> DataFrame:
    """The parts of each group of `keys` as one, in the order of `at`."""

    @F.pandas_udf("array<string>")
    def joined(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            yield column.map(lambda visit: join_steps([list(part) for part in visit]))

    in_order = F.sort_array(F.collect_list(F.struct("at", "steps")))
    groups = parts.groupBy(*keys).agg(in_order.alias("parts"))
    return groups.select(*keys, F.col("parts")[0]["at"].alias("at"), joined(F.col("parts.steps")).alias("steps"))


def visit_steps(events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """`device_id`, `session_start` and the `steps` of each visit that has any.

    Steps are event types in the order of their events; types that are missing
    are left out, and equal neighbours are one step. Steps that matter to no
    pattern of up to `LONGEST` steps are left out of very long visits.
    """
    seconds = F.unix_seconds("event_ts")
    block = F.floor(seconds / gap_seconds).alias("block")
    known = materialize(events.where(present("device_id")).select("device_id", block, "event_ts", "id", "collection"))
    blocks = known.groupBy("device_id", "block").agg(F.min("event_ts").alias("start"), F.max("event_ts").alias("end"))
    steps = known.where(present("collection")).join(visit_starts(blocks, gap_seconds), ["device_id", "block"])
    parts = steps.select(
        "device_id", "session_start", F.struct("event_ts", "id").alias("at"), F.array("collection").alias("steps")
    )
    for length in STRETCHES:
        stretch = F.floor(F.unix_seconds("at.event_ts") / length)
        parts = _joined(parts.withColumn("stretch", stretch), "device_id", "session_start", "stretch").drop("stretch")
    return _joined(parts, "device_id", "session_start").drop("at")


def visit_patterns(events: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Patterns of 2 to `LONGEST` steps that at least `least_percent` of the visits follow.

    A visit follows a pattern when it holds its steps in this order, with any
    others between them. Visits of a single step don't count.
    """
    visits = materialize(visit_steps(events).where(F.size("steps") > 1).select(F.transform("steps", lambda step: F.array(step)).alias("sequence")))
    total = visits.count()
    # A little below the limit, which is then applied exactly.
    search = PrefixSpan(minSupport=0.999 * least_percent / 100, maxPatternLength=LONGEST)
    found = search.findFrequentSequentialPatterns(visits)
    enough = (F.size("sequence") > 1) & (F.col("freq") * 100 >= total * least_percent)
    return found.where(enough).select(
        F.array_join(F.flatten("sequence"), " > ").alias("pattern"),
        F.size("sequence").alias("steps"),
        F.col("freq").alias("visits"),
        (F.col("freq") / F.lit(total)).alias("share"),
    )
