"""Brute-force bounds for live counts, from the definition of a late-eligible event.

An event is included when valid and stamped at most five minutes after its
arrival. It is late-eligible when its event time is more than two hours
before the greatest event time of included records that arrived before it.
A live count may miss late-eligible events but nothing else.
"""

from collections import Counter

from tests.compare import duckdb_rows
from vitrine.plans.reference_sql import EVENT_PIPELINE_SQL

LATE_FLAGS_SQL = EVENT_PIPELINE_SQL + """
, inc AS (
  SELECT id, "timestamp", "partition", "offset", time_stamp FROM valid
  WHERE to_timestamp(time_stamp) <= "timestamp" + INTERVAL 5 MINUTE)
, flagged AS (
  SELECT *, max(time_stamp) OVER (ORDER BY "timestamp", "partition", "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM inc)
, first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS rn
    FROM flagged) WHERE rn = 1)
SELECT e.*, coalesce(f.time_stamp < f.prev_max - 7200, false) AS late
FROM enriched e JOIN first f USING (id)"""


def included_events(tables_dir: str) -> list[dict]:
    columns, rows = duckdb_rows(tables_dir, LATE_FLAGS_SQL)
    return [dict(zip(columns, r)) for r in rows]


def group_bounds(events: list[dict], key, keep=lambda e: True) -> dict:
    """Per group: (exact count minus late-eligible, exact count)."""
    exact, late = Counter(), Counter()
    for e in events:
        if not keep(e):
            continue
        k = key(e)
        exact[k] += 1
        late[k] += 1 if e["late"] else 0
    return {k: (exact[k] - late[k], exact[k]) for k in exact}


def assert_ranking(result: dict, bounds: dict, n: int) -> None:
    """At most n groups within their bounds, and no group left out that must outrank one of them."""
    assert_within(result, bounds, complete=False)
    assert 0 < len(result) <= n
    least = min(result.values()) if len(result) == n else 0
    for k, (lo, _) in bounds.items():
        assert k in result or lo <= least, f"group {k!r} with {lo} on-time events is missing"


def assert_within(result: dict, bounds: dict, complete: bool = True) -> None:
    """Every reported count lies within its bounds; with `complete`, every group
    that must appear does."""
    for k, v in result.items():
        assert k in bounds, f"group {k!r} was never included"
        lo, hi = bounds[k]
        assert lo <= v <= hi, f"group {k!r}: {v} outside [{lo}, {hi}]"
    if complete:
        for k, (lo, _) in bounds.items():
            if lo > 0:
                assert k in result, f"group {k!r} with {lo} on-time events is missing"
