"""A made-up outage and a flood of traffic are reported, quiet hours are not."""

import datetime as dt

from vitrine.operators.alarms import traffic_alarms


def test_outage_and_flood_are_found(spark):
    rows = []
    for day in range(10):
        for hour in range(24):
            usual = 40 + hour % 3 + day % 2
            for country, views in (("DE", usual), ("FR", 2)):
                if (country, day, hour) == ("DE", 8, 5):
                    views = 0
                if (country, day, hour) == ("FR", 7, 9):
                    views = 30
                date = dt.date(2024, 7, 1) + dt.timedelta(days=day)
                at = dt.datetime(2024, 7, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day, hours=-7)
                rows += [(country, date, hour, at, at)] * views
    future = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)  # a wrong clock
    rows.append(("DE", dt.date(2030, 1, 1), 7, future, rows[0][4]))
    events = spark.createDataFrame(rows, "country string, event_date date, event_hour int, event_ts timestamp, arrival timestamp")
    got = {(r.country, r.event_date.day, r.event_hour, r.views, r.expected) for r in traffic_alarms(events).collect()}
    assert got == {("DE", 9, 5, 0, 43), ("FR", 8, 9, 30, 2)}
