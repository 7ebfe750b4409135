import datetime as dt
import random

import pytest

from tallyspark.operators.attribution import click_and_purchase_events, credit_latest_click
from tests.helpers import rows

SCHEMA = "event_id long, user_id long, value double, ts timestamp_ntz"
START = dt.datetime(2025, 3, 1)
WEEK = dt.timedelta(days=7)


def made_events(seed: int, n: int, first_id: int) -> list[tuple]:
    """Made-up events on few distinct times, so that ties, gaps of exactly a week and a busy user occur."""
    rng = random.Random(seed)
    times = [START + dt.timedelta(days=d, hours=h, minutes=m) for d in range(0, 24, 2) for h, m in ((0, 0), (9, 5), (9, 50), (23, 59))]
    times += [t + WEEK for t in times]
    out = [(first_id + rng.randrange(n), rng.choice([1, 1, 1, 2, 3, None]), rng.choice([1.5, None]), rng.choice([*times, None])) for _ in range(n)]
    return out + out[:5]


def credited(purchases: list[tuple], clicks: list[tuple]) -> list[tuple]:
    """Every click tried for every purchase."""
    out = []
    for event_id, user, value, ts in purchases:
        if user is not None and ts is not None:
            fits = [(t, i) for i, u, _, t in clicks if u == user and t is not None and ts - WEEK <= t <= ts]
            out.append((event_id, user, value, ts, max(fits)[1] if fits else None))
    return out


def test_latest_click_equals_trying_all(spark):
    purchases, clicks = made_events(1, 150, 0), made_events(2, 60, 1000)
    events = click_and_purchase_events(spark.createDataFrame(purchases, SCHEMA), spark.createDataFrame(clicks, SCHEMA))
    assert rows(credit_latest_click(events).drop("event_date")) == rows(credited(purchases, clicks))
