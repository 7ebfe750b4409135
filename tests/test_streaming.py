import datetime as dt
import json
import os
import random
import time
import uuid

import pytest
from pyspark.sql import functions as F
from tallyspark.session import STATE_PROVIDER, state_on_disk

ONCE = {"availableNow": True}
DAY = dt.datetime(2025, 3, 9, tzinfo=dt.timezone.utc)


def _ns(minute: int) -> int:
    return int((DAY + dt.timedelta(minutes=minute)).timestamp()) * 10**9


def _write(folder: str, name: str, events) -> None:
    """Made-up records that serve both the reading streams and the report stream."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        for label, minute in events:
            rec = {"Creation_Time": _ns(minute), "Device": "d", "Index": minute, "Arrival_Time": 1, "teacher": "t", "report": "a happy day"}
            if label is not None:
                rec["gt"] = label
            f.write(json.dumps(rec) + "\n")


FILES = [
    [("walk", 1), ("sit", 7)],
    [("walk", 10), (None, 31)],
    [("null", 2)],
]


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_a_state_store_named_by_the_session_is_kept(spark):
    own = spark.newSession()
    own.conf.set(STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    with state_on_disk(own):
        assert own.conf.get(STATE_PROVIDER).endswith("HDFSBackedStateStoreProvider")


REPORTS = "teacher STRING, report STRING"
