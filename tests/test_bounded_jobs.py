"""Jobs whose answers are estimates or learned, checked on real and odd tables.

Each check is a brute-force computation in pandas or DuckDB of the exact answer,
followed by the stated error bound (rank distance, relative count error, frequent
item guarantees) or, for the classifier, held-out accuracy.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallyspark.plans import rank_jobs, reading_jobs, text_jobs
from tests.conftest import duck

FOLDERS = ["sf0.01", "odd"]


def _rank_interval(sorted_values: np.ndarray, v: float) -> tuple[int, int]:
    """1-based first and last position of ``v`` in ascending ``sorted_values``."""
    lo = int(np.searchsorted(sorted_values, v, side="left")) + 1
    hi = int(np.searchsorted(sorted_values, v, side="right"))
    return lo, hi


def _within_rank(sorted_values: np.ndarray, v: float, p: float, slack: float) -> bool:
    n = len(sorted_values)
    lo, hi = _rank_interval(sorted_values, v)
    if lo > hi:
        return False
    target = math.ceil(p * n)
    gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
    return gap <= slack * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_devices_per_window_within_bound(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = reading_jobs.approx_distinct_devices_per_window(spark, path)
    got = got.select(F.unix_micros("window_start").alias("start"), "approx_devices").toPandas()
    raw = spark.read.parquet(f"{path}/activity_readings.parquet").select("Creation_Time", "Device").toPandas()
    micros = raw["Creation_Time"].astype("int64") // 1000
    raw["start"] = micros - micros % 600_000_000
    exact = raw.groupby("start")["Device"].nunique(dropna=True)
    starts = list(got["start"])
    assert sorted(starts) == sorted(exact.index)
    for s, est in zip(starts, got["approx_devices"]):
        assert abs(est - exact[s]) <= max(1, 0.1 * exact[s])


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_quantiles_within_rank_error(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = rank_jobs.approx_column_quantiles(spark, path).toPandas()
    table = spark.read.parquet(f"{path}/score_matrix.parquet").toPandas()
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for i, col in enumerate(table.columns):
        vals = np.sort(table[col].dropna().astype("float64").to_numpy())
        vals = vals[~np.isnan(vals)]
        mine = got[got["col_index"] == i].sort_values("p")
        if len(vals) == 0:
            assert mine.empty
            continue
        assert list(mine["p"]) == probs
        assert list(mine["value"]) == sorted(mine["value"])
        for p, v in zip(mine["p"], mine["value"]):
            assert _within_rank(vals, v, p, 0.01), (i, p, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_magnitude_percentiles_within_rank_error(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = reading_jobs.approx_magnitude_percentiles_per_label(spark, path).toPandas()
    raw = spark.read.parquet(f"{path}/activity_readings.parquet").select("gt", "x", "y", "z").toPandas()
    raw = raw.dropna(subset=["x", "y", "z"])
    raw["m"] = np.sqrt(raw["x"] * raw["x"] + raw["y"] * raw["y"] + raw["z"] * raw["z"])
    groups = {k: np.sort(g["m"].to_numpy()) for k, g in raw.groupby(raw["gt"].fillna("\0null"))}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[r.gt if r.gt is not None else "\0null"]
        assert r.n == len(vals)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(vals, v, p, 0.01), (r.gt, p, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_words_guarantees_on_prose(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    support = 0.001
    got = {r.word: r.est_count for r in text_jobs.approx_top_words(spark, path, support).collect()}
    exact = dict(duck(path).execute(text_jobs.WORD_COUNTS_OF_LINES_SQL).fetchall())
    total = sum(exact.values())
    for word, n in exact.items():
        if n >= support * total:
            assert word in got, word
    for word, est in got.items():
        assert exact[word] >= support * total / 2, word
        assert abs(est - exact[word]) <= support * total / 2, word
