import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.jsonschema import INTEREST_SCHEMA, with_strict_json
from tallyspark.operators import nested
from tallyspark.plans import interest_jobs, reading_jobs
from tests.helpers import rows

# Made-up interest records, including malformed lines.
RECORDS = [
    '{"id":"u1","InterestInfos":[{"interest":"kites","time":["250304"],"isActive":true},{"interest":"chess","time":[],"isActive":false}]}',
    '{"InterestInfos":[{"interest":"violin","isActive":true},{"isActive":true,"interest":"rowing","time":["2503071","250316"]},{"interest":"chess","isActive":false}],"id":"u2"}',
]
EDGE = [
    '{"id":"a","x":1,"InterestInfos":[{"interest":"s","isActive":true},{"interest":"h"},{"isActive":true}]}',
    '{"id":"c"}',
    '{"id":"d","InterestInfos":[]}',
]
BAD = [
    '{"id":"b","InterestInfos":5}',
    '{"id":"e","InterestInfos":[{"interest":"s","isActive":"true"}]}',
    "{bad",
    "null",
    "[]",
    "",
    "{'id':'g'}",
    '{"id":"h",}',
    '{"id":5,"InterestInfos":[]}',
    '{"id":"i","InterestInfos":[{"interest":7}]}',
    '{"id":"j","InterestInfos":[{"interest":{"a":"b"}}]}',
    '{"id":"k","InterestInfos":[null]}',
    '{"id":"l","InterestInfos":[{"time":[190428]}]}',
    '{"id":"m","InterestInfos":[],"n":NaN}',
    '{"id":"n"} trailing',
    '{"id":"o"} trailing}',
    '{"id":"p"}}',
    '{"id":"q"}{"id":"r"}',
    '{"id":"s"},{"id":"t"}',
    '{"id":"u"}],"end":"x"}',
    None,
]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_invalid_lines_drop_whole(spark):
    good = nested.parse_json_valid(_lines(spark, RECORDS + EDGE + BAD), INTEREST_SCHEMA)
    assert sorted(r.id for r in good.collect()) == ["a", "c", "d", "u1", "u2"]
    ok, bad = nested.split_valid(_lines(spark, EDGE + BAD), INTEREST_SCHEMA)
    assert ok.count() == 3 and bad.count() == len(BAD)


def test_flatten_and_active_list(spark):
    recs = nested.parse_json_valid(_lines(spark, RECORDS + EDGE + EDGE[:1]), INTEREST_SCHEMA)
    flat = nested.flatten_nested(recs)
    assert flat.where("id = 'a'").count() == 6
    assert flat.where("id in ('c', 'd')").count() == 0
    assert [r.pos for r in flat.where("id = 'u1'").orderBy("pos").collect()] == [0, 1]
    lists = rows(nested.active_list(recs))
    assert lists == sorted(
        [("u1", "kites"), ("u2", "violin,rowing"), ("a", "s,null"), ("a", "s,null"), ("c", None), ("d", "")], key=repr
    )


def test_active_set_sorted_with_placeholder(spark):
    recs = nested.parse_json_valid(_lines(spark, RECORDS + RECORDS[:1]), INTEREST_SCHEMA)
    out = rows(nested.active_set(nested.flatten_nested(nested.roundtrip(recs))))
    assert out == [("u1", ",kites"), ("u2", ",rowing,violin")]
    out2 = rows(nested.active_set(nested.flatten_nested(recs), placeholder=None))
    assert out2 == [("u1", "kites"), ("u2", "rowing,violin")]


def test_roundtrip_is_exact(spark):
    recs = nested.parse_json_valid(_lines(spark, RECORDS + EDGE), INTEREST_SCHEMA)
    assert rows(nested.roundtrip(recs)) == rows(recs)


def test_rows_to_json_round_trip_doubles(spark):
    df = spark.createDataFrame([(1, 0.1 + 0.2, None, 1740960060818129551), (2, -1e-300, "x", None)], "a int, d double, s string, n bigint")
    text = nested.rows_to_json(df)
    assert '"s"' not in text.collect()[0].value
    back = text.select(F.from_json("value", df.schema).alias("r")).select("r.*")
    assert rows(back) == rows(df)


def test_popularity_and_range(spark):
    lines = RECORDS + [
        '{"id":"u3","InterestInfos":[{"interest":"kites","time":["250305","250311","2503050"],"isActive":false},{"interest":"Kites","time":["250310","250229"],"isActive":true}]}'
    ]
    flat = nested.flatten_nested(nested.parse_json_valid(_lines(spark, lines), INTEREST_SCHEMA))
    pop = {r.interest: (r.elements, r.active_ids) for r in nested.interest_popularity(flat).collect()}
    assert pop["kites"] == (2, 1) and pop["Kites"] == (1, 1) and pop["chess"] == (2, 0)
    rng = rows(nested.interest_activity_in_range(flat, "250305", "250310"))
    assert rng == [("u3", 0, "kites", False, 1), ("u3", 1, "Kites", True, 1)]


def test_parse_json_keeps_every_row(spark):
    out = nested.parse_json(_lines(spark, RECORDS + BAD), INTEREST_SCHEMA)
    assert out.count() == len(RECORDS) + len(BAD)
    assert out.where("parsed.id = 'u1'").first().parsed.InterestInfos[0].interest == "kites"


def _strict_valid(line):
    """Brute-force validity of one interest line, written from the record rules."""

    def no_constants(name):
        raise ValueError(name)

    try:
        rec = json.loads(line, parse_constant=no_constants)
    except (TypeError, ValueError):
        return False
    if not isinstance(rec, dict) or not isinstance(rec.get("id", ""), (str, type(None))):
        return False
    elems = rec.get("InterestInfos")
    if elems is None:
        return True
    if not isinstance(elems, list):
        return False
    for e in elems:
        if not isinstance(e, dict):
            return False
        times = e.get("time")
        if not isinstance(e.get("interest"), (str, type(None))) or not isinstance(e.get("isActive"), (bool, type(None))):
            return False
        if times is not None and (not isinstance(times, list) or any(not isinstance(t, (str, type(None))) for t in times)):
            return False
    return True


def test_validity_matches_brute_force_on_tables(spark, data_root):
    for folder in ("odd", "sf0.01"):
        lines = spark.read.parquet(os.path.join(data_root, folder, "interest_json.parquet")).select("value")
        lines = lines.unionByName(_lines(spark, RECORDS + EDGE + BAD))
        got = with_strict_json(lines, "value", INTEREST_SCHEMA, "_r").select("value", F.col("_r").isNotNull().alias("ok")).collect()
        wrong = [r.value for r in got if r.ok != _strict_valid(r.value)]
        assert wrong == [], folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reading_json_decodes_to_the_same_rows(spark, data_root, folder):
    table = spark.read.parquet(os.path.join(data_root, folder, "activity_readings.parquet"))
    for encoded in (reading_jobs.rows_to_json(spark, os.path.join(data_root, folder)), reading_jobs.kafka_record_shaping(spark, os.path.join(data_root, folder))):
        decoded = encoded.select(F.from_json("value", table.schema).alias("r")).select("r.*")
        assert decoded.exceptAll(table).count() == 0 and table.exceptAll(decoded).count() == 0
        assert encoded.where(F.col("value").contains(":null")).count() == 0
    keys = reading_jobs.kafka_record_shaping(spark, os.path.join(data_root, folder)).select(F.decode("key", "UTF-8").alias("k"))
    assert keys.exceptAll(table.select(F.col("Device").alias("k"))).count() == 0


def _as_record(line):
    """The typed record of a valid line, by Python's JSON reader: (id, [(interest, time, isActive)])."""
    rec = json.loads(line)
    elems = rec.get("InterestInfos")
    if elems is not None:
        elems = [(e.get("interest"), e.get("time"), e.get("isActive")) for e in elems]
    return rec.get("id"), elems


def _spark_record(r):
    elems = r.InterestInfos
    if elems is not None:
        elems = [(e.interest, e.time, e.isActive) for e in elems]
    return r.id, elems


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_and_keep_all_hold_exactly_the_valid_records(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    lines = [r.value for r in spark.read.parquet(os.path.join(path, "interest_json.parquet")).collect()]
    expected = sorted((_as_record(v) for v in lines if _strict_valid(v)), key=repr)
    ingested = sorted((_spark_record(r) for r in interest_jobs.interest_ingest(spark, path).collect()), key=repr)
    assert ingested == expected
    kept = interest_jobs.parse_json_keep_all(spark, path).collect()
    assert sorted(r.value for r in kept) == sorted(lines)
    for r in kept:
        if _strict_valid(r.value):
            assert _spark_record(r.parsed) == _as_record(r.value)


@pytest.mark.parametrize("block", [3, 512])
def test_interest_pairs_equal_brute_force(spark, block):
    # Made-up elements: one id holds nearly everything, some flags and names are missing, rows repeat.
    some, names = random.Random(block), [f"n{i}" for i in range(25)] + ["Chess", "chess", " chess", "é"]
    rows_in = [("all", n, True) for n in names] + [(f"i{some.randrange(12)}", some.choice([*names, None]), some.choice([True, True, False, None])) for _ in range(150)]
    rows_in += [(None, "chess", True), ("alone", "only here", True), *rows_in[:20]]
    held = {}
    for i, name, active in rows_in:
        if active and i is not None and name is not None:
            held.setdefault(name, set()).add(i)
    want = [(a, b, len(held[a] & held[b]), len(held[a] & held[b]) / len(held[a] | held[b])) for a in held for b in held if a < b and held[a] & held[b]]
    df = spark.createDataFrame(rows_in, "id string, interest string, isActive boolean")
    assert rows(nested.interest_pairs(df, block)) == rows(want)
    assert nested.interest_pairs(df.limit(0)).count() == 0


def test_recommendations_are_new_and_best_first(spark):
    # Made-up elements; "chess" goes with "go" twice and with "art" and "bridge" once each.
    held = {"i1": ["chess", "go"], "i2": ["chess", "go", "art"], "i3": ["chess", "bridge"], "i4": ["chess"], "i5": ["alone"]}
    df = spark.createDataFrame([(i, n, True) for i, ns in held.items() for n in ns * 2] + [("i4", "go", False)], "id string, interest string, isActive boolean")
    got = {(r.id, r.position): (r.interest, r.score) for r in nested.recommend_interests(df, 2).collect()}
    assert got == {
        ("i1", 1): ("art", 2), ("i1", 2): ("bridge", 1), ("i2", 1): ("bridge", 1), ("i3", 1): ("go", 2), ("i3", 2): ("art", 1), ("i4", 1): ("go", 2), ("i4", 2): ("art", 1),
    }
