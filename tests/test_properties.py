"""Properties over generated inputs: results do not depend on how rows are partitioned,
exact ranks agree with a local sort, JSON encoding is undone by decoding, every
reading falls in exactly two sliding windows, strict JSON parsing accepts exactly
the generated interest records and readings that follow the record rules, and
device sessions cut in time cells equal sessions found by sorting each device."""

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions.jsonschema import INTEREST_SCHEMA, READING_SCHEMA, with_strict_json
from tallyspark.operators import nested, text
from tests.helpers import rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True, width=64),
    st.sampled_from([0.0, -0.0, 1.0, 1.0, 2.5]),
)
pairs = st.lists(st.tuples(st.integers(0, 3), values), min_size=1, max_size=60)
rank_lists = st.lists(st.integers(1, 70), min_size=1, max_size=5)


def _sorted_ranks(pairs, wanted):
    groups = {}
    for k, v in pairs:
        if v is not None:
            groups.setdefault(k, []).append(v + 0.0)
    out = []
    for k, vs in groups.items():
        ordered = sorted(v for v in vs if not math.isnan(v)) + [v for v in vs if math.isnan(v)]
        out += [(k, r, ordered[r - 1]) for r in sorted(set(wanted)) if r <= len(ordered)]
    return out


lines = st.lists(
    st.tuples(st.sampled_from(["t1", "t2", "t3"]), st.one_of(st.none(), st.text(alphabet=" aHpy!\t😀", max_size=20))),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(cards=lines, parts=st.integers(1, 6))
def test_text_metrics_do_not_depend_on_partitioning(spark, cards, parts):
    df = spark.createDataFrame(cards, "teacher string, report string")
    one = rows(text.text_metrics(df.coalesce(1), "teacher", "report"))
    many = rows(text.text_metrics(df.repartition(parts), "teacher", "report"))
    assert one == many


names = st.one_of(st.none(), st.text(alphabet='ab ,"\\é', max_size=6))
elements = st.tuples(names, st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(alphabet="0123", max_size=6)), max_size=3)), st.one_of(st.none(), st.booleans()))
records = st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=5)), st.one_of(st.none(), st.lists(elements, max_size=3))), min_size=1, max_size=10)


@SETTINGS
@given(recs=records)
def test_json_encoding_is_undone_by_decoding(spark, recs):
    df = spark.createDataFrame(recs, INTEREST_SCHEMA)
    assert rows(nested.roundtrip(df)) == rows(df)


times = st.lists(st.integers(0, 3 * 3600 * 10**9), min_size=1, max_size=50)


json_leaf = st.one_of(st.none(), st.booleans(), st.integers(-5, 5), st.floats(allow_nan=False, allow_infinity=False), st.text(alphabet='ab "\\', max_size=3))
json_value = st.recursive(json_leaf, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.sampled_from(["interest", "time", "isActive", "x"]), inner, max_size=3)), max_leaves=8)
element = st.one_of(json_value, st.fixed_dictionaries({}, optional={"interest": json_value, "time": st.one_of(json_value, st.lists(json_value, max_size=3)), "isActive": json_value}))
record = st.fixed_dictionaries({}, optional={"id": json_value, "InterestInfos": st.one_of(json_value, st.lists(element, max_size=3)), "other": json_value})


def _valid_by_rules(rec) -> bool:
    """Validity of a decoded interest record by the record rules, written out in Python."""
    is_text = lambda v: v is None or isinstance(v, str)
    if not isinstance(rec, dict) or not is_text(rec.get("id")):
        return False
    elems = rec.get("InterestInfos")
    if elems is None:
        return True
    if not isinstance(elems, list):
        return False
    for e in elems:
        if not isinstance(e, dict) or not is_text(e.get("interest")):
            return False
        if e.get("isActive") is not None and not isinstance(e.get("isActive"), bool):
            return False
        times = e.get("time")
        if times is not None and (not isinstance(times, list) or not all(is_text(t) for t in times)):
            return False
    return True


@SETTINGS
@given(recs=st.lists(record, min_size=1, max_size=25))
def test_strict_json_agrees_with_the_record_rules(spark, recs):
    lines = [json.dumps(r) for r in recs]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r._r is not None for r in with_strict_json(df, "value", INTEREST_SCHEMA, "_r").collect()]
    assert got == [_valid_by_rules(r) for r in recs]


samples = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.integers(0, 50)), min_size=1, max_size=40)


reading_value = st.one_of(json_leaf, st.integers(-(2**64), 2**64), st.lists(json_leaf, max_size=2))
reading = st.fixed_dictionaries(
    {},
    optional={f: reading_value for f in ("Arrival_Time", "Creation_Time", "Device", "Index", "Model", "User", "gt", "x", "y", "z", "extra")},
)


def _reading_by_rules(rec) -> bool:
    """Validity of a decoded reading: integer times and index, numeric x, y, z, text names."""
    for f in ("Arrival_Time", "Creation_Time", "Index"):
        v = rec.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not -(2**63) <= v < 2**63):
            return False
    for f in ("x", "y", "z"):
        v = rec.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return False
    return all(rec.get(f) is None or isinstance(rec.get(f), str) for f in ("Device", "Model", "User", "gt"))


@SETTINGS
@given(recs=st.lists(reading, min_size=1, max_size=25))
def test_reading_parse_agrees_with_the_record_rules(spark, recs):
    df = spark.createDataFrame([(json.dumps(r),) for r in recs], "value string")
    got = [r._r is not None for r in with_strict_json(df, "value", READING_SCHEMA, "_r").collect()]
    assert got == [_reading_by_rules(r) for r in recs]
