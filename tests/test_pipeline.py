import glob
import uuid

import pyarrow.parquet as pq
import pytest

from tallyspark.plans import wordcount_job
from tallyspark.sinks.writers import write, write_files
from tallyspark.sources.files import read_files, read_json_inferred, read_lines
from tests.helpers import rows


def _derby():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def test_read_files_union_list_and_string(spark, tmp):
    df = spark.range(10).selectExpr("id", "id % 3 AS g")
    write_files(df.where("g = 0"), f"{tmp}/p0")
    write_files(df.where("g <> 0"), f"{tmp}/p1")
    assert rows(read_files(spark, [f"{tmp}/p0", f"{tmp}/p1"])) == rows(df)
    assert rows(read_files(spark, f"{tmp}/p0,{tmp}/p1")) == rows(df)


def test_lines_and_json_round_trip(spark, tmp):
    # Made-up lines with tabs, carriage returns, blanks and non-ASCII text.
    lines = ["a\tb", "", "  ", "x\ry", "ﬁ café ß 漢字 \U0001F600"]
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.option("lineSep", "\n").text(f"{tmp}/t")
    assert sorted(r.value for r in read_lines(spark, f"{tmp}/t").collect()) == sorted(lines)
    df = spark.createDataFrame([(1, None, 0.1), (2, "b", None)], "b_id long, a_name string, c double")
    df.write.json(f"{tmp}/j")
    back = read_json_inferred(spark, f"{tmp}/j")
    assert back.columns == ["a_name", "b_id", "c"]
    assert rows(back.select("b_id", "a_name", "c")) == rows(df)


def test_wordcount_cli_fails_without_paths(spark, tmp):
    assert wordcount_job.main(["--input", tmp]) != 0
    with pytest.raises(ValueError):
        wordcount_job.run(spark, "", tmp)
    spark.createDataFrame([("b a b",), ("a",)], "value string").write.text(f"{tmp}/in/sub")
    wordcount_job.run(spark, f"{tmp}/in", f"{tmp}/out")
    assert [tuple(r) for r in spark.read.parquet(f"{tmp}/out").collect()] == [("a", 2), ("b", 2)]


def test_wordcount_output_files_hold_the_order(spark, data_root, tmp):
    lines = spark.read.parquet(f"{data_root}/sf0.01/prose_lines.parquet").select("value")
    lines.repartition(5).write.text(f"{tmp}/in")
    wordcount_job.run(spark, f"{tmp}/in", f"{tmp}/out")
    # Part files in name order, rows in file order: the written order itself.
    written = [r for f in sorted(glob.glob(f"{tmp}/out/part-*.parquet")) for r in pq.read_table(f).to_pylist()]
    keys = [(-r["n"], r["word"].encode("utf-32-be")) for r in written]
    assert len(written) > 100 and keys == sorted(keys)
