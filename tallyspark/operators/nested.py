"""Nested JSON records: encode, decode, validate, flatten and roll up.

The interest records hold an ``id`` and an array ``InterestInfos`` of
``(interest, time[], isActive)`` elements. Parsing uses a declared schema and
Spark's JSON reader inside the JVM; nothing runs per row in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.jsonschema import INTEREST_SCHEMA, with_strict_json
from tallyspark.functions.timefmt import check_day_bound
from tallyspark.session import ensure_checkpoint_dir


def rows_to_json(df: DataFrame) -> DataFrame:
    """One JSON object per row in column ``value``; nesting kept, null fields left out."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def parse_json(df: DataFrame, schema: T.StructType = INTEREST_SCHEMA, text_col: str = "value", out_col: str = "parsed") -> DataFrame:
    """Keep every row and add the parsed struct beside the raw text (open for bad lines)."""
    return df.select(F.col(text_col), F.from_json(F.col(text_col), schema).alias(out_col))


def parse_json_valid(df: DataFrame, schema: T.StructType = INTEREST_SCHEMA, text_col: str = "value") -> DataFrame:
    """Only the lines that parse whole into ``schema``, as typed top-level columns."""
    parsed = with_strict_json(df.select(text_col), text_col, schema, "_r")
    return parsed.where(F.col("_r").isNotNull()).select("_r.*")


def parse_lines(df: DataFrame, schema: T.StructType = INTEREST_SCHEMA, text_col: str = "value") -> DataFrame:
    """The text column and ``_r``, its record under ``schema`` (null when the line is invalid)."""
    return with_strict_json(df.select(text_col), text_col, schema, "_r")


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid records, rejected raw lines) of the output of :func:`parse_lines`."""
    text_col = [c for c in parsed.columns if c != "_r"][0]
    good = parsed.where(F.col("_r").isNotNull()).select("_r.*")
    bad = parsed.where(F.col("_r").isNull()).select(F.col(text_col))
    return good, bad


def split_valid(df: DataFrame, schema: T.StructType = INTEREST_SCHEMA, text_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(typed valid records, rejected raw lines) from one parse of the text column."""
    return split_parsed(parse_lines(df, schema, text_col))


def flatten_nested(records: DataFrame, array_col: str = "InterestInfos", id_col: str = "id") -> DataFrame:
    """One row per array element: id, 0-based ``pos`` and the element's fields.

    Records with a null or empty array give no rows (``posexplode``, not the outer form).
    """
    return records.select(F.col(id_col), F.posexplode(array_col).alias("pos", "_e")).select(id_col, "pos", "_e.*")


def active_list(records: DataFrame, array_col: str = "InterestInfos", id_col: str = "id") -> DataFrame:
    """Per record: names of active elements in array order, joined by commas.

    Duplicates stay; a null name prints as ``null``; no active element gives ``""``;
    a null array gives null. A map-only projection: no shuffle.
    """
    active = F.filter(F.col(array_col), lambda e: e.getField("isActive"))
    names = F.transform(active, lambda e: e.getField("interest"))
    return records.select(F.col(id_col), F.array_join(names, ",", "null").alias("interest"))


def active_set(elements: DataFrame, id_col: str = "id", placeholder: str | None = "") -> DataFrame:
    """Per id, the distinct active names sorted by code point and joined by commas.

    An inactive element (flag false or null) adds ``placeholder`` (``None`` adds
    nothing); an active element with a null name adds nothing. ``collect_set``
    is combined map-side, so a hot id ships one small set per task.
    """
    flag = F.col("isActive")
    item = F.when(flag, F.col("interest"))
    if placeholder is not None:
        item = item.otherwise(F.lit(placeholder))
    return elements.groupBy(id_col).agg(F.concat_ws(",", F.array_sort(F.collect_set(item))).alias("interest"))


def interest_popularity(elements: DataFrame) -> DataFrame:
    """Per non-null interest name: element count and distinct ids holding it active."""
    active_id = F.when(F.col("isActive"), F.col("id"))
    return (
        elements.where(F.col("interest").isNotNull())
        .groupBy("interest")
        .agg(
            F.count(F.lit(1)).alias("elements"),
            F.countDistinct(active_id).alias("active_ids"),
        )
    )


def interest_pairs(elements: DataFrame, block: int = 512) -> DataFrame:
    """Pairs of interests that at least one id holds active together.

    Returns ``interest_a, interest_b, both_ids, overlap``, the names in code-point
    order. ``overlap`` is ``both_ids`` over the ids that hold at least one of the two.

    An id with many interests has very many pairs. Its names are therefore dealt into
    blocks of about ``block`` by a hash, and every two of its blocks meet in a group of
    their own. So the pairs of one id are spread over many tasks, and are counted
    there before they are shuffled.
    """
    ensure_checkpoint_dir(elements.sparkSession)
    held = elements.where("isActive AND id IS NOT NULL AND interest IS NOT NULL").select("id", "interest").distinct().checkpoint(eager=True)
    holders = held.groupBy("interest").agg(F.count(F.lit(1)).alias("_ids"))
    sizes = held.groupBy("id").agg(F.ceil(F.count(F.lit(1)) / block).alias("_blocks")).where("_blocks > 0")
    blocks = (
        held.join(sizes, "id")
        .groupBy("id", "_blocks", F.pmod(F.xxhash64("interest"), F.col("_blocks")).alias("_own"))
        .agg(F.collect_list("interest").alias("_names"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
        .select("id", "_own", "_names", F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"))
    )
    low = blocks.where("_own = _low").select("id", "_low", "_high", F.col("_names").alias("_a"))
    high = blocks.where("_own = _high").select("id", "_low", "_high", F.col("_names").alias("_b"))
    met = low.join(high, ["id", "_low", "_high"]).select("_low", "_high", F.explode("_a").alias("_a"), "_b").select("_low", "_high", "_a", F.explode("_b").alias("_b"))
    # Within one block each pair comes in both orders, so one of them goes.
    pairs = met.where("_low < _high OR _a < _b").groupBy(F.least("_a", "_b").alias("interest_a"), F.greatest("_a", "_b").alias("interest_b")).agg(F.count(F.lit(1)).alias("both_ids"))
    of_a, of_b = (holders.select(F.col("interest").alias(f"interest_{side}"), F.col("_ids").alias(f"_{side}")) for side in "ab")
    either = F.col("_a") + F.col("_b") - F.col("both_ids")
    return pairs.join(of_a, "interest_a").join(of_b, "interest_b").select("interest_a", "interest_b", "both_ids", (F.col("both_ids") / either).alias("overlap"))


def recommend_interests(elements: DataFrame, most: int = 5) -> DataFrame:
    """Per id, the interests it does not hold that most often go together with those it holds.

    Returns ``id, position, interest, score``, at most ``most`` rows per id. The score of
    an interest sums, over the held ones, how many ids hold both. Ties go to the first
    name in code-point order.
    """
    held = elements.where("isActive AND id IS NOT NULL AND interest IS NOT NULL").select("id", "interest").distinct()
    pairs = interest_pairs(elements).select("interest_a", "interest_b", "both_ids").checkpoint(eager=True)
    both_ways = pairs.toDF("interest", "other", "both_ids").union(pairs.select("interest_b", "interest_a", "both_ids"))
    scores = held.join(both_ways, "interest").groupBy("id", F.col("other").alias("interest")).agg(F.sum("both_ids").alias("score"))
    best = Window.partitionBy("id").orderBy(F.desc("score"), "interest")
    new = scores.join(held, ["id", "interest"], "left_anti").withColumn("position", F.row_number().over(best))
    return new.where(F.col("position") <= most).select("id", "position", "interest", "score")


def interest_activity_in_range(elements: DataFrame, start: str, end: str) -> DataFrame:
    """Elements with at least one ``yyMMdd`` time between ``start`` and ``end``, inclusive.

    A time counts if it is exactly 6 digits naming a real date in 2000-2099. Valid
    strings sort in date order, so the range test is a string comparison.
    """
    check_day_bound(start)
    check_day_bound(end)

    def matches(t):
        valid = t.rlike(r"^[0-9]{6}$") & F.try_to_date(F.concat(F.lit("20"), t), "yyyyMMdd").isNotNull()
        return valid & (t >= F.lit(start)) & (t <= F.lit(end))

    n = F.coalesce(F.size(F.filter(F.col("time"), matches)), F.lit(0))
    out = elements.select("id", "pos", "interest", "isActive", n.cast("int").alias("n_times"))
    return out.where(F.col("n_times") > 0)


def roundtrip(records: DataFrame, schema: T.StructType = INTEREST_SCHEMA) -> DataFrame:
    """Encode typed records to JSON text and decode them again with the declared schema."""
    text = rows_to_json(records)
    return text.select(F.from_json("value", schema).alias("_r")).select("_r.*")
