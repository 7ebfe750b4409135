"""Declared schemas of the nested JSON records and a strict JSON parse.

Spark's JSON reader is lenient by default: it accepts single quotes and
keeps a half-parsed struct for a record that fails. ``with_strict_json``
turns both off, so a record is either fully typed or rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One element of a user's interest list.
INTEREST_ELEMENT = T.StructType(
    [
        T.StructField("interest", T.StringType()),
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("isActive", T.BooleanType()),
    ]
)

# A user's interest record: an id and an array of interest elements.
INTEREST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("InterestInfos", T.ArrayType(INTEREST_ELEMENT)),
    ]
)

# One phone sensor reading, with its fields in the order a JSON reader infers them.
READING_SCHEMA = T.StructType(
    [
        T.StructField("Arrival_Time", T.LongType()),
        T.StructField("Creation_Time", T.LongType()),
        T.StructField("Device", T.StringType()),
        T.StructField("Index", T.LongType()),
        T.StructField("Model", T.StringType()),
        T.StructField("User", T.StringType()),
        T.StructField("gt", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]

CORRUPT_FIELD = "_corrupt_record"

STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "false",
}



def _has_text(dt: T.DataType) -> bool:
    """Whether a string field sits anywhere in ``dt``."""
    if isinstance(dt, T.StringType):
        return True
    if isinstance(dt, T.StructType):
        return any(_has_text(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _has_text(dt.elementType)
    return False


def _shadow(dt: T.DataType) -> T.DataType:
    """``dt`` with every string leaf read as a variant, which keeps the JSON kind of the value."""
    if isinstance(dt, T.StringType):
        return T.VariantType()
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _shadow(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_shadow(dt.elementType), True)
    return dt


def _shape_ok(c: Column, dt: T.DataType) -> Column | None:
    """True when the shadow-parsed value ``c`` holds the JSON kinds ``dt`` declares.

    Only what Spark's JSON reader lets through is checked here: text where a
    string is declared must be a JSON string (or null), and an array of objects
    may not hold a null. Numbers, booleans and the object/array shape are
    checked by the reader itself. Returns None when nothing below ``dt`` needs
    checking.
    """
    if isinstance(dt, T.StringType):
        # A JSON null reports as VOID and an absent field gives SQL null: both pass.
        return F.coalesce(F.schema_of_variant(c).isin("STRING", "VOID"), F.lit(True))
    if isinstance(dt, T.StructType):
        checks = [x for f in dt.fields if (x := _shape_ok(c.getField(f.name), f.dataType)) is not None]
        if not checks:
            return None
        ok = checks[0]
        for x in checks[1:]:
            ok = ok & x
        return ok
    if isinstance(dt, T.ArrayType):
        elem = dt.elementType
        if not (isinstance(elem, T.StructType) or _has_text(elem)):
            return None

        def item_ok(e: Column) -> Column:
            inner = _shape_ok(e, elem)
            inner = F.lit(True) if inner is None else inner
            # An element of an array of objects must itself be an object, not null.
            return (e.isNotNull() & inner) if isinstance(elem, T.StructType) else inner

        return F.coalesce(F.forall(c, item_ok), F.lit(True))
    return None


def _typed(c: Column, dt: T.DataType) -> Column:
    """The shadow-parsed value ``c`` with its variant leaves turned back into strings."""
    if not _has_text(dt):
        return c
    if isinstance(dt, T.StringType):
        return F.variant_get(c, "$", "string")
    if isinstance(dt, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[_typed(c.getField(f.name), f.dataType).alias(f.name) for f in dt.fields]))
    return F.transform(c, lambda e: _typed(e, dt.elementType))


def with_strict_json(df: DataFrame, text: Column | str, schema: T.StructType, out_col: str) -> DataFrame:
    """``df`` plus ``out_col``: ``text`` parsed with ``schema``, null unless the whole record matches.

    A record fails when it is not one JSON object, is broken, has text after the
    object, holds NaN or Infinity, or holds a value of the wrong type (a quoted
    ``"true"`` for a boolean, a number for an array, a quoted number for a
    double, a number or object for a string, a null element in an array of
    objects). Unknown fields are ignored and absent fields are null, as usual.

    Spark's reader turns any token into text for a string field, so the text is
    read once with string leaves as variants: the checks see each leaf's JSON
    kind, and the record takes the strings back out. The parse sits in its own
    projection, so the checks and the record do not parse the text again.
    """
    c = F.col(text) if isinstance(text, str) else text
    # Both parsers stop after the first value. So the text is read as the only element
    # of an array, followed by a mark that it cannot hold itself.
    mark = F.hex(F.xxhash64(c))
    wrapped = F.concat(F.lit('{"r":['), c, F.lit('],"end":"'), mark, F.lit('"}'))
    outer = T.StructType([T.StructField("r", T.ArrayType(_shadow(schema))), T.StructField("end", T.StringType()), T.StructField(CORRUPT_FIELD, T.StringType())])
    staged = df.withColumn("__json", F.from_json(wrapped, outer, STRICT_JSON_OPTIONS))
    whole = F.col("__json")
    parsed = F.get(whole.getField("r"), F.lit(0))
    ok = whole.getField(CORRUPT_FIELD).isNull() & (F.size(whole.getField("r")) == 1) & parsed.isNotNull() & (whole.getField("end") == mark)
    shape = _shape_ok(parsed, schema)
    if shape is not None:
        ok = ok & shape
    record = F.when(ok, F.struct(*[_typed(parsed.getField(f.name), f.dataType).alias(f.name) for f in schema.fields]))
    return staged.withColumn(out_col, record).drop("__json")
