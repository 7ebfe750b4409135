"""Column expressions shared by the operators: tokens, time strings, JSON schemas."""

from tallyspark.functions.text import tokens, token_lengths, keyword_mentions
from tallyspark.functions.timefmt import (
    event_time_from_nanos,
    hour_start,
    utc_date,
    parse_hour_string,
    parse_day_string,
    check_hour_bound,
    check_day_bound,
)
from tallyspark.functions.jsonschema import (
    INTEREST_SCHEMA,
    INTEREST_ELEMENT,
    READING_SCHEMA,
    READING_COLUMNS,
    with_strict_json,
)

__all__ = [
    "tokens",
    "token_lengths",
    "keyword_mentions",
    "event_time_from_nanos",
    "hour_start",
    "utc_date",
    "parse_hour_string",
    "parse_day_string",
    "check_hour_bound",
    "check_day_bound",
    "INTEREST_SCHEMA",
    "INTEREST_ELEMENT",
    "READING_SCHEMA",
    "READING_COLUMNS",
    "with_strict_json",
]
