"""Token expressions for the single-space rule.

A line splits on U+0020 only, as Java's ``String.split(" ")`` does: leading and
inner empty tokens stay, trailing empty tokens go, the empty line is one empty
token and a line of only spaces has no tokens. Tabs and other whitespace never
split. Everything stays a JVM expression, so whole-stage codegen keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Array of tokens of ``line``; null for a null line."""
    s = _col(line)
    # rtrim with an explicit space trims U+0020 only, never tabs.
    trimmed = F.rtrim(s, F.lit(" "))
    return (
        F.when(s.isNull(), F.lit(None))
        .when(s == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def token_lengths(words: Column | str) -> Column:
    """Length in Unicode code points of each token (an emoji counts 1)."""
    return F.transform(_col(words), lambda w: F.length(w))


def keyword_mentions(words: Column | str, keyword: str) -> Column:
    """How many tokens equal ``keyword`` once lower-cased; punctuation must match too."""
    kw = keyword.lower()
    return F.size(F.filter(_col(words), lambda w: F.lower(w) == F.lit(kw)))
