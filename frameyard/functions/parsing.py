"""Typing feed text: booleans and ISO 8601 timestamps, JVM-side.

Feed booleans come in many spellings. The accepted words, after trimming white
space and ignoring case:

    true:  true, t, yes, y, on, 1
    false: false, f, no, n, off, 0

With `prefixes=True` the unique prefixes of true, false, yes and no and the
prefix "of" of off are accepted too (tr, tru, fa, fal, fals, ye), which is how
the preference feed is typed.

Timestamps must be ISO 8601 date-times: a date, `T` or a space, hours, minutes
and seconds, an optional fraction and an optional zone (`Z`, `+hh`, `+hhmm`,
`+hh:mm`). A time without a zone is read as UTC, independent of the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")
TRUE_PREFIX_WORDS = ("tr", "tru", "ye")
FALSE_PREFIX_WORDS = ("fa", "fal", "fals", "of")

ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_HAS_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"
_EDGE_SPACE = r"^\s+|\s+$"


def _clean(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, _EDGE_SPACE, ""))


def parse_bool(text: Column, prefixes: bool = False) -> Column:
    """Boolean of a text value; null for null, empty or unknown text."""
    t = _clean(text)
    true_words = TRUE_WORDS + (TRUE_PREFIX_WORDS if prefixes else ())
    false_words = FALSE_WORDS + (FALSE_PREFIX_WORDS if prefixes else ())
    return F.when(t.isin(*true_words), F.lit(True)).when(t.isin(*false_words), F.lit(False))


def is_iso_timestamp(text: Column) -> Column:
    return text.rlike(ISO_TIMESTAMP)


def parse_timestamp(text: Column) -> Column:
    """Timestamp of ISO 8601 text; null for null, empty or malformed text."""
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(is_iso_timestamp(text), zoned.try_cast("timestamp"))


def typed_bool_or_fail(text: Column, what: str, prefixes: bool = False) -> Column:
    """Boolean of non-null text, raising for text that is not a boolean. Null stays null."""
    b = parse_bool(text, prefixes)
    return F.when(text.isNull(), F.lit(None).cast("boolean")).when(b.isNotNull(), b).otherwise(
        F.raise_error(F.concat(F.lit(f"{what}: not a boolean: '"), text, F.lit("'"))).cast("boolean")
    )


def typed_timestamp_or_fail(text: Column, what: str) -> Column:
    """Timestamp of non-empty text, raising for malformed text. Null and empty give null."""
    t = parse_timestamp(text)
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("timestamp"))
        .when(t.isNotNull(), t)
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what}: not an ISO 8601 time: '"), text, F.lit("'"))).cast(
                "timestamp"
            )
        )
    )
