"""Text helpers: list splitting (JVM-side) and Unicode case folding (Arrow-batched)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def split_names(text: Column) -> Column:
    """Items of a comma-separated list, each stripped of U+0020 spaces only, blanks dropped.

    Tabs and other white space stay part of the name. A null list gives an
    empty array. Repeats are kept.
    """
    items = F.transform(F.split(F.coalesce(text, F.lit("")), ",", -1), lambda s: F.btrim(s, F.lit(" ")))
    return F.filter(items, lambda s: s != "")


@pandas_udf(StringType())
def _casefold_trim(s: pd.Series) -> pd.Series:
    return s.map(lambda v: v.strip().casefold() if isinstance(v, str) else v)


def casefold_trim(text: Column) -> Column:
    """White space trimmed at both ends, then full Unicode case folding.

    Spark's `lower` maps characters one to one and so misses foldings such as
    'ß' to 'ss'; Python's `str.casefold` is the Unicode definition, applied in
    Arrow batches.
    """
    return _casefold_trim(text)
