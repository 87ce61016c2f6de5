import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from frameyard.functions.parsing import typed_bool_or_fail
from frameyard.operators.dimensions import dim_date_extend
from frameyard.schemas import DIM_DATE
from frameyard.session import new_location
from frameyard.sources.io import read_typed_csv


def test_calendar_first_load_and_extension(spark):
    empty = spark.createDataFrame([], DIM_DATE.schema)
    first = dim_date_extend(empty, "2020-01-03", "2020-01-01")
    assert first.count() == 1830
    row = first.where(F.col("full_date") == dt.date(2020, 1, 6)).first()
    assert (row.id, row.day, row.day_of_week, row.day_name, row.month, row.month_name, row.year) == (6, 6, 1, "Monday", 1, "January", 2020)
    more = dim_date_extend(first, "2020-01-04", "2020-01-01")
    assert [(r.id, r.full_date) for r in more.collect()] == [(1831, dt.date(2025, 1, 4))]
    # Up to date: nothing to add.
    assert dim_date_extend(first.unionByName(more), "2020-01-04", "2020-01-01").count() == 0


def _write(path, text):
    os.makedirs(path)
    with open(os.path.join(path, "p.csv"), "w") as fh:
        fh.write(text)


def test_typed_csv_types_or_fails(spark):
    cols = ("user_email", "dark_theme", "is_ai")
    typers = {c: (lambda col, c=c: typed_bool_or_fail(col, c, prefixes=True)) for c in ("dark_theme", "is_ai")}
    good = new_location(spark, "prefs").replace("file:", "")
    # Made-up addresses.
    _write(good, "user_email,dark_theme,is_ai\na@example.com, TRUE ,0\nb@example.com,fal,\n")
    rows = sorted(map(tuple, read_typed_csv(spark, good, cols, typers).collect()))
    assert rows == [("a@example.com", True, False), ("b@example.com", False, None)]
    bad = new_location(spark, "prefs").replace("file:", "")
    _write(bad, 'user_email,dark_theme,is_ai\na@example.com,maybe,0\nb@example.com,"",1\n')
    with pytest.raises(Exception):
        read_typed_csv(spark, bad, cols, typers).collect()
