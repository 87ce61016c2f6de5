"""Where dimensions and source disagree."""

import datetime as dt

from frameyard.operators.quality import changed_rows
from frameyard.plans.repair import source_drift

T0, T1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)


def test_every_difference_is_found(spark):
    frame = spark.createDataFrame
    owned = "id long, user_id long, name string"
    sources = {
        "users": frame([(1, "a@x.example", "A"), (2, "b@x.example", "B"), (3, "c@x.example", "C")], "id long, email string, display_name string"),
        "mediafiles": frame([(1, T0), (2, T0), (500, T0)], "id long, uploaded_datetime timestamp"),
        "albums": frame([(1, 1, "same"), (2, 1, "renamed"), (3, 1, "new"), (4, 99, "no owner"), (5, 1, "came back"), (6, 99, "renamed, no owner")], owned),
        "tags": frame([(1, 1, "same")], owned),
    }
    loaded = "id long, {} long, name string, user_key long, is_deleted boolean"
    dimensions = {
        "dim_user": frame([(1, 1, "a@x.example", "a"), (2, 2, "b@x.example", "B"), (3, 9, "gone@x.example", "G")], "id long, user_id long, email string, display_name string"),
        "dim_mediafile": frame([(1, 1, T0), (2, 2, T1)], "id long, mediafile_id long, uploaded_datetime timestamp"),
        "dim_album": frame([(1, 1, "same", 1, False), (2, 2, "old", 1, False), (3, 7, "lingers", 1, False), (4, 8, "flagged", 1, True), (5, 5, "came back", 1, True), (6, 6, "old", 1, True)], loaded.format("album_id")),
        "dim_tag": frame([(1, 1, "same", 1, False)], loaded.format("tag_id")),
    }
    want = {
        ("dim_user", 1, "outdated"), ("dim_user", 3, "missing"), ("dim_user", 9, "lingering"),
        ("dim_mediafile", 2, "outdated"), ("dim_mediafile", 500, "missing"),
        ("dim_album", 2, "outdated"), ("dim_album", 3, "missing"), ("dim_album", 6, "outdated"), ("dim_album", 7, "lingering"),
    }
    for ranges in (1, 4096):
        got = [tuple(r) for r in source_drift(dimensions, sources, ranges).collect()]
        assert set(got) == want and len(got) == len(want)
    assert not source_drift({**dimensions, **{n: dimensions[n].where("id < 0") for n in dimensions}}, {n: s.where("id < 0") for n, s in sources.items()}).collect()


def test_changed_rows_are_found_in_the_groups_that_differ(spark):
    a = spark.createDataFrame([(d, k) for d in range(5) for k in range(4)] + [(2, 1)], "date_key long, k long")
    b = spark.createDataFrame([(d, k) for d in range(5) for k in range(4) if (d, k) != (3, 3)] + [(4, 9)], "date_key long, k long")
    for day in ("date_key", None):
        assert sorted(map(tuple, changed_rows(a, b, day).collect())) == [(2, 1), (3, 3), (4, 9)]
        same = changed_rows(a, a, day)
        assert not same.collect() and "Exchange" not in same._jdf.queryExecution().executedPlan().toString()
