"""Daily snapshots: equal to counting the files of every day, and expanded after the last shuffle."""

from __future__ import annotations

import datetime as dt
import random

from frameyard.operators.facts import user_daily_activity
from frameyard.operators.load import DayRange

START = dt.date(2026, 1, 1)


def _snapshot(spark, files, users, days):
    dim = spark.createDataFrame([(u, 100 + u) for u in users], "user_id long, id long")
    media = spark.createDataFrame(files, "user_id long, uploaded_datetime timestamp, trashed_datetime timestamp")
    return user_daily_activity(dim, media.selectExpr("*", "false as is_favorite"), DayRange(START, START + dt.timedelta(days - 1)), START, 1)


def test_snapshot_equals_a_count_for_every_day(spark):
    rng = random.Random(7)
    noon = lambda day: dt.datetime(2026, 1, 1, 12) + dt.timedelta(day)
    files = []
    for _ in range(60):
        up = rng.randrange(-20, 110)
        files.append((rng.choice([1, 1, 2]), noon(up), noon(up + rng.randrange(-3, 60)) if rng.random() < 0.5 else None))
    for days in (1, 29, 30, 31, 100):
        want = []
        for user in (1, 2, 3):
            own = [((up.date() - START).days, max((t.date() - START).days, (up.date() - START).days) if t else None) for u, up, t in files if u == user]
            for day in range(days):
                trashed = sum(t is not None and t <= day for _, t in own)
                want.append((100 + user, day + 1, sum(up == day for up, _ in own), sum(up <= day for up, _ in own) - trashed, trashed))
        got = _snapshot(spark, files, (1, 2, 3), days).select("user_key", "date_key", "num_files_uploaded_today", "total_files", "total_trashed_files")
        assert sorted(map(tuple, got.collect())) == want


def test_dense_rows_are_not_shuffled(spark):
    plan = _snapshot(spark, [(1, dt.datetime(2026, 1, 5), None)], (1,), 400)._jdf.queryExecution().executedPlan().toString()
    last_expansion = plan.index("Generate explode(sequence(from")
    assert "Exchange" not in plan[:last_expansion]
    assert "Exchange" in plan[last_expansion:]


def test_stored_days_take_little_space(spark, store):
    users, days = 5000, 31
    dim = spark.range(users).selectExpr("id as user_id", "id + 1 as id")
    media = spark.range(users).selectExpr("(id * 7919) % 5000 as user_id", "timestamp'2026-01-05' as uploaded_datetime", "cast(null as timestamp) as trashed_datetime", "false as is_favorite")
    rows = user_daily_activity(dim, media, DayRange(START, START + dt.timedelta(days - 1)), START, 1)
    with store.transaction() as tx:
        tx.append("fact_mediafile_activity", rows, placed=True)
    stored = store.read("fact_mediafile_activity")
    assert stored.count() == users * days
    sizes = stored.selectExpr("_metadata.file_path", "_metadata.file_size").distinct().collect()
    assert sum(r.file_size for r in sizes) < 2 * users * days


def test_a_task_finishes_a_day_of_many_users_before_the_next(spark):
    days = 40
    dim = spark.range(1000).selectExpr("id as user_id", "id + 1 as id")
    media = spark.range(1000).selectExpr("id as user_id", "timestamp'2026-01-05' as uploaded_datetime", "timestamp'2026-01-20' as trashed_datetime", "false as is_favorite")
    rows = user_daily_activity(dim, media, DayRange(START, START + dt.timedelta(days - 1)), START, 1)
    tasks = rows.select("date_key", "user_key").rdd.glom().map(lambda part: [tuple(r) for r in part]).collect()
    assert sum(map(len, tasks)) == 1000 * days
    assert all(part == sorted(part) for part in tasks)
