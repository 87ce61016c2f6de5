"""What a log said at a moment, and corrections of stored days."""

import datetime as dt
import random

from pyspark.sql import functions as F

from frameyard.operators.asof import as_of
from frameyard.plans.refresh import refresh_warehouse
from frameyard.plans.repair import _corrections, backfill_user_activity

NOON = dt.datetime(2026, 1, 1, 12)
STEPS = ("dim_user", "dim_date", "fact_mediafile_activity")


def test_the_last_entry_at_or_before_a_row_counts(spark):
    rng = random.Random(5)
    times = [NOON + dt.timedelta(hours=rng.randrange(200)) for _ in range(40)]
    log = [(i, rng.choice([1, 1, 2, None]), rng.choice(times), rng.choice("abc")) for i in range(60)]
    rows = [(i, rng.choice([1, 2, 3, None]), rng.choice([*times, None]), "clash") for i in range(200)]
    want = []
    for i, user, at, _ in rows:
        past = [(t, k, v) for k, u, t, v in log if user is not None and at is not None and u == user and t <= at]
        want.append((i, max(past)[2] if past else None))
    asked = spark.createDataFrame(rows, "id long, user long, at timestamp, state string")
    entries = spark.createDataFrame(log, "id long, user long, since timestamp, setting string")
    for period in ("day", "month"):
        got = as_of(asked, "at", entries, "since", "user", ["setting"], period=period)
        assert got.columns == ["id", "user", "at", "state", "setting"]
        assert sorted((r.id, r.setting) for r in got.collect()) == want


def sources(spark, users, files):
    return {
        "users": spark.createDataFrame([(u, f"{u}@example.com", "name") for u in users], "id long, email string, display_name string"),
        "mediafiles": spark.createDataFrame([(i, u, f"m/{i}", False, None, t) for i, u, t in files], "id long, user_id long, object_storage_url string, is_favorite boolean, trashed_datetime timestamp, uploaded_datetime timestamp"),
    }


def test_late_files_and_users_are_backfilled_once(spark, store):
    day = lambda d: dt.datetime(2020, 1, d, 12)
    files = [(1, 1, day(2)), (2, 2, day(3)), (3, 1, day(6))]
    refresh_warehouse(store, sources(spark, [1, 2], files), "2020-01-06", steps=STEPS)
    # File 4 arrives late, with user 3, who has no row for the days stored so far.
    files += [(4, 2, day(5)), (5, 3, day(4))]
    late = sources(spark, [1, 2, 3], files)
    refresh_warehouse(store, late, "2020-01-08", steps=STEPS)
    before = store.read("fact_mediafile_activity")
    kept = before.where("date_key >= 7").withColumn("file", F.input_file_name()).select("file").distinct().count()

    got = {r.user_key: tuple(r)[1:] for r in backfill_user_activity(store, late["mediafiles"]).collect()}
    assert got == {2: (dt.date(2020, 1, 5), 2, 0), 3: (dt.date(2020, 1, 2), 0, 5)}
    whole = store.__class__(spark, store.root + "-whole")
    refresh_warehouse(whole, late, "2020-01-08", steps=STEPS)
    fixed = store.read("fact_mediafile_activity")
    assert sorted(fixed.collect()) == sorted(whole.read("fact_mediafile_activity").collect())
    # Days that were right are still read from the files they were in.
    files_now = fixed.where("date_key >= 7").withColumn("file", F.input_file_name()).select("file").distinct().count()
    assert kept == files_now and {s.seg for s in store._catalog()["fact_mediafile_activity"] if s.days[-1][-1] > 7} == {2}

    version = store.version()
    assert not backfill_user_activity(store, late["mediafiles"]).collect() and store.version() == version


def test_nothing_stored_needs_no_backfill(spark, store):
    assert not backfill_user_activity(store, sources(spark, [1], [(1, 1, NOON)])["mediafiles"]).collect()


def test_corrections_are_counted_without_shuffling_dense_rows(spark):
    schema = "user_key long, date_key long, num_files_uploaded_today long, total_files long, total_trashed_files long"
    before = [(1, d, 0, 1, 0) for d in range(1, 101)] + [(2, d, 0, 5, 0) for d in range(1, 101)]
    after = [(1, d, int(d == 40), 1 + (d >= 40), 0) for d in range(1, 103)] + [(2, d, 0, 5, 0) for d in range(1, 101)] + [(3, d, 0, 0, 0) for d in range(31, 101)]
    before, after = (spark.createDataFrame(rows, schema) for rows in (before, after))
    got = _corrections(before, after)
    assert sorted(map(tuple, got.collect())) == [(1, 40, 61, 2), (3, 31, 0, 70)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "partial_bit_or" in plan[plan.rindex("Exchange") :]
