"""Finding and repairing what the loads' bookmarks miss when the source changes behind them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameyard.operators import facts as FX
from frameyard.operators.load import DayRange
from frameyard.operators.quality import differing_groups
from frameyard.plans.refresh import assert_dense
from frameyard.session import staged
from frameyard.sources.store import TableStore, key_ranges

ACTIVITY = "fact_mediafile_activity"
GRAIN = ["date_key", "user_key"]
MEASURES = ["num_files_uploaded_today", "total_files", "total_trashed_files"]
CORRECTIONS = "user_key long, first_date date, rows_changed long, rows_added long"


def backfill_user_activity(store: TableStore, mediafiles: DataFrame, user_groups: int = 4096) -> DataFrame:
    """Correct the stored days of the user activity snapshot that `mediafiles` no longer gives.

    Files may have arrived after the days they were uploaded on had been stored, and
    users after those days. Wrong days are found by comparing hash sums per day, and
    only these are written again, as one new version. Of `user_groups` groups of
    users, only those whose sums differ on these days are compared row by row.

    Returns for each user with a change: user_key, first_date (the first such day),
    rows_changed and rows_added. Without any, nothing is written.
    """
    spark, keys = store.spark, store.partition_values(ACTIVITY)
    nothing = spark.createDataFrame([], CORRECTIONS)
    if not keys:
        return nothing
    dim_user, dim_date, stored = store.read("dim_user"), store.read("dim_date"), store.read(ACTIVITY)
    day0, key0 = FX.calendar_keys(dim_date)
    first, last = (day0 + dt.timedelta(k - key0) for k in (keys[0], keys[-1]))
    gaps = len(keys) < (last - first).days + 1
    present = dim_date.where(F.col("id").isin(keys)) if gaps else None

    def fresh(users: DataFrame) -> DataFrame:
        return FX.user_daily_activity(users, mediafiles, DayRange(first, last), day0, key0, present)

    wrong = key_ranges(differing_groups(stored, fresh(dim_user), GRAIN + MEASURES, "date_key"))
    if not wrong:
        return nothing
    on_wrong_days = reduce(lambda a, b: a | b, [F.col("date_key").between(lo, hi) for lo, hi in wrong])
    group = f"pmod(xxhash64(user_key), {user_groups})"
    groups = differing_groups(stored.where(on_wrong_days), fresh(dim_user).where(on_wrong_days), GRAIN + MEASURES, group)
    changed = F.expr(group).isin(groups)

    before = stored.where(on_wrong_days & changed)
    after = fresh(dim_user.where(F.expr(group.replace("user_key", "id")).isin(groups))).where(on_wrong_days)
    report = _corrections(before, after)
    first_date = F.date_add(F.lit(day0), (F.col("first") - key0).cast("int")).alias("first_date")
    report = staged(report.select("user_key", first_date, "rows_changed", "rows_added"), "corrections")

    with store.transaction() as tx:
        tx.replace_days(ACTIVITY, fresh(dim_user), [tuple(r) for r in wrong], placed=True)
        assert_dense(ACTIVITY, tx.read_new(ACTIVITY), {"dim_user": dim_user, "dim_date": dim_date})
    return report


def _corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """user_key, first (date key), rows_changed and rows_added for each user whose rows `before` lack rows of `after`.

    A user's measures rarely change, so for each value of them the days of a month that have it are
    kept as bits of one number. Tasks do so before the shuffle, which no dense row enters.
    """
    month, bit = F.floor(F.col("date_key") / 31).alias("month"), F.expr("shiftleft(1L, cast(pmod(date_key, 31) as int))")
    none = F.lit(0).cast("long")
    sides = before.select("user_key", month, *MEASURES, bit.alias("old"), none.alias("new")).unionAll(after.select("user_key", month, *MEASURES, none.alias("old"), bit.alias("new")))
    values = sides.groupBy("user_key", "month", *MEASURES).agg(F.bit_or("old").alias("old"), F.bit_or("new").alias("new"))
    wrong = F.col("new").bitwiseAND(F.bitwise_not("old"))
    months = values.groupBy("user_key", "month").agg(F.bit_or("old").alias("stored"), F.bit_or(wrong).alias("wrong")).where("wrong != 0")
    # The lowest bit that is set has as many bits below it as its place.
    first = F.expr("month * 31 + bit_count((wrong & -wrong) - 1)")
    added = F.bit_count(F.col("wrong").bitwiseAND(F.bitwise_not("stored")))
    return months.groupBy("user_key").agg(
        F.min(first).alias("first"), F.sum(F.bit_count("wrong") - added).alias("rows_changed"), F.sum(added).alias("rows_added")
    )


# Dimensions that follow a source table: the table, the column with its id, and the columns copied from it.
FOLLOWED = {
    "dim_user": ("users", "user_id", ["email", "display_name"]),
    "dim_mediafile": ("mediafiles", "mediafile_id", ["uploaded_datetime"]),
    "dim_album": ("albums", "album_id", ["name"]),
    "dim_tag": ("tags", "tag_id", ["name"]),
}


def source_drift(dimensions: dict[str, DataFrame], sources: dict[str, DataFrame], ranges: int = 4096) -> DataFrame:
    """Rows in which dimensions differ from the source: (table_name, source_id, problem).

    'missing': only the source has the id, and its owner is a stored user; 'outdated': a copied
    value differs; 'lingering': only the dimension has it, not flagged as deleted.

    Ids are cut into `ranges` equal ranges, whose hash sums are compared first. Only ranges
    that differ are read again and joined.
    """
    return reduce(DataFrame.unionByName, [_drift_of(name, dimensions[name], sources, ranges) for name in FOLLOWED])


def _drift_of(name: str, dimension: DataFrame, sources: dict[str, DataFrame], ranges: int) -> DataFrame:
    table, id_column, copied = FOLLOWED[name]
    is_deleted = F.col("is_deleted") if "is_deleted" in dimension.columns else F.lit(False)
    stored = dimension.select(F.col(id_column).alias("id"), *copied, is_deleted.alias("is_deleted"))
    source = sources[table]
    if name in ("dim_album", "dim_tag"):
        users = sources["users"].select(F.col("id").alias("user_id"), F.lit(True).alias("has_owner"))
        source = source.select("id", "user_id", *copied).join(users, "user_id", "left").withColumn("has_owner", F.coalesce("has_owner", F.lit(False)))
    else:
        source = source.withColumn("has_owner", F.lit(True))
    source = source.select("id", *copied, "has_owner")

    last = max(df.agg(F.max("id")).first()[0] or 0 for df in (stored, source))
    width = last // ranges + 1
    # A row without an owner should not be loaded, and one flagged as deleted should be gone.
    groups = set(differing_groups(stored.where("not is_deleted"), source.where("has_owner"), ["id", *copied], f"id div {width}"))
    back = stored.where("is_deleted").join(source.where("not has_owner"), "id", "left_semi")
    groups |= {r[0] for r in back.select(F.expr(f"id div {width}")).distinct().collect()}
    inside = reduce(lambda a, b: a | b, [F.col("id").between(lo * width, (hi + 1) * width - 1) for lo, hi in key_ranges(groups)], F.lit(False))

    a = stored.where(inside).select("id", F.struct(*copied).alias("stored"), "is_deleted")
    b = source.where(inside).select("id", F.struct(*copied).alias("current"), "has_owner")
    problem = (
        F.when(F.col("is_deleted").isNull(), F.when(F.col("has_owner"), "missing"))
        .when(F.col("has_owner").isNull(), F.when(~F.col("is_deleted"), "lingering"))
        .when(~F.col("stored").eqNullSafe(F.col("current")), "outdated")
    )
    found = a.join(b, "id", "full_outer").select(F.lit(name).alias("table_name"), F.col("id").alias("source_id"), problem.alias("problem"))
    return found.where("problem is not null")
