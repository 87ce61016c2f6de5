"""Integrity rules as data-quality jobs.

Parquet enforces no constraint, so each declared rule of `frameyard.schemas`
becomes a Spark job that returns the offending rows or their counts. Every
report is one DataFrame (a union of per-rule aggregates), so it runs as one
job and only the small result reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frameyard.operators.load import LoadError
from frameyard.schemas import SOURCE_TABLES, Table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(df: DataFrame, columns: list[str], table_name: str, count_empty: bool = False) -> DataFrame:
    """(table_name, column_name, null_rows, empty_rows) for each column, zeros included.

    With `count_empty` (feed text) an empty string is counted in empty_rows;
    white space is not empty.
    """
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).cast("long").alias(f"n_{c}"))
        aggs.append((F.count_if(F.col(c) == F.lit("")) if count_empty else F.lit(0)).cast("long").alias(f"e_{c}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_rows"), F.col(f"e_{c}").alias("empty_rows"))
            for c in columns
        ]
    )
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(rows))


def check_unique(df: DataFrame, key: list[str], rule: str, where: str | None = None) -> DataFrame:
    """(rule, key_value, occurrences) for each key value seen more than once.

    Rows with a null key part are not compared, as in SQL unique rules. The
    key value is its parts as text joined by '|'.
    """
    rows = df.where(where) if where else df
    rows = rows.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
    dup = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
    return dup.select(
        F.lit(rule).alias("rule"),
        F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key]).alias("key_value"),
        F.col("occurrences").cast("long"),
    )


def check_predicates(df: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """(rule, violations) per SQL predicate; a predicate that is unknown (null) passes."""
    counts = df.agg(*[F.count_if(~F.coalesce(F.expr(sql), F.lit(True))).cast("long").alias(f"r{i}") for i, (_, sql) in enumerate(rules)])
    rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("violations")) for i, (name, _) in enumerate(rules)])
    return counts.select(F.inline(rows))


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str, rule: str) -> DataFrame:
    """(rule, orphans): child rows with a non-null reference that matches no parent row."""
    refs = child.select(F.col(column).alias("_ref")).where(F.col("_ref").isNotNull())
    keys = parent.select(F.col(parent_column).alias("_ref")).distinct()
    orphans = refs.join(keys, "_ref", "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("orphans")).select(F.lit(rule).alias("rule"), "orphans")


def source_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts of every declared source foreign key."""
    checks = []
    for name, decl in SOURCE_TABLES.items():
        for fk in decl.foreign_keys:
            checks.append(check_foreign_key(tables[name], fk.column, tables[fk.parent], fk.parent_column, f"{name}.{fk.column}"))
    return _union(checks)


def table_checks(name: str, df: DataFrame, decl: Table, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """(check_name, failures) for one declared table: not-null, unique and foreign-key rules.

    check_name is 'kind:table.columns'. Unique failures count the rows whose
    key occurs more than once.
    """
    parts = []
    req = decl.required
    if req:
        nn = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in req])
        parts.append(nn.select(F.inline(F.array(*[F.struct(F.lit(f"not_null:{name}.{c}").alias("check_name"), F.col(c).alias("failures")) for c in req]))))
    rules = [(k, None) for k in decl.unique] + [(k, w) for k, w in decl.partial_unique]
    for key, where in rules:
        label = f"unique:{name}.{','.join(key)}" + (f" where {where}" if where else "")
        dup = check_unique(df, list(key), label, where)
        parts.append(dup.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("failures")).select(F.lit(label).alias("check_name"), "failures"))
    for fk in decl.foreign_keys:
        if parents is None or fk.parent not in parents:
            continue
        orphans = check_foreign_key(df, fk.column, parents[fk.parent], fk.parent_column, f"foreign_key:{name}.{fk.column}")
        parts.append(orphans.select(F.col("rule").alias("check_name"), F.col("orphans").alias("failures")))
    return _union(parts)


def keys_in_use(name: str, new: DataFrame, stored: DataFrame, decl: Table) -> DataFrame:
    """(check_name, failures) like `table_checks`: `stored` rows that already have a key of `new` rows, for each unique rule."""
    parts = []
    for key, where in [(k, None) for k in decl.unique] + list(decl.partial_unique):
        mine, theirs = (df.where(where) if where else df for df in (new, stored))
        label = f"unique:{name}.{','.join(key)}" + (f" where {where}" if where else "")
        taken = theirs.select(*key).join(mine.select(*key), list(key), "left_semi")
        parts.append(taken.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(F.lit(label).alias("check_name"), "failures"))
    return _union(parts)


def hash_sums(*columns: str) -> list[Column]:
    """Aggregates that are equal for equal collections of rows, in any order, and next to never for others.

    The number of rows, and the sums of both halves of their 64-bit hashes, which do not
    overflow below two billion rows.
    """
    h = F.xxhash64(*columns)
    return [F.count(F.lit(1)).alias("n"), F.sum(F.shiftright(h, 32)).alias("high"), F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")]


def differing_groups(a: DataFrame, b: DataFrame, columns: list[str], group: str) -> list[int]:
    """Values of the expression `group` for which `a` and `b` do not hold the same rows, told by sums of hashes.

    A task shuffles one row per value, whatever the number of rows. All differing values
    come to the driver, so `group` must have a bounded number of them.
    """
    sums = [f.withColumn("group", F.expr(group)).groupBy("group").agg(*hash_sums(*columns)) for f in (a, b)]
    same = reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("n", "high", "low")])
    both = sums[0].alias("a").join(sums[1].alias("b"), F.col("a.group") == F.col("b.group"), "full_outer")
    return sorted(r[0] for r in both.where(~same).select(F.coalesce("a.group", "b.group")).collect())


def changed_rows(a: DataFrame, b: DataFrame, day: str | None = None, groups: int = 4096) -> DataFrame:
    """Rows that only one of two versions of a table holds, counted as often as they are missing in the other.

    Hash sums of groups of rows are compared first: those of each `day`, a column with a
    bounded number of values, or else `groups` groups by hash. Only groups that differ are shuffled.
    """
    group = day or f"pmod(xxhash64({', '.join(f'`{c}`' for c in a.columns)}), {groups})"
    differ = differing_groups(a, b, a.columns, group)
    if not differ:
        return a.limit(0)
    a, b = (f.where(F.expr(group).isin(differ)) for f in (a, b))
    return b.exceptAll(a).unionByName(a.exceptAll(b))


def uneven_days(rows: DataFrame, decl: Table, key: str, entities: DataFrame, dim_date: DataFrame) -> list[int]:
    """Date keys of a dense snapshot that do not have exactly one complete row for each of `entities` (column id).

    Days are compared with the dimension by number and hash sum of their keys, so a
    task shuffles one row per day it holds, not its dense rows. A repeated, missing
    or unknown key changes the sums; a null or a day that is not in the calendar counts too.
    """
    want = entities.agg(*hash_sums("id")).first()
    no_null = F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in decl.required])) == 0
    days = rows.groupBy("date_key").agg(*hash_sums(key), no_null.alias("is_filled")).join(dim_date.select(F.col("id").alias("date_key"), F.lit(True).alias("is_day")), "date_key", "left")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(want[c])) for c in ("n", "high", "low")])
    return sorted(r.date_key or 0 for r in days.where(~(same & F.col("is_filled") & F.col("is_day").isNotNull())).select("date_key").collect())


def integrity_report(tables: dict[str, DataFrame], decls: dict[str, Table], dense: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """One report over many tables, parents taken from the same set.

    `dense` names daily snapshots, with their entity column and its dimension. Only
    their days that lack the one complete row per entity are checked row by row, as
    no other day can break a rule.
    """
    checked = dict(tables)
    for name, (key, dimension) in (dense or {}).items():
        if name in tables:
            entities = tables[dimension]
            if "is_deleted" in entities.columns:
                entities = entities.where(~F.col("is_deleted"))
            wrong = uneven_days(tables[name], decls[name], key, entities, tables["dim_date"])
            checked[name] = tables[name].where(F.col("date_key").isNull() | F.col("date_key").isin(wrong)) if wrong else tables[name].limit(0)
    return _union([table_checks(n, checked[n], decls[n], tables) for n in decls if n in tables])


def assert_clean(report: DataFrame, what: str) -> None:
    """Fail when any check of a (check_name, failures) report has failures."""
    bad = report.where("failures > 0").collect()
    if bad:
        listing = ", ".join(f"{r['check_name']}={r['failures']}" for r in bad[:10])
        raise LoadError(f"{what} breaks integrity rules: {listing}")


CASCADES = {
    # child table, column, parent table
    "mediafiles": [("mediafiles_albums", "mediafile_id"), ("mediafiles_tags", "mediafile_id"), ("duplicates", "mediafile_1_id"), ("duplicates", "mediafile_2_id")],
    "albums": [("mediafiles_albums", "album_id")],
    "tags": [("mediafiles_tags", "tag_id")],
    "users": [("user_preferences", "user_id")],
}


def cascade_delete(tables: dict[str, DataFrame], deletes: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete rows by id and everything that depends on them, as the source's cascade rules do.

    `deletes` maps mediafiles, albums, tags or users to a DataFrame of ids
    (column `id`). Links to a deleted file, album or tag go, pairs with a
    deleted file go, preferences of a deleted user go. Deleting a user who
    still owns files fails. Returns the new tables and a report of
    (table_name, rows_removed, rows_left).
    """
    out = dict(tables)
    for parent, ids in deletes.items():
        out[parent] = out[parent].join(ids.select("id").distinct(), "id", "left_anti")
    if "users" in deletes:
        owners = out["mediafiles"].select(F.col("user_id").alias("id")).join(deletes["users"].select("id"), "id", "left_semi")
        if owners.limit(1).count():
            raise LoadError("cannot delete a user who still owns files")
    for parent, ids in deletes.items():
        gone = ids.select("id").distinct()
        for child, column in CASCADES[parent]:
            out[child] = out[child].join(gone.withColumnRenamed("id", column), column, "left_anti")
    before = _union([tables[n].agg(F.count(F.lit(1)).alias("b")).select(F.lit(n).alias("table_name"), "b") for n in tables])
    after = _union([out[n].agg(F.count(F.lit(1)).alias("a")).select(F.lit(n).alias("table_name"), "a") for n in out])
    report = before.join(after, "table_name").select(
        "table_name", (F.col("b") - F.col("a")).cast("long").alias("rows_removed"), F.col("a").cast("long").alias("rows_left")
    )
    return out, report
