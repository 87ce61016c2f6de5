"""Erasing users, with everything that refers to them, from all tables of a store."""

from __future__ import annotations

from functools import reduce
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameyard.schemas import UNDECLARED_REFERENCES, Table
from frameyard.session import staged, temporary_tables
from frameyard.sources.store import TableStore


class Erasure(NamedTuple):
    """`report` has table_name, rows_removed and rows_left; `left_to_delete` lists older files that still hold erased rows."""

    report: DataFrame
    left_to_delete: list[str]


def references(table: Table) -> dict[str, str]:
    """Columns of a table that hold ids of another one's rows, and that table."""
    return {fk.column: fk.parent for fk in table.foreign_keys} | UNDECLARED_REFERENCES.get(table.name, {})


def erase_users(store: TableStore, users: DataFrame) -> Erasure:
    """Remove the rows of `users` (column id) and every row that refers to a removed one, directly or through others.

    The store may hold source tables, change logs and the warehouse. All other rows
    stay as they are, keys included. The changed tables are published together;
    then earlier versions are deleted, as far as this process wrote them.
    The rest is listed, for its owner to delete.
    """
    tables = {n: store.tables[n] for n in store.table_names()}
    parents = {n: {p for p in references(t).values() if p in tables} for n, t in tables.items()}
    referred = set().union(*parents.values())
    before = {n: store.read(n).count() for n in tables}
    gone: dict[str, DataFrame] = {}
    with temporary_tables(store.spark), store.transaction() as tx:
        for name in TopologicalSorter(parents).static_order():
            columns = {c: gone[p] for c, p in references(tables[name]).items() if p in gone}
            if name == "users":
                gone[name] = _staged_ids(users.select("id"))
            elif columns and name in referred:
                rows = store.read(name).select("id", *columns)
                found = [rows.join(ids.withColumnRenamed("id", c), c, "left_semi").select("id") for c, ids in columns.items() if c != "id"]
                gone[name] = _staged_ids(reduce(DataFrame.unionAll, found))
            if name in gone:
                tx.rewrite(name, lambda rows, ids=gone[name]: rows.join(ids, "id", "left_anti"))
            elif columns:
                tx.rewrite(name, lambda rows, columns=columns: reduce(lambda r, c: r.join(columns[c].withColumnRenamed("id", c), c, "left_anti"), columns, rows))
    after = {n: store.read(n).count() for n in tables}
    report = store.spark.createDataFrame([(n, before[n] - after[n], after[n]) for n in tables], "table_name string, rows_removed long, rows_left long")
    return Erasure(report, store.drop_history())


def _staged_ids(ids: DataFrame) -> DataFrame:
    return staged(ids.where(F.col("id").isNotNull()).distinct(), "erased")
