"""Refreshing the warehouse from the source tables, step by step.

Each step reads the published warehouse, computes the next version of its
table(s) and publishes them atomically, after checking the new data against
the table's rules. A run that stops after any step can simply be run again:
high-water marks, the snapshots' last stored day and the current-row rules
are the bookmarks that let the rerun skip finished work, and every step is
idempotent for one run date.

Dependencies between steps::

    dim_user -> dim_album, dim_tag -> bridge -> tagging events
             -> preferences, user activity, duplicates
    dim_mediafile -> bridge, duplicates
    dim_date -> every fact
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frameyard.functions.dates import as_date
from frameyard.operators import dimensions as D
from frameyard.operators import facts as FX
from frameyard.operators.keys import max_key
from frameyard.operators.load import DayRange, LoadError, load_counts, pending_days, upsert
from frameyard.operators.quality import assert_clean, keys_in_use, table_checks, uneven_days
from frameyard.schemas import WAREHOUSE_TABLES
from frameyard.session import staged, temporary_tables
from frameyard.sources.remote import copy_tables
from frameyard.sources.store import TableStore

log = logging.getLogger(__name__)

DEFAULT_ORIGIN = dt.date(2020, 1, 1)

STEPS = (
    "dim_user",
    "dim_date",
    "dim_mediafile",
    "dim_album",
    "dim_tag",
    "dim_user_preferences",
    "bridge_tags_mediafiles",
    "fact_album_stats",
    "fact_mediafile_activity",
    "fact_duplicate_mediafiles",
    "fact_tagging_activity",
)

# The columns that the steps use of each source table, and the source tables of each step.
SOURCE_COLUMNS = {
    "users": ["id", "email", "display_name"],
    "mediafiles": ["id", "user_id", "is_favorite", "trashed_datetime", "uploaded_datetime"],
    "albums": ["id", "user_id", "name"],
    "tags": ["id", "user_id", "name"],
    "mediafiles_albums": ["id", "mediafile_id", "album_id"],
    "mediafiles_tags": ["id", "mediafile_id", "tag_id"],
    "duplicates": ["id", "mediafile_1_id", "mediafile_2_id"],
    "user_preferences": ["id", "user_id", "is_dark_theme", "is_ai_allowed"],
}
STEP_SOURCES = {
    "dim_user": ["users"],
    "dim_mediafile": ["mediafiles"],
    "dim_album": ["albums"],
    "dim_tag": ["tags"],
    "dim_user_preferences": ["user_preferences"],
    "bridge_tags_mediafiles": ["mediafiles_tags", "mediafiles"],
    "fact_album_stats": ["mediafiles_albums", "mediafiles"],
    "fact_mediafile_activity": ["mediafiles"],
    "fact_duplicate_mediafiles": ["duplicates", "mediafiles"],
}

# Parents a step's new rows are checked against (foreign keys).
_PARENTS = {name: [fk.parent for fk in decl.foreign_keys] for name, decl in WAREHOUSE_TABLES.items()}


# Dense snapshots: the column that names the entity, and the dimension that lists them.
DENSE_KEYS = {"fact_album_stats": ("album_key", "dim_album"), "fact_mediafile_activity": ("user_key", "dim_user")}


def assert_dense(name: str, rows: DataFrame, parents: dict[str, DataFrame]) -> None:
    """Fail unless each day of a dense snapshot has one complete row per entity.

    Only days whose sums differ are checked row by row, to name the broken rule.
    """
    decl, (key, dimension) = WAREHOUSE_TABLES[name], DENSE_KEYS[name]
    entities = parents[dimension]
    if "is_deleted" in entities.columns:
        entities = entities.where(~F.col("is_deleted"))
    if wrong := uneven_days(rows, decl, key, entities, parents["dim_date"]):
        some = rows.where(F.col("date_key").isNull() | F.col("date_key").isin(wrong[:100]))
        assert_clean(table_checks(name, some, decl, parents), f"daily snapshot {name}")
        raise LoadError(f"daily snapshot {name} lacks rows on {len(wrong)} days, the first with key {wrong[0]}")


@dataclass
class RefreshOptions:
    run_date: dt.date
    origin: dt.date = DEFAULT_ORIGIN
    # Check each step's new data before publishing it.
    verify: bool = True
    # Stop after this step (for restart tests and partial loads).
    stop_after: str | None = None
    steps: tuple[str, ...] = STEPS
    log: list[tuple[str, str]] = field(default_factory=list)
    timings: dict[str, float] = field(default_factory=dict)
    # Compare each published table with its previous version and keep the
    # totals (inserted, updated, deleted, closed, unchanged, removed) per step.
    report_counts: bool = False
    counts: dict[str, dict[str, int]] = field(default_factory=dict)


class Refresh:
    """One refresh run over a store; `run()` executes the steps in order."""

    def __init__(self, store: TableStore, sources: dict[str, DataFrame], options: RefreshOptions, tag_links: DataFrame | None = None):
        self.store = store
        self.src = sources
        self.opt = options
        # Stored result of `keyed_tag_links`, if several runs share it.
        self.tag_links = tag_links
        self.run_date = as_date(options.run_date)
        self.origin = as_date(options.origin)

    def read(self, name: str) -> DataFrame:
        return self.store.read(name)

    def _publish(self, changes: list[tuple[str, str, DataFrame, object]]) -> None:
        """Write segments, verify the pending data, then publish all changes as one version."""
        with self.store.transaction() as tx:
            for kind, name, df, arg in changes:
                if kind == "replace":
                    tx.replace(name, df)
                elif kind == "append":
                    tx.append(name, df)
                elif kind == "append placed":
                    tx.append(name, df, placed=True)
                elif kind == "current":
                    tx.replace_current(name, df, arg)
                elif kind == "days":
                    tx.replace_days(name, df, arg)
            if self.opt.verify:
                for _, name, _, _ in changes:
                    self._verify(tx, name)
            if self.opt.report_counts:
                for _, name, _, _ in changes:
                    self.opt.counts[name] = self._counts(tx, name)

    def _verify(self, tx, name: str) -> None:
        decl = WAREHOUSE_TABLES[name]
        # A fact's grain includes its day, so only the newly written days can break a rule.
        pending = tx.read_new(name) if decl.partition_by else tx.read(name)
        parents = {p: (tx.read(p) if p in tx.catalog else self.read(p)) for p in _PARENTS[name]}
        if name in DENSE_KEYS:
            assert_dense(name, pending, parents)
        elif name == "bridge_tags_mediafiles" and self.store.has(name):
            # Rows of earlier days were checked when they were opened, and are only ever closed since.
            opened = F.col("start_date").eqNullSafe(F.lit(self.run_date))
            new = pending.where(opened)
            if new.take(1):
                report = table_checks(name, new, decl, parents).unionByName(keys_in_use(name, new, pending.where(~opened), decl))
                assert_clean(report, f"refresh step {name}")
        else:
            assert_clean(table_checks(name, pending, decl, parents), f"refresh step {name}")

    def _counts(self, tx, name: str) -> dict[str, int]:
        decl = WAREHOUSE_TABLES[name]
        if decl.partition_by:
            # Facts only gain or swap days: the rows written are the step's total.
            return {"inserted": tx.read_new(name).count()}
        key = ["id"] if "id" in decl.column_names else list(decl.unique[0])
        flags = {"deleted_flag": "is_deleted" if "is_deleted" in decl.column_names else None,
                 "closed_flag": "is_current" if "is_current" in decl.column_names else None}
        row = load_counts(self.read(name), tx.read(name), key, **flags).first()
        return row.asDict()

    # ----- steps -------------------------------------------------------------------
    def dim_user(self):
        nxt = D.dim_user_upsert(self.read("dim_user"), self.src["users"])
        self._publish([("replace", "dim_user", nxt, None)])

    def dim_date(self):
        add = D.dim_date_extend(self.read("dim_date"), self.run_date, self.origin)
        if add.limit(1).count():
            self._publish([("append", "dim_date", add, None)])

    def dim_mediafile(self):
        add = D.dim_mediafile_append(self.read("dim_mediafile"), self.src["mediafiles"])
        self._publish([("append", "dim_mediafile", add, None)])

    def dim_album(self):
        dim = self.read("dim_album")
        add = D.dim_album_append(dim, self.src["albums"], self.read("dim_user"))
        nxt = D.dim_album_soft_delete(dim.unionByName(add), self.src["albums"])
        self._publish([("replace", "dim_album", nxt, None)])

    def dim_tag(self):
        dim = self.read("dim_tag")
        add = D.dim_tag_append(dim, self.src["tags"], self.read("dim_user"))
        nxt = D.dim_tag_soft_delete(dim.unionByName(add), self.src["tags"])
        self._publish([("replace", "dim_tag", nxt, None)])

    def dim_user_preferences(self):
        dim_user = self.read("dim_user")
        closed = D.preferences_close(self.read("dim_user_preferences"), self.src["user_preferences"], dim_user, self.run_date)
        opened = D.preferences_open(closed, self.src["user_preferences"], dim_user, self.run_date)
        self._publish([("replace", "dim_user_preferences", closed.unionByName(opened), None)])

    def bridge_tags_mediafiles(self):
        if self.tag_links is not None:
            live = D.live_on(self.tag_links, self.run_date)
        else:
            live = D.live_tag_links(
                self.src["mediafiles_tags"], self.src["mediafiles"], self.read("dim_mediafile"), self.read("dim_tag"), self.run_date
            )
            live = staged(live, "live-links")
        name = "bridge_tags_mediafiles"
        rows = staged(D.bridge_close(self.store.read_current(name), live, self.run_date), "bridge-rows")
        opened = D.bridge_open(rows, live, self.run_date, max_key(self.read(name)))
        self._publish([("current", name, rows.where("is_current").unionByName(opened), rows.where("not is_current"))])

    def _snapshot(self, name: str, build):
        dim_date = self.read("dim_date")
        stored = self.store.partition_values(name)
        days, present = pending_days(stored[-1] if stored else None, dim_date, self.run_date, self.origin)
        if days.empty:
            self.opt.log.append((name, "up to date"))
            return
        day0, key0 = FX.calendar_keys(dim_date)
        rows = build(days, day0, key0, present)
        self._publish([("append placed", name, rows, None)])
        self.opt.log.append((name, f"{days.start}..{days.end}"))

    def fact_album_stats(self):
        self._snapshot(
            "fact_album_stats",
            lambda days, d0, k0, present: FX.album_daily_stats(
                self.read("dim_album"), self.src["mediafiles_albums"], self.src["mediafiles"], days, d0, k0, present
            ),
        )

    def fact_mediafile_activity(self):
        self._snapshot(
            "fact_mediafile_activity",
            lambda days, d0, k0, present: FX.user_daily_activity(self.read("dim_user"), self.src["mediafiles"], days, d0, k0, present),
        )

    def fact_duplicate_mediafiles(self):
        dim_date = self.read("dim_date")
        key = FX.run_day_key(dim_date, self.run_date)
        rows = FX.duplicate_snapshot(
            self.read("fact_duplicate_mediafiles"),
            self.src["duplicates"],
            self.src["mediafiles"],
            self.read("dim_mediafile"),
            self.read("dim_user"),
            dim_date,
            self.run_date,
        )
        self._publish([("days", "fact_duplicate_mediafiles", rows, [(key, key)])])

    def fact_tagging_activity(self):
        dim_date = self.read("dim_date")
        key = FX.run_day_key(dim_date, self.run_date)
        bridge = self.read("bridge_tags_mediafiles")
        events = FX.tag_added_events(bridge, dim_date, self.run_date, key).unionByName(
            FX.tag_removed_events(bridge, dim_date, self.run_date, key)
        )
        self._publish([("days", "fact_tagging_activity", events, [(key, key)])])

    def run(self) -> None:
        for step in self.opt.steps:
            t0 = time.perf_counter()
            getattr(self, step)()
            self.opt.timings[step] = time.perf_counter() - t0
            log.info("refresh %s: step %s published", self.run_date, step)
            if step == self.opt.stop_after:
                return


def snapshot_sources(spark: SparkSession, sources: dict[str, DataFrame], steps=STEPS) -> dict[str, DataFrame]:
    """Copy what `steps` use of the source tables to the shared folder, reading each table once.

    All steps then see one state, also where `sources` are live tables that the
    application goes on changing, and wide columns are left behind.
    """
    out = dict(sources)
    for name in {t for step in steps for t in STEP_SOURCES.get(step, [])}:
        out[name] = staged(sources[name].select(*SOURCE_COLUMNS[name]), f"source-{name}")
    return out


def refresh_warehouse(store: TableStore, sources: dict[str, DataFrame], run_date, origin=DEFAULT_ORIGIN, **kw) -> RefreshOptions:
    """Run every refresh step for `run_date` against `store`; returns the run's options with its log."""
    opt = RefreshOptions(as_date(run_date), as_date(origin), **kw)
    with temporary_tables(store.spark):
        Refresh(store, snapshot_sources(store.spark, sources, opt.steps), opt).run()
    return opt


def refresh_tagging(store: TableStore, sources: dict[str, DataFrame], days) -> None:
    """Refresh the tag bridge and the tagging events for each of `days` in turn, from one state of the source.

    The day only decides which files are trashed by then, so the links are joined to
    their files and to the stored dimensions once. Each day is published as it finishes.
    """
    with temporary_tables(store.spark):
        links = D.keyed_tag_links(sources["mediafiles_tags"], sources["mediafiles"], store.read("dim_mediafile"), store.read("dim_tag"))
        links = staged(links, "tag-links")
        for day in days:
            with temporary_tables(store.spark):
                Refresh(store, sources, RefreshOptions(day, steps=("bridge_tags_mediafiles", "fact_tagging_activity")), links).run()


def refresh_from_database(store: TableStore, url: str, run_date, origin=DEFAULT_ORIGIN, properties: dict | None = None, **kw) -> RefreshOptions:
    """Refresh from an operational database that goes on changing: all tables show the moment the run began.

    What the refresh uses of the source tables is copied before the first write,
    while their rows are locked against changes. A database that doesn't answer fails the run, and nothing is written.
    """
    opt = RefreshOptions(as_date(run_date), as_date(origin), **kw)
    with temporary_tables(store.spark):
        Refresh(store, copy_tables(store.spark, url, SOURCE_COLUMNS, "live", properties), opt).run()
    return opt


def row_counts(store: TableStore, names=STEPS) -> DataFrame:
    """(table_name, rows) of the published tables, as one union of counts."""
    frames = [store.read(n).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def restate_days(store: TableStore, sources: dict[str, DataFrame], name: str, start, end) -> DataFrame:
    """Recompute the days start..end of a daily snapshot from the current sources.

    Stored rows of those days are upserted by the fact's grain (new entities
    are inserted); every other day keeps its rows. The days are swapped in
    one atomic publish. Returns the fact's rows for those days.
    """
    start, end = as_date(start), as_date(end)
    dim_date = store.read("dim_date")
    day0, key0 = FX.calendar_keys(dim_date)
    days = DayRange(start, end)
    if name == "fact_mediafile_activity":
        rows = FX.user_daily_activity(store.read("dim_user"), sources["mediafiles"], days, day0, key0)
    elif name == "fact_album_stats":
        rows = FX.album_daily_stats(store.read("dim_album"), sources["mediafiles_albums"], sources["mediafiles"], days, day0, key0)
    else:
        raise ValueError(f"{name} is not a daily snapshot")
    decl = WAREHOUSE_TABLES[name]
    grain = list(decl.unique[0])
    measures = [c for c in decl.column_names if c not in grain]
    lo, hi = key0 + (start - day0).days, key0 + (end - day0).days
    stored = store.read(name).where(F.col("date_key").between(lo, hi))
    merged = upsert(stored, rows, grain, measures, id_col=None)
    store.replace_days(name, merged, [(lo, hi)])
    return store.read(name).where(F.col("date_key").between(lo, hi))
