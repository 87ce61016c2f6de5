"""Declared tables: columns, types, defaults and integrity rules.

Parquet enforces none of these rules, so they are data here: the quality
operators read them to build their checks, and the writers read them to
cast, default and order columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampType()
DATE = T.DateType()
SHORT = T.ShortType()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    # Default applied when a writer omits the column; None means "no default".
    default: object = None
    has_default: bool = False


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # SQL predicates that every row must satisfy (null results pass).
    checks: tuple[tuple[str, str], ...] = ()
    partition_by: tuple[str, ...] = ()
    # Unique rules that apply only to rows matching a condition.
    partial_unique: tuple[tuple[tuple[str, ...], str], ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, c.nullable) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def _c(name, dtype, nullable=False, **kw) -> Column:
    if "default" in kw:
        kw["has_default"] = True
    return Column(name, dtype, nullable, **kw)


def _owned(name: str) -> Table:
    return Table(
        name,
        (
            _c("id", LONG),
            _c("user_id", LONG),
            _c("name", STR),
            _c("created_datetime", TS, default="now"),
            _c("updated_datetime", TS, default="now"),
            _c("viewed_datetime", TS, default="now"),
        ),
        unique=(("id",), ("user_id", "name")),
    )


# Source tables: the application's normalized current state.
USERS = Table(
    "users",
    (_c("id", LONG), _c("email", STR), _c("display_name", STR)),
    unique=(("id",), ("email",)),
)
MEDIAFILES = Table(
    "mediafiles",
    (
        _c("id", LONG),
        _c("user_id", LONG),
        _c("object_storage_url", STR),
        _c("is_favorite", BOOL, default=False),
        _c("trashed_datetime", TS, nullable=True, default=None),
        _c("uploaded_datetime", TS, default="now"),
    ),
    unique=(("id",), ("object_storage_url",)),
    foreign_keys=(ForeignKey("user_id", "users"),),
)
ALBUMS = _owned("albums")
TAGS = _owned("tags")
MEDIAFILES_ALBUMS = Table(
    "mediafiles_albums",
    (_c("id", LONG), _c("mediafile_id", LONG), _c("album_id", LONG)),
    unique=(("id",), ("mediafile_id", "album_id")),
    foreign_keys=(ForeignKey("mediafile_id", "mediafiles"), ForeignKey("album_id", "albums")),
)
MEDIAFILES_TAGS = Table(
    "mediafiles_tags",
    (_c("id", LONG), _c("mediafile_id", LONG), _c("tag_id", LONG)),
    unique=(("id",), ("mediafile_id", "tag_id")),
    foreign_keys=(ForeignKey("mediafile_id", "mediafiles"), ForeignKey("tag_id", "tags")),
)
DUPLICATES = Table(
    "duplicates",
    (_c("id", LONG), _c("mediafile_1_id", LONG), _c("mediafile_2_id", LONG)),
    unique=(("id",), ("mediafile_1_id", "mediafile_2_id")),
    foreign_keys=(
        ForeignKey("mediafile_1_id", "mediafiles"),
        ForeignKey("mediafile_2_id", "mediafiles"),
    ),
    checks=(("duplicates.mediafile_1_id < mediafile_2_id", "mediafile_1_id < mediafile_2_id"),),
)
USER_PREFERENCES = Table(
    "user_preferences",
    (
        _c("id", LONG),
        _c("user_id", LONG),
        _c("is_dark_theme", BOOL, default=True),
        _c("is_ai_allowed", BOOL, default=False),
    ),
    unique=(("id",), ("user_id",)),
    foreign_keys=(ForeignKey("user_id", "users"),),
)

SOURCE_TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        USERS,
        MEDIAFILES,
        ALBUMS,
        TAGS,
        MEDIAFILES_ALBUMS,
        MEDIAFILES_TAGS,
        DUPLICATES,
        USER_PREFERENCES,
    )
}

# Feeds: comma-separated exports, every column text, bound by position.
FEEDS: dict[str, tuple[str, ...]] = {
    "feed_users_mediafiles": (
        "user_name",
        "user_email",
        "object_storage_url",
        "is_favorite",
        "trashed_datetime",
        "uploaded_datetime",
    ),
    "feed_albums_tags": ("object_storage_url", "album_names", "tag_names"),
    "feed_duplicates": ("object_storage_url_1", "object_storage_url_2"),
    "feed_user_preferences": ("user_email", "dark_theme", "is_ai"),
}


def feed_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, STR, True) for c in FEEDS[name]])


# Warehouse tables.
DIM_USER = Table(
    "dim_user",
    (_c("id", LONG), _c("user_id", LONG), _c("email", STR), _c("display_name", STR)),
    unique=(("id",), ("user_id",), ("email",)),
)
DIM_DATE = Table(
    "dim_date",
    (
        _c("id", LONG),
        _c("full_date", DATE),
        _c("day", SHORT),
        _c("day_of_week", SHORT),
        _c("day_name", STR),
        _c("month", SHORT),
        _c("month_name", STR),
        _c("year", SHORT),
    ),
    unique=(("id",), ("full_date",)),
    checks=(
        ("dim_date.day between 1 and 31", "day BETWEEN 1 AND 31"),
        ("dim_date.day_of_week between 1 and 7", "day_of_week BETWEEN 1 AND 7"),
        ("dim_date.month between 1 and 12", "month BETWEEN 1 AND 12"),
        ("dim_date.year between 1900 and 2100", "year BETWEEN 1900 AND 2100"),
    ),
)
DIM_MEDIAFILE = Table(
    "dim_mediafile",
    (_c("id", LONG), _c("mediafile_id", LONG), _c("uploaded_datetime", TS)),
    unique=(("id",), ("mediafile_id",)),
)
DIM_ALBUM = Table(
    "dim_album",
    (
        _c("id", LONG),
        _c("album_id", LONG),
        _c("name", STR),
        _c("user_key", LONG),
        _c("is_deleted", BOOL, default=False),
    ),
    unique=(("id",), ("album_id",)),
    foreign_keys=(ForeignKey("user_key", "dim_user"),),
)
DIM_TAG = Table(
    "dim_tag",
    (
        _c("id", LONG),
        _c("tag_id", LONG),
        _c("user_key", LONG),
        _c("name", STR),
        _c("is_deleted", BOOL, default=False),
    ),
    unique=(("id",), ("tag_id",)),
    foreign_keys=(ForeignKey("user_key", "dim_user"),),
)
DIM_USER_PREFERENCES = Table(
    "dim_user_preferences",
    (
        _c("id", LONG),
        _c("user_preferences_id", LONG),
        _c("user_key", LONG),
        _c("start_date", DATE),
        _c("end_date", DATE, nullable=True, default=None),
        _c("is_current", BOOL, default=True),
        _c("is_dark_theme", BOOL),
        _c("is_ai_allowed", BOOL),
    ),
    unique=(("id",),),
    foreign_keys=(ForeignKey("user_key", "dim_user"),),
    checks=(
        ("dim_user_preferences.end_date >= start_date", "end_date >= start_date"),
        (
            "dim_user_preferences.is_current iff end_date is null",
            "is_current = (end_date IS NULL)",
        ),
    ),
)
BRIDGE_TAGS_MEDIAFILES = Table(
    "bridge_tags_mediafiles",
    (
        _c("id", LONG),
        _c("mediafiles_tags_id", LONG),
        _c("mediafile_key", LONG),
        _c("tag_key", LONG),
        _c("start_date", DATE, default="today"),
        _c("end_date", DATE, nullable=True, default=None),
        _c("is_current", BOOL, default=True),
    ),
    unique=(("id",),),
    # The link id and the pair are unique among current rows only, so that
    # a restored file or a pair closed twice keeps its history.
    partial_unique=(
        (("mediafiles_tags_id",), "is_current"),
        (("mediafile_key", "tag_key"), "is_current"),
    ),
    foreign_keys=(
        ForeignKey("mediafile_key", "dim_mediafile"),
        ForeignKey("tag_key", "dim_tag"),
    ),
)
FACT_ALBUM_STATS = Table(
    "fact_album_stats",
    (
        _c("album_key", LONG),
        _c("date_key", LONG),
        _c("mediafile_count", LONG),
        _c("favorites_count", LONG),
        _c("trashed_count", LONG),
    ),
    unique=(("album_key", "date_key"),),
    foreign_keys=(ForeignKey("album_key", "dim_album"), ForeignKey("date_key", "dim_date")),
    checks=(
        ("fact_album_stats.mediafile_count >= 0", "mediafile_count >= 0"),
        ("fact_album_stats.favorites_count >= 0", "favorites_count >= 0"),
        ("fact_album_stats.trashed_count >= 0", "trashed_count >= 0"),
    ),
    partition_by=("date_key",),
)
FACT_MEDIAFILE_ACTIVITY = Table(
    "fact_mediafile_activity",
    (
        _c("date_key", LONG),
        _c("user_key", LONG),
        _c("num_files_uploaded_today", LONG),
        _c("total_files", LONG),
        _c("total_trashed_files", LONG),
    ),
    unique=(("date_key", "user_key"),),
    foreign_keys=(ForeignKey("date_key", "dim_date"), ForeignKey("user_key", "dim_user")),
    checks=(
        (
            "fact_mediafile_activity.num_files_uploaded_today >= 0",
            "num_files_uploaded_today >= 0",
        ),
        ("fact_mediafile_activity.total_files >= 0", "total_files >= 0"),
        ("fact_mediafile_activity.total_trashed_files >= 0", "total_trashed_files >= 0"),
    ),
    partition_by=("date_key",),
)
FACT_DUPLICATE_MEDIAFILES = Table(
    "fact_duplicate_mediafiles",
    (
        _c("date_key", LONG),
        _c("user_key", LONG),
        _c("mediafile1_key", LONG),
        _c("mediafile2_key", LONG),
        _c("duplicate_pair_count", LONG, default=1),
    ),
    unique=(("date_key", "mediafile1_key", "mediafile2_key"),),
    foreign_keys=(
        ForeignKey("date_key", "dim_date"),
        ForeignKey("user_key", "dim_user"),
        ForeignKey("mediafile1_key", "dim_mediafile"),
        ForeignKey("mediafile2_key", "dim_mediafile"),
    ),
    checks=(
        ("fact_duplicate_mediafiles.duplicate_pair_count >= 1", "duplicate_pair_count >= 1"),
        ("fact_duplicate_mediafiles.mediafile1_key < mediafile2_key", "mediafile1_key < mediafile2_key"),
    ),
    partition_by=("date_key",),
)
FACT_TAGGING_ACTIVITY = Table(
    "fact_tagging_activity",
    (
        _c("date_key", LONG),
        _c("bridge_tag_key", LONG),
        _c("event_type", STR),
        _c("event_count", LONG, default=1),
    ),
    unique=(("date_key", "bridge_tag_key", "event_type"),),
    foreign_keys=(
        ForeignKey("date_key", "dim_date"),
        ForeignKey("bridge_tag_key", "bridge_tags_mediafiles"),
    ),
    checks=(("fact_tagging_activity.event_count >= 1", "event_count >= 1"),),
    partition_by=("date_key",),
)

WAREHOUSE_TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        DIM_USER,
        DIM_DATE,
        DIM_MEDIAFILE,
        DIM_ALBUM,
        DIM_TAG,
        DIM_USER_PREFERENCES,
        BRIDGE_TAGS_MEDIAFILES,
        FACT_ALBUM_STATS,
        FACT_MEDIAFILE_ACTIVITY,
        FACT_DUPLICATE_MEDIAFILES,
        FACT_TAGGING_ACTIVITY,
    )
}

ALL_TABLES: dict[str, Table] = {**SOURCE_TABLES, **WAREHOUSE_TABLES}

# Read by reports only: the object store's listing and the application's change logs.
OBSERVED_TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        Table("object_inventory", (_c("object_storage_url", STR), _c("size_bytes", LONG, True), _c("content_type", STR, True)), unique=(("object_storage_url",),)),
        Table("album_link_log", (_c("id", LONG), _c("mediafile_id", LONG), _c("album_id", LONG), _c("is_added", BOOL), _c("logged_datetime", TS)), unique=(("id",),)),
        Table("preference_log", (_c("id", LONG), _c("user_id", LONG), _c("is_dark_theme", BOOL), _c("is_ai_allowed", BOOL), _c("changed_datetime", TS)), unique=(("id",),)),
    )
}

# Columns that hold the id of another table's row without a declared foreign key, and that table.
UNDECLARED_REFERENCES: dict[str, dict[str, str]] = {
    "albums": {"user_id": "users"},
    "tags": {"user_id": "users"},
    "album_link_log": {"mediafile_id": "mediafiles", "album_id": "albums"},
    "preference_log": {"user_id": "users"},
    "dim_user": {"user_id": "users"},
    "dim_mediafile": {"mediafile_id": "mediafiles"},
    "dim_album": {"album_id": "albums"},
    "dim_tag": {"tag_id": "tags"},
    "dim_user_preferences": {"user_preferences_id": "user_preferences"},
    "bridge_tags_mediafiles": {"mediafiles_tags_id": "mediafiles_tags"},
}
