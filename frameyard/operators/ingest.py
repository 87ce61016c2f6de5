"""Ingest: loading the four feeds into the eight source tables, insert-only.

Each operator returns only the rows it inserts; the caller unions them with
the stored table. Rows that find no owner, file or user are dropped, as the
inner joins of the load define. Matching is exact everywhere: case, spaces and
Unicode form all count.

Rules that would make the database reject a batch are checked up front by
`ingest_violations`, so a bad batch fails before anything is written.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frameyard.functions.parsing import parse_bool, parse_timestamp
from frameyard.functions.text import split_names
from frameyard.operators.keys import assign_keys, max_key
from frameyard.operators.load import LoadError, first_per_key, insert_if_absent

# Tie-break among feed rows of one new file: first by owner, then not favourite
# before favourite, untrashed before trashed, earlier upload first.
FILE_ORDER = ["user_id", "is_favorite", "trashed_datetime", "uploaded_datetime"]
PREFERENCE_ORDER = ["is_dark_theme", "is_ai_allowed"]


def _blank(c) -> F.Column:
    return c.isNull() | (c == F.lit(""))


# ----- users and files -----------------------------------------------------------------
def new_user_pairs(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (name, email) pairs of the upload feed whose email is not stored."""
    pairs = feed.where(F.col("user_email").isNotNull()).select(
        F.col("user_email").alias("email"), F.col("user_name").alias("display_name")
    ).distinct()
    return pairs.join(users.select("email"), "email", "left_anti")


def ingest_users(feed: DataFrame, users: DataFrame) -> DataFrame:
    """New users: one per new email, id = max id + rank of the email (binary order).

    A new email carried with two names, or with a null name, would break the
    unique or required rule; `ingest_violations` reports it and the load fails.
    """
    pairs = new_user_pairs(feed, users)
    one = pairs.groupBy("email").agg(F.min("display_name").alias("display_name"))
    return assign_keys(one, ["email"], max_key(users), "id").select("id", "email", "display_name")


def typed_uploads(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Upload-feed rows with their owner's id (exact email match; others drop) and typed values.

    Untypable text becomes null here; `ingest_violations` fails the load on it.
    """
    owners = users.select(F.col("email").alias("user_email"), F.col("id").alias("user_id"))
    rows = feed.where(F.col("object_storage_url").isNotNull()).join(owners, "user_email")
    return rows.select(
        "user_id",
        "object_storage_url",
        parse_bool(F.col("is_favorite")).alias("is_favorite"),
        F.when(_blank(F.col("trashed_datetime")), F.lit(None).cast("timestamp"))
        .otherwise(parse_timestamp(F.col("trashed_datetime")))
        .alias("trashed_datetime"),
        parse_timestamp(F.col("uploaded_datetime")).alias("uploaded_datetime"),
    )


def ingest_mediafiles(feed: DataFrame, users: DataFrame, mediafiles: DataFrame) -> DataFrame:
    """New files: typed feed rows whose URL is not stored, one per URL, id = max id + rank of URL.

    `users` are the stored users plus those `ingest_users` adds. Stored files
    never change. Of several rows for one new URL the first by FILE_ORDER wins.
    """
    rows = typed_uploads(feed, users)
    return insert_if_absent(mediafiles, rows, ["object_storage_url"], FILE_ORDER, "id").select(
        "id", "user_id", "object_storage_url", "is_favorite", "trashed_datetime", "uploaded_datetime"
    )


# ----- albums and tags -------------------------------------------------------------------
def explode_names(feed: DataFrame, list_column: str, name: str) -> DataFrame:
    """One row per item of a comma-separated list column: (object_storage_url, name).

    Items lose U+0020 spaces at both ends; empty items drop; repeats stay.
    """
    return feed.select(*[c for c in ("object_storage_url", "mediafile_id", "user_id") if c in feed.columns], F.explode(split_names(F.col(list_column))).alias(name))


def known_files(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Feed rows whose URL is a known file, with mediafile_id and user_id in place of the URL.

    The album and tag steps take names of such rows as well, and then need no join by URL of their own.
    """
    f = files.select("object_storage_url", F.col("id").alias("mediafile_id"), "user_id")
    return feed.join(f, "object_storage_url").drop("object_storage_url")


def explode_album_names(feed: DataFrame) -> DataFrame:
    return explode_names(feed, "album_names", "album_name")


def explode_tag_names(feed: DataFrame) -> DataFrame:
    return explode_names(feed, "tag_names", "tag_name")


def _owned_items(items: DataFrame, name_col: str, files: DataFrame) -> DataFrame:
    """(mediafile_id, user_id, name) of items whose URL is a known file; repeats collapse."""
    if "mediafile_id" in items.columns:  # of `known_files`
        return items.select("mediafile_id", "user_id", F.col(name_col).alias("name")).distinct()
    f = files.select(F.col("id").alias("mediafile_id"), "user_id", "object_storage_url")
    return items.join(f, "object_storage_url").select("mediafile_id", "user_id", F.col(name_col).alias("name")).distinct()


def ingest_owned(items: DataFrame, name_col: str, files: DataFrame, owned: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """New albums or tags: one per (file owner, name) the owner lacks; id = max id + rank of (user_id, name)."""
    wanted = _owned_items(items, name_col, files).select("user_id", "name").distinct()
    fresh = wanted.join(owned.select("user_id", "name"), ["user_id", "name"], "left_anti")
    ts = F.lit(run_ts).cast("timestamp")
    fresh = fresh.select("user_id", "name", ts.alias("created_datetime"), ts.alias("updated_datetime"), ts.alias("viewed_datetime"))
    return assign_keys(fresh, ["user_id", "name"], max_key(owned), "id")


def ingest_links(items: DataFrame, name_col: str, files: DataFrame, owned: DataFrame, links: DataFrame, link_col: str) -> DataFrame:
    """New links: each item's file to its own owner's album or tag of that name, if not stored.

    id = max id + rank of (mediafile_id, album_id or tag_id).
    """
    o = owned.select(F.col("id").alias(link_col), "user_id", "name")
    pairs = _owned_items(items, name_col, files).join(o, ["user_id", "name"]).select("mediafile_id", link_col).distinct()
    fresh = pairs.join(links.select("mediafile_id", link_col), ["mediafile_id", link_col], "left_anti")
    return assign_keys(fresh, ["mediafile_id", link_col], max_key(links), "id").select("id", "mediafile_id", link_col)


def ingest_albums(names: DataFrame, files: DataFrame, albums: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return ingest_owned(names, "album_name", files, albums, run_ts)


def ingest_album_links(names: DataFrame, files: DataFrame, albums: DataFrame, links: DataFrame) -> DataFrame:
    return ingest_links(names, "album_name", files, albums, links, "album_id")


def ingest_tags(names: DataFrame, files: DataFrame, tags: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return ingest_owned(names, "tag_name", files, tags, run_ts)


def ingest_tag_links(names: DataFrame, files: DataFrame, tags: DataFrame, links: DataFrame) -> DataFrame:
    return ingest_links(names, "tag_name", files, tags, links, "tag_id")


# ----- pairs and preferences -------------------------------------------------------------
def resolved_pairs(feed: DataFrame, files: DataFrame) -> DataFrame:
    """(id_1, id_2) of feed pairs whose two URLs are both known files; pairs that have these columns already stay as they are."""
    if "id_1" in feed.columns:
        return feed
    f1 = files.select(F.col("object_storage_url").alias("object_storage_url_1"), F.col("id").alias("id_1"))
    f2 = files.select(F.col("object_storage_url").alias("object_storage_url_2"), F.col("id").alias("id_2"))
    return feed.join(f1, "object_storage_url_1").join(f2, "object_storage_url_2").select("id_1", "id_2")


def ingest_duplicate_pairs(feed: DataFrame, files: DataFrame, pairs: DataFrame) -> DataFrame:
    """New pairs as (smaller id, larger id), so reversed and repeated reports collapse.

    Pairs are not made transitive and may span owners. id = max id + rank of the pair.
    """
    ordered = resolved_pairs(feed, files).select(
        F.least("id_1", "id_2").alias("mediafile_1_id"), F.greatest("id_1", "id_2").alias("mediafile_2_id")
    ).distinct()
    fresh = ordered.join(pairs.select("mediafile_1_id", "mediafile_2_id"), ["mediafile_1_id", "mediafile_2_id"], "left_anti")
    return assign_keys(fresh, ["mediafile_1_id", "mediafile_2_id"], max_key(pairs), "id").select("id", "mediafile_1_id", "mediafile_2_id")


def typed_preferences(feed: DataFrame) -> DataFrame:
    """Preference-feed rows with both flags typed (unique prefixes accepted); bad text becomes null."""
    return feed.select(
        "user_email",
        parse_bool(F.col("dark_theme"), prefixes=True).alias("dark_theme"),
        parse_bool(F.col("is_ai"), prefixes=True).alias("is_ai"),
    )


def ingest_preferences(feed: DataFrame, users: DataFrame, prefs: DataFrame) -> DataFrame:
    """New preference rows for matched users who have none; the first by PREFERENCE_ORDER wins.

    id = max id + rank of user_id. A stored row always wins over the feed.
    """
    owners = users.select(F.col("email").alias("user_email"), F.col("id").alias("user_id"))
    rows = typed_preferences(feed).join(owners, "user_email").select(
        "user_id", F.col("dark_theme").alias("is_dark_theme"), F.col("is_ai").alias("is_ai_allowed")
    )
    fresh = rows.join(prefs.select("user_id"), "user_id", "left_anti")
    one = first_per_key(fresh, ["user_id"], PREFERENCE_ORDER)
    return assign_keys(one, ["user_id"], max_key(prefs), "id").select("id", "user_id", "is_dark_theme", "is_ai_allowed")


# ----- batch rules -----------------------------------------------------------------------
def upload_violations(feed: DataFrame, users: DataFrame, all_users: DataFrame) -> DataFrame:
    """(rule, value) per upload-feed row that would make the load fail.

    * a new email carried with two names or a null name (emails are unique,
      names required);
    * a row with an owner whose favourite flag or upload time is null or empty,
      or whose text is not a boolean or an ISO 8601 time.

    `users` are the stored users, `all_users` those plus the new ones.
    """
    new = new_user_pairs(feed, users).groupBy("email").agg(
        F.count_distinct("display_name").alias("names"), F.count_if(F.col("display_name").isNull()).alias("nulls")
    )
    parts = [new.where("names > 1 OR nulls > 0").select(F.lit("email_with_two_names").alias("rule"), F.col("email").alias("value"))]
    owners = all_users.select(F.col("email").alias("user_email"))
    matched = feed.where(F.col("object_storage_url").isNotNull()).join(owners, "user_email", "left_semi")
    fav, trash, upload = F.col("is_favorite"), F.col("trashed_datetime"), F.col("uploaded_datetime")
    checks = [
        ("required_is_favorite", _blank(fav), F.lit("is_favorite")),
        ("required_uploaded_datetime", _blank(upload), F.lit("uploaded_datetime")),
        ("bad_boolean", ~_blank(fav) & parse_bool(fav).isNull(), fav),
        ("bad_timestamp", ~_blank(upload) & parse_timestamp(upload).isNull(), upload),
        ("bad_timestamp", ~_blank(trash) & parse_timestamp(trash).isNull(), trash),
    ]
    for rule, cond, value in checks:
        parts.append(matched.where(cond).select(F.lit(rule).alias("rule"), value.alias("value")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def pair_violations(feed: DataFrame, files: DataFrame) -> DataFrame:
    """(rule, value) per reported pair of a file with itself."""
    pairs = resolved_pairs(feed, files)
    return pairs.where(F.col("id_1") == F.col("id_2")).select(F.lit("self_pair").alias("rule"), F.col("id_1").cast("string").alias("value"))


def preference_violations(feed: DataFrame, all_users: DataFrame) -> DataFrame:
    """(rule, value) per preference row of a known user with a null or untypable flag."""
    owners = all_users.select(F.col("email").alias("user_email"))
    pref = feed.join(owners, "user_email", "left_semi")
    parts = []
    for col in ("dark_theme", "is_ai"):
        c = F.col(col)
        parts.append(pref.where(c.isNull() | parse_bool(c, prefixes=True).isNull()).select(F.lit(f"bad_{col}").alias("rule"), F.coalesce(c, F.lit("<null>")).alias("value")))
    return parts[0].unionByName(parts[1])


def ingest_violations(feeds: dict[str, DataFrame], users: DataFrame, all_users: DataFrame, files: DataFrame) -> DataFrame:
    """(rule, value, rows) for every feed row that would make the batch fail; empty when it is good.

    `files` are the stored files plus the new ones.
    """
    allv = (
        upload_violations(feeds["feed_users_mediafiles"], users, all_users)
        .unionByName(pair_violations(feeds["feed_duplicates"], files))
        .unionByName(preference_violations(feeds["feed_user_preferences"], all_users))
    )
    return allv.groupBy("rule", "value").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def assert_batch_ok(violations: DataFrame) -> None:
    """Fail when a violations frame has any row (only a few reach the driver)."""
    bad = violations.limit(20).collect()
    if bad:
        listing = "; ".join(f"{r['rule']} '{r['value']}'" for r in bad)
        raise LoadError(f"feed batch refused: {listing}")
