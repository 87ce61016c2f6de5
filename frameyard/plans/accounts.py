"""The accounts of one person: merging several into one, and exporting all that is stored about each user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frameyard.functions.text import casefold_trim
from frameyard.operators.storage import with_objects
from frameyard.plans.merging import relinked
from frameyard.session import staged, temporary_tables
from frameyard.sources.store import TableStore

#: The tables of an export. Each begins with `user_id` and is stored in its order.
EXPORTED = ("profiles", "files", "albums", "tags", "settings_log", "album_log")


def accounts_of_one_person(users: DataFrame) -> DataFrame:
    """Each user of a person with several accounts, with `kept_user_id`, the smallest of their ids.

    Emails that are equal but for white space at their ends and for case are one person's.
    """
    named = users.where("email is not null").select(F.col("id").alias("user_id"), casefold_trim("email").alias("person"))
    people = named.groupBy("person").agg(F.min("user_id").alias("kept_user_id"), F.count("*").alias("accounts")).where("accounts > 1")
    return named.join(people, "person").select("user_id", "kept_user_id")


def one_per_name(named: DataFrame, accounts: DataFrame) -> DataFrame:
    """Albums or tags of merged accounts, with `kept_id`: the person's one of that name with the smallest id."""
    owned = named.select("id", "user_id", "name").join(accounts, "user_id")
    kept = owned.groupBy("kept_user_id", "name").agg(F.min("id").alias("kept_id"))
    return owned.join(kept, ["kept_user_id", "name"], "left").select("id", "user_id", F.coalesce("kept_id", "id").alias("kept_id"))


def reowned(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows of merged accounts passed to the user who stays."""
    return df.join(accounts, "user_id", "left").withColumn("user_id", F.coalesce("kept_user_id", "user_id")).select(df.columns)


def merge_duplicate_accounts(store: TableStore) -> DataFrame:
    """Give each person one account, which takes over the files, albums, tags and settings of their others.

    Albums of one name become one, which holds the files of all; so do tags. The settings of
    the smallest user id that has any stay. All changed tables are published together, and a
    second run finds nothing to merge. Returns a row per removed user, with what they owned.
    """
    tables = {n: store.read(n) for n in ("users", "mediafiles", "albums", "tags", "mediafiles_albums", "mediafiles_tags", "user_preferences")}
    with temporary_tables(store.spark) as lasting:
        accounts = staged(accounts_of_one_person(tables["users"]), "accounts")
        removed = accounts.where("user_id != kept_user_id")
        files = tables["mediafiles"].join(removed, "user_id").groupBy("user_id").agg(F.count("*").alias("files"))
        report = removed.join(files, "user_id", "left")

        settings = tables["user_preferences"]
        chosen = settings.join(accounts, "user_id").groupBy("kept_user_id").agg(F.min_by("id", F.struct("user_id", "id")).alias("id"))
        kept = settings.drop("user_id").join(chosen.withColumnRenamed("kept_user_id", "user_id"), "id").select(settings.columns)
        others = settings.join(accounts, "user_id", "left_anti").select(settings.columns)
        changed = {
            "users": tables["users"].join(removed.select(F.col("user_id").alias("id")), "id", "left_anti").select(tables["users"].columns),
            "mediafiles": reowned(tables["mediafiles"], accounts),
            "user_preferences": others.unionByName(kept),
        }
        for kind, links, column in (("albums", "mediafiles_albums", "album_id"), ("tags", "mediafiles_tags", "tag_id")):
            merged = staged(one_per_name(tables[kind], accounts), f"merged-{kind}")
            gone = F.col("id") != F.col("kept_id")
            counts = merged.groupBy("user_id").agg(F.count_if(~gone).alias(kind), F.count_if(gone).alias(f"merged_{kind}"))
            report = report.join(counts, "user_id", "left")
            changed[kind] = reowned(tables[kind].join(merged.where(gone), "id", "left_anti"), accounts).select(tables[kind].columns)
            changed[links] = relinked(tables[links], merged, column, "mediafile_id")
        counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("files", "albums", "merged_albums", "tags", "merged_tags")]
        report = lasting(report.select("user_id", "kept_user_id", *counted), "merged-accounts")
        with store.transaction() as tx:
            for name, rows in changed.items():
                tx.replace(name, rows)
        return report


def names_on_files(files: DataFrame, named: DataFrame, links: DataFrame, column: str) -> DataFrame:
    """`mediafile_id` and `names`: the distinct names, in binary order, of its owner's albums or tags on each file."""
    own = links.select("mediafile_id", column).join(named.select(F.col("id").alias(column), "user_id", "name"), column)
    own = own.join(files.select(F.col("id").alias("mediafile_id"), "user_id"), ["mediafile_id", "user_id"])
    return own.groupBy("mediafile_id").agg(F.sort_array(F.collect_set("name")).alias("names"))


def user_data(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All that is stored about users, by the tables of an export.

    Nobody gets another user's data: albums and tags count only on files of their own
    owner, and the log of a file leaves out albums that belong to someone else.
    """
    users, files = tables["users"], tables["mediafiles"]
    owners = users.select(F.col("id").alias("user_id"))
    files = files.join(owners, "user_id", "left_semi")
    settings = tables["user_preferences"].drop("id")
    listed = with_objects(files, tables["object_inventory"]).withColumnRenamed("id", "mediafile_id")
    for kind, links, column in (("album_names", "mediafiles_albums", "album_id"), ("tag_names", "mediafiles_tags", "tag_id")):
        names = names_on_files(files, tables[f"{kind[:-6]}s"], tables[links], column)
        listed = listed.join(names, "mediafile_id", "left").withColumn(kind, F.coalesce("names", F.array().cast("array<string>"))).drop("names")
    log = tables["album_link_log"].join(files.select(F.col("id").alias("mediafile_id"), "user_id"), "mediafile_id")
    log = log.join(tables["albums"].select(F.col("id").alias("album_id"), F.col("user_id").alias("album_owner")), "album_id", "left")
    return {
        "profiles": users.withColumnRenamed("id", "user_id").join(settings, "user_id", "left"),
        "files": listed.select(
            "user_id", "mediafile_id", "object_storage_url", "is_favorite", "uploaded_datetime", "trashed_datetime", "size_bytes", "content_type", "album_names", "tag_names"
        ),
        "albums": tables["albums"].join(owners, "user_id", "left_semi"),
        "tags": tables["tags"].join(owners, "user_id", "left_semi"),
        "settings_log": tables["preference_log"].join(owners, "user_id", "left_semi"),
        "album_log": log.where("album_owner is null or album_owner = user_id").select("user_id", *tables["album_link_log"].columns),
    }


def export_user_data(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write what `user_data` finds under `path`, a folder per table, and return the list of files.

    Rows are in order of user, so reading one user's part opens only the row groups that
    may hold it. Users with very many files are spread over several files.
    """
    for name, rows in user_data(tables).items():
        second = next(c for c in rows.columns if c != "user_id")
        rows.repartitionByRange("user_id", second).sortWithinPartitions("user_id", second).write.parquet(f"{path}/{name}")
    return next(iter(tables.values())).sparkSession.read.parquet(f"{path}/files")


def exported_for(spark: SparkSession, path: str, user_id: int) -> dict[str, DataFrame]:
    """One user's part of an export."""
    return {name: spark.read.parquet(f"{path}/{name}").where(F.col("user_id") == user_id) for name in EXPORTED}
