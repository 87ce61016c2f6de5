"""Merging the accounts of one person, and exporting what is stored about each user, on hand-made rows."""

import datetime as dt

import pytest

from frameyard.plans.accounts import export_user_data, exported_for, merge_duplicate_accounts
from frameyard.schemas import OBSERVED_TABLES, SOURCE_TABLES
from frameyard.session import new_location

DAY = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _named(i, user, name):
    return (i, user, name, DAY, DAY, DAY)


# Made-up users: 1, 3 and 4 are one person, 2 has two albums of one name.
ROWS = {
    "users": [(1, "jo@straße.example", "Jo"), (2, "al@x.example", "Al"), (3, " JO@STRASSE.example\t", "J"), (4, "Jo@Strasse.example", "Jo B"), (5, "", "No mail")],
    "mediafiles": [(i, u, f"u{i}", False, None, DAY) for i, u in ((1, 1), (2, 3), (3, 3), (4, 4), (5, 2), (6, 9))],
    "albums": [_named(1, 3, "Sea"), _named(2, 1, "Sea"), _named(3, 4, "sea"), _named(4, 2, "Sea"), _named(5, 2, "Sea"), _named(6, 4, "Sea")],
    "tags": [_named(1, 4, "x"), _named(2, 2, "b"), _named(3, 2, "B"), _named(4, 2, "é")],
    "mediafiles_albums": [(1, 1, 2), (2, 1, 1), (3, 2, 6), (4, 4, 3), (5, 5, 4), (6, 5, 1)],
    "mediafiles_tags": [(1, 1, 1), (2, 5, 2), (3, 5, 4), (4, 5, 3), (5, 5, 3)],
    "duplicates": [(1, 1, 2)],
    "user_preferences": [(1, 4, True, True), (2, 3, False, True), (3, 2, True, False)],
}


@pytest.fixture()
def tables(spark):
    return {n: spark.createDataFrame(r, SOURCE_TABLES[n].schema) for n, r in ((n, [dict(zip(SOURCE_TABLES[n].column_names, v)) for v in rows]) for n, rows in ROWS.items())}


def _read(store, name, *columns):
    return sorted(map(tuple, store.read(name).select(*columns).collect()))


def test_export_holds_nobody_elses_albums(spark, tables):
    observed = {
        "object_inventory": [("u5", 7, "image/png")],
        # Album 1 is another user's; album 99 is no longer stored.
        "album_link_log": [(1, 5, 4, True, DAY), (2, 5, 1, True, DAY), (3, 5, 99, False, DAY), (4, 1, 2, True, DAY)],
        "preference_log": [(1, 2, True, False, DAY), (2, 3, False, True, DAY)],
    }
    tables |= {n: spark.createDataFrame(r, OBSERVED_TABLES[n].schema) for n, r in observed.items()}
    path = new_location(spark, "export")
    files = {r.mediafile_id: r for r in export_user_data(tables, path).collect()}
    assert sorted(files) == [1, 2, 3, 4, 5]
    assert (files[5].album_names, files[5].tag_names, files[5].size_bytes) == (["Sea"], ["B", "b", "é"], 7)
    assert (files[3].album_names, files[3].tag_names, files[3].content_type) == ([], [], None)
    own = {name: df.collect() for name, df in exported_for(spark, path, 2).items()}
    assert {name: len(rows) for name, rows in own.items()} == {"profiles": 1, "files": 1, "albums": 2, "tags": 3, "settings_log": 1, "album_log": 2}
    assert {r.album_id for r in own["album_log"]} == {4, 99} and own["profiles"][0].is_dark_theme
    assert [(r.email, r.is_dark_theme) for r in exported_for(spark, path, 5)["profiles"].collect()] == [("", None)]
