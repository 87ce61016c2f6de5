"""Loading a feed batch joins long URLs no more often than it has to."""

import datetime as dt

from frameyard.plans.ingest import plan_ingest
from frameyard.schemas import FEEDS, SOURCE_TABLES


def test_later_steps_do_not_join_by_url(spark, monkeypatch):
    rows = {
        "feed_users_mediafiles": [("A", "a@x.example", f"s://{i}", "true", "", "2026-01-01 00:00:00") for i in (1, 2)],
        "feed_albums_tags": [("s://1", "trip, home", "sea"), ("s://1", "trip", ""), ("s://9", "lost", "lost")],
        "feed_duplicates": [("s://2", "s://1"), ("s://1", "s://2"), ("s://1", "s://9")],
        "feed_user_preferences": [("a@x.example", "true", "false")],
    }
    feeds = {n: spark.createDataFrame(r, ", ".join(f"{c} string" for c in FEEDS[n])) for n, r in rows.items()}
    frame, joined = type(feeds["feed_duplicates"]), []
    join = frame.join
    monkeypatch.setattr(frame, "join", lambda self, other, on=None, how=None: joined.append(str(on)) or join(self, other, on, how))
    new = plan_ingest(feeds, {n: spark.createDataFrame([], t.schema) for n, t in SOURCE_TABLES.items()}, dt.datetime(2026, 1, 2)).new_rows
    assert [r.name for r in new["albums"].orderBy("id").collect()] == ["home", "trip"]
    assert sorted(map(tuple, new["mediafiles_albums"].collect())) == [(1, 1, 1), (2, 1, 2)]
    assert sorted(map(tuple, new["mediafiles_tags"].collect())) == [(1, 1, 1)]
    assert sorted(map(tuple, new["duplicates"].collect())) == [(1, 1, 2)]
    # Two for reported pairs, one for named files, and what finding new files takes.
    assert sum("object_storage_url" in on for on in joined) <= 4
