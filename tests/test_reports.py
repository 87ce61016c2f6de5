import datetime as dt
import random
from frameyard.operators.propensity import score, train


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_propensity_model_learns_a_planted_signal(spark):
    # Made-up history: non-favourite files of odd users are trashed within a day, the rest never.
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(3000):
        user, fav = i % 40, (i % 3 == 0)
        up = base + dt.timedelta(hours=i)
        trashed = up + dt.timedelta(hours=5) if (user % 2 == 1 and not fav) else None
        rows.append((i + 1, user, f"m/{i}", fav, trashed, up))
    files = spark.createDataFrame(rows, "id long, user_id long, object_storage_url string, is_favorite boolean, trashed_datetime timestamp, uploaded_datetime timestamp")
    pm = train(files)
    assert pm.holdout_auc > 0.9
    new = spark.createDataFrame([(1, "n/1", False, base), (2, "n/2", False, base)], "user_id long, object_storage_url string, is_favorite boolean, uploaded_datetime timestamp")
    p = {r.object_storage_url: r.p_trash_30d for r in score(pm, new).collect()}
    assert p["n/1"] > p["n/2"]
