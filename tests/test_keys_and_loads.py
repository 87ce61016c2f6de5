import pytest
from pyspark.sql import functions as F

from frameyard.operators.keys import assign_keys, lookup_keys
from frameyard.operators.load import LoadError, first_per_key, insert_if_absent, load_counts, possibly_in, upsert


def test_assign_keys_dense_ordered_and_partition_independent(spark):
    rows = [(f"u{i:05d}",) for i in range(997, 0, -1)]
    df = spark.createDataFrame(rows, "k string")
    a = {r.k: r.id for r in assign_keys(df, ["k"], 10, num_partitions=7).collect()}
    b = {r.k: r.id for r in assign_keys(df.repartition(3), ["k"], 10, num_partitions=2).collect()}
    assert a == b
    expected = {k: 10 + i + 1 for i, k in enumerate(sorted(r[0] for r in rows))}
    assert a == expected


def test_assign_keys_binary_order(spark):
    # Code-point order: upper case before lower case, and 'é' after 'z'.
    df = spark.createDataFrame([("b",), ("B",), ("é",), ("z",), ("a",)], "k string")
    got = [r.k for r in assign_keys(df, ["k"]).orderBy("id").collect()]
    assert got == ["B", "a", "b", "z", "é"]


def test_first_per_key_order_and_null_handling(spark):
    df = spark.createDataFrame(
        [("u", 2, True, None), ("u", 1, True, 5), ("u", 1, False, 7), ("u", 1, False, None), ("v", 3, None, 1)],
        "k string, a int, b boolean, c int",
    )
    got = {r.k: (r.a, r.b, r.c) for r in first_per_key(df, ["k"], ["a", "b", "c"]).collect()}
    assert got == {"u": (1, False, None), "v": (3, None, 1)}


def test_insert_if_absent_skips_known_and_repeats(spark):
    target = spark.createDataFrame([(1, "a", 1), (4, "b", 1)], "id long, k string, v int")
    batch = spark.createDataFrame([("a", 9), ("c", 2), ("c", 1), ("d", 5)], "k string, v int")
    got = sorted((r.id, r.k, r.v) for r in insert_if_absent(target, batch, ["k"], ["v"]).collect())
    assert got == [(5, "c", 1), (6, "d", 5)]


def test_upsert_overwrites_with_nulls_and_rejects_repeats(spark):
    target = spark.createDataFrame([(1, 10, True), (2, 20, True)], "id long, k long, f boolean")
    batch = spark.createDataFrame([(10, None), (30, False)], "k long, f boolean")
    got = sorted((r.id, r.k, r.f) for r in upsert(target, batch, ["k"], ["f"]).collect())
    assert got == [(1, 10, None), (2, 20, True), (3, 30, False)]
    with pytest.raises(LoadError):
        upsert(target, batch.unionByName(batch), ["k"], ["f"])


def test_lookup_keys_drops_unknown(spark):
    rows = spark.createDataFrame([(1, 7), (2, 8)], "album_id long, user_id long")
    dim = spark.createDataFrame([(100, 7)], "id long, user_id long")
    got = [(r.album_id, r.user_key) for r in lookup_keys(rows, dim, "user_id", "user_key").collect()]
    assert got == [(1, 100)]


def test_load_counts(spark):
    before = spark.createDataFrame([(1, "a", False), (2, "b", False), (3, "c", False)], "k long, n string, is_deleted boolean")
    after = spark.createDataFrame([(1, "a", False), (2, "b", True), (3, "C", False), (4, "d", False)], "k long, n string, is_deleted boolean")
    r = load_counts(before, after, ["k"], deleted_flag="is_deleted").first()
    assert (r.inserted, r.updated, r.deleted, r.unchanged, r.removed) == (1, 1, 1, 1, 0)


def test_few_stored_rows_pass_the_filter_of_a_small_batch(spark):
    stored = spark.range(200_000).select(F.col("id").cast("int").alias("n"), F.concat(F.lit("url-"), "id").alias("url"))
    batch = spark.createDataFrame([(i, f"url-{i}") for i in (0, 7, 199_999, 200_000)] + [(None, "url-5"), (7, "url-7")], "n long, url string")
    kept = {(r.n, r.url) for r in possibly_in(stored, batch, ["n", "url"]).collect()}
    assert {(0, "url-0"), (7, "url-7"), (199_999, "url-199999")} <= kept and len(kept) < 20
    assert possibly_in(stored, batch.limit(0), ["url"]).count() == 0
    added = insert_if_absent(stored, batch, ["url"], id_col=None)
    assert [r.url for r in added.collect()] == ["url-200000"]
