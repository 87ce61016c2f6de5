import datetime as dt

from pyspark.sql import functions as F

from frameyard.functions.dates import date_key, day_end, utc_date
from frameyard.functions.parsing import parse_bool, parse_timestamp
from frameyard.functions.text import casefold_trim, split_names


def test_bool_spellings(spark):
    words = ["true", "t", "TRUE", "yes", "1", "on", " true", "false", "f", "no", "0", "off", "false ", "", None, "maybe", "tr", "o"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r.w: (r.b, r.p) for r in df.select("w", parse_bool(F.col("w")).alias("b"), parse_bool(F.col("w"), prefixes=True).alias("p")).collect()}
    for w in ["true", "t", "TRUE", "yes", "1", "on", " true"]:
        assert got[w] == (True, True)
    for w in ["false", "f", "no", "0", "off", "false "]:
        assert got[w] == (False, False)
    assert got["tr"] == (None, True)
    # "o" is a prefix of both on and off, so it stays unknown.
    assert got["o"] == (None, None)
    assert got[""] == (None, None) and got[None] == (None, None) and got["maybe"] == (None, None)


def test_timestamps_without_zone_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = [
            "2026-08-03 14:22:05+00",
            "2026-08-03T14:22:05.123456Z",
            "2026-08-03 14:22:05+02",
            "2026-08-03 14:22:05-05:00",
            "2026-08-03 14:22:05",
            "2026",
            "2026-08-03",
            "garbage",
        ]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = {r.t: r.us for r in df.select("t", F.unix_micros(parse_timestamp(F.col("t"))).alias("us")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = int(dt.datetime(2026, 8, 3, 14, 22, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got["2026-08-03 14:22:05+00"] == base
    assert got["2026-08-03 14:22:05"] == base
    assert got["2026-08-03T14:22:05.123456Z"] == base + 123456
    assert got["2026-08-03 14:22:05+02"] == base - 2 * 3600 * 1_000_000
    assert got["2026-08-03 14:22:05-05:00"] == base + 5 * 3600 * 1_000_000
    assert got["2026"] is None and got["2026-08-03"] is None and got["garbage"] is None


def test_utc_days_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        ts = dt.datetime(2026, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        r = df.select(utc_date(F.col("ts")).alias("d"), F.unix_micros(day_end(utc_date(F.col("ts")))).alias("e"), date_key(utc_date(F.col("ts")), dt.date(2020, 1, 1)).alias("k")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.d == dt.date(2026, 6, 30)
    assert r.e == int(dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert r.k == 2373


def test_split_names_keeps_tabs_and_repeats(spark):
    df = spark.createDataFrame([(" a , b ,,",), ("a,a",), ("\tx, y ",), (None,), ("",), (", ",)], "s string")
    got = [r.n for r in df.select(split_names(F.col("s")).alias("n")).collect()]
    assert got == [["a", "b"], ["a", "a"], ["\tx", "y"], [], [], []]


def test_casefold_trim(spark):
    df = spark.createDataFrame([(" Straße@Example.COM ",), ("STRASSE@example.com",)], "e string")
    got = [r.n for r in df.select(casefold_trim(F.col("e")).alias("n")).collect()]
    assert got == ["strasse@example.com", "strasse@example.com"]
