import datetime as dt

from pyspark.sql import functions as F

from dropzone.functions.columns import json_double, norm_code, utc_date, utc_monday, utc_slot, valid_json_object

UTC = dt.timezone.utc

# made-up instants: before the epoch, on a UTC midnight, around a daylight-saving change
INSTANTS = [
    dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    dt.datetime(1970, 1, 1, 0, 0, tzinfo=UTC),
    dt.datetime(2025, 3, 9, 9, 59, 59, tzinfo=UTC),
    dt.datetime(2025, 3, 9, 10, 0, 0, tzinfo=UTC),
    dt.datetime(2025, 5, 4, 23, 59, 59, 999999, tzinfo=UTC),
    dt.datetime(2025, 5, 5, 0, 0, tzinfo=UTC),
    dt.datetime(2025, 5, 11, 23, 55, 1, tzinfo=UTC),
]


def test_time_helpers_are_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        micros = [int((t - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1)) for t in INSTANTS]
        df = spark.createDataFrame([(m,) for m in micros], "us long").select(F.timestamp_micros("us").alias("ts"), "us")
        rows = df.select(
            "us",
            utc_date("ts").alias("d"),
            utc_monday("ts").alias("w"),
            F.unix_micros(utc_slot("ts", 600)).alias("slot"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for r in rows:
        t = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=r.us)
        assert r.d == t.date()
        assert r.w == t.date() - dt.timedelta(days=t.weekday())
        assert r.slot == (r.us // 600_000_000) * 600_000_000


def test_codes_and_json(spark):
    # made-up payloads: valid, truncated, non-object, numeric text
    rows = [(" verdant_main ", '{"a": {"b": 2.5}}'), ("X", '{"a": {"b": 2'), ("y", "[1, 2]"), (None, '{"a": {"b": "7"}}')]
    df = spark.createDataFrame(rows, "code string, payload string")
    got = df.select(norm_code("code"), valid_json_object("payload"), json_double("payload", "$.a.b")).collect()
    assert [tuple(r) for r in got] == [
        ("VERDANT_MAIN", True, 2.5),
        ("X", False, None),
        ("Y", False, None),
        (None, True, 7.0),
    ]
