from pyspark.sql import functions as F

from fleet_rows import ts
from fleetlens.functions import text, timeops


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "t timestamp_ntz")
    return df.select(expr(F.col("t")).alias("v")).first()["v"]


def test_round_half_up_to_whole_seconds(spark):
    assert _one(spark, ts("2026-03-01 10:00:59.5"), timeops.round_to_second) == ts("2026-03-01 10:01:00")
    assert _one(spark, ts("2026-03-01 10:00:59.499999"), timeops.round_to_second) == ts("2026-03-01 10:00:59")
    assert _one(spark, ts("2026-03-01 23:59:59.7"), timeops.round_to_second) == ts("2026-03-02 00:00:00")


def test_daylight_saving_gap_is_untouched(spark):
    # 02:30 does not exist in US zones on 2026-03-08; wall-clock values must survive as they are.
    gap = ts("2026-03-08 02:30:00.2")
    assert _one(spark, gap, timeops.round_to_second) == ts("2026-03-08 02:30:00")
    assert _one(spark, gap, timeops.hour_start) == ts("2026-03-08 02:00:00")
    assert _one(spark, gap, timeops.hour_of_day) == 2
    assert _one(spark, gap, timeops.minute_start) == ts("2026-03-08 02:30:00")
    assert _one(spark, gap, timeops.format_second) == "2026-03-08 02:30:00"
    assert str(_one(spark, gap, timeops.calendar_date)) == "2026-03-08"


def test_plus_seconds_and_bins(spark):
    assert _one(spark, ts("2026-03-08 01:59:00"), lambda c: timeops.plus_seconds(c, 600)) == ts("2026-03-08 02:09:00")
    a = _one(spark, ts("2026-03-01 00:09:59"), lambda c: timeops.time_bin(c, 600))
    b = _one(spark, ts("2026-03-01 00:10:00"), lambda c: timeops.time_bin(c, 600))
    assert b == a + 1


def test_text_normalisation(spark):
    df = spark.createDataFrame([(" 2001:DB8::1\t", " get ", "  BLOCKED ", "Critical", "")],
                               "ip string, m string, l1 string, l2 string, l3 string")
    r = df.select(text.normalize_ip(F.col("ip")).alias("ip"), text.normalize_method(F.col("m")).alias("m"),
                  text.normalize_level(F.col("l1")).alias("l1"), text.normalize_level(F.col("l2")).alias("l2"),
                  text.normalize_level(F.col("l3")).alias("l3")).first()
    assert (r.ip, r.m, r.l1, r.l2, r.l3) == ("2001:db8::1", "GET", "Blocked", None, None)


def test_crash_keywords_ignore_case_but_not_width(spark):
    msgs = ["unhandled exception", "System CRASHED", "Failed to lock", "Recovered after transient error",
            "Ｅｒｒｏｒ in worker", "ERRORS piled up", None]
    df = spark.createDataFrame([(m,) for m in msgs], "m string")
    got = [r.v for r in df.select(text.is_crash_message(F.col("m")).alias("v")).collect()]
    assert got == [True, True, False, True, False, True, False]
