import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridspark.operators import prices

from .helpers import lmp_rows, pacific_hours, utc

DAY = dt.date(2024, 1, 10)


def _streak(spark, values):
    df = prices.negative_streak(lmp_rows(spark, pacific_hours(DAY, values)))
    return [r.longest_run for r in df.orderBy("day").collect()]


@pytest.mark.parametrize(
    "values,expected",
    [
        ([-4, -1, 3, -6, -2, -5], 3),
        ([1, -1, -1, 1, -1], 2),
        ([-1, None, -1, 0, -1], 1),
        ([5, 6], 0),
    ],
)
def test_negative_streak_examples(spark, values, expected):
    assert _streak(spark, [None if v is None else float(v) for v in values]) == [expected]


def test_negative_streak_ends_at_midnight(spark):
    rows = pacific_hours(DAY, [-1.0, -1.0], start_hour=22) + pacific_hours(DAY + dt.timedelta(days=1), [-1.0])
    df = prices.negative_streak(lmp_rows(spark, rows))
    assert [r.longest_run for r in df.orderBy("day").collect()] == [2, 1]


def test_negative_streak_ignores_time_gaps(spark):
    rows = pacific_hours(DAY, [-1.0], start_hour=1) + pacific_hours(DAY, [-2.0], start_hour=5)
    assert [r.longest_run for r in prices.negative_streak(lmp_rows(spark, rows)).collect()] == [2]


def _spread(spark, values, market="da", tb=4, run="DAM"):
    df = prices.daily_tb_spreads(lmp_rows(spark, pacific_hours(DAY, values, run=run)), market, tb)
    return [r.spread for r in df.collect()]


def test_spread_examples(spark):
    assert _spread(spark, [float(v) for v in range(1, 25)]) == [80.0]
    assert _spread(spark, [float(v) for v in range(1, 7)]) == [8.0]
    assert _spread(spark, [1.0, 2.0, 3.0]) == [0.0]
    assert _spread(spark, [float(v) for v in range(1, 24)] + [None]) == [None]


def test_spread_real_time_resolution(spark):
    base = utc(2024, 1, 10, 8)
    rows = [("N1", "RTM", base + dt.timedelta(minutes=5 * i), float(i // 12 + 1)) for i in range(288)]
    df = prices.daily_tb_spreads(lmp_rows(spark, rows), "rt", 4)
    assert [r.spread for r in df.collect()] == [960.0]


def test_spread_laws(spark):
    vals = [float((i * 37) % 23) - 7.5 for i in range(24)]
    a = _spread(spark, vals)[0]
    b = _spread(spark, [v + 100.0 for v in vals])[0]
    c = _spread(spark, list(reversed(vals)))[0]
    assert a >= 0 and a == pytest.approx(b) and a == pytest.approx(c)


def test_spread_counts_copies_once_and_fills_empty_days(spark):
    day1 = pacific_hours(DAY, [float(v) for v in range(1, 25)])
    day3 = pacific_hours(DAY + dt.timedelta(days=2), [float(v) for v in range(1, 25)])
    df = prices.daily_tb_spreads(lmp_rows(spark, day1 + day1 + day3))
    got = [(r.day, r.n_rows, r.spread) for r in df.orderBy("day").collect()]
    assert got == [(DAY, 24, 80.0), (DAY + dt.timedelta(days=1), 0, 0.0), (DAY + dt.timedelta(days=2), 24, 80.0)]


def test_spread_rejects_small_tb(spark):
    with pytest.raises(ValueError):
        prices.daily_tb_spreads(lmp_rows(spark, pacific_hours(DAY, [1.0])), "da", 0)
    with pytest.raises(ValueError):
        prices.daily_tb_spreads(lmp_rows(spark, pacific_hours(DAY, [1.0])), "xx", 4)


def test_price_spreads_kpi_includes_empty_and_stub_days(spark):
    day1 = pacific_hours(DAY, [float(v) for v in range(1, 25)])
    day3 = pacific_hours(DAY + dt.timedelta(days=2), [float(v) for v in range(1, 25)])
    lmp = lmp_rows(spark, day1 + day3)
    v = prices.price_spreads(lmp, DAY, DAY + dt.timedelta(days=3)).collect()[0].value
    assert v == pytest.approx((80 + 0 + 80) / 3)
    day2 = pacific_hours(DAY + dt.timedelta(days=1), [float(v) for v in range(1, 25)])
    lmp = lmp_rows(spark, day1 + day2)
    v = prices.price_spreads(lmp, DAY, DAY + dt.timedelta(days=1)).collect()[0].value
    assert v == pytest.approx(40.0)


def test_negative_hours_real_time(spark):
    base = utc(2024, 1, 10, 9)
    rows = [("N1", "RTM", base + dt.timedelta(minutes=5 * i), -1.0 if i < 18 else 1.0) for i in range(30)]
    v = prices.negative_price_hours(lmp_rows(spark, rows), "2024-01-10", "2024-01-11", "rt").collect()[0].value
    assert v == pytest.approx(1.5)


def test_market_time_is_independent_of_session_zone(spark):
    from gridspark.functions.time import market_time

    df = spark.createDataFrame(
        [(utc(2024, 11, 3, 8, 30),), (utc(2024, 11, 3, 9, 30),), (utc(2024, 3, 10, 10, 0),)], "ts timestamp"
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([r[0] for r in df.select(F.date_format(market_time("ts"), "HH:mm")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results == [["01:30", "01:30", "03:00"]] * 3


def test_resample_keeps_empty_buckets_and_merges_autumn_hour(spark):
    rows = [
        ("N1", "DAM", utc(2024, 11, 3, 8, 0), 1.0),  # 01:00 PDT
        ("N1", "DAM", utc(2024, 11, 3, 9, 0), 3.0),  # 01:00 PST
        ("N1", "DAM", utc(2024, 11, 3, 12, 0), 5.0),  # 04:00 PST
    ]
    df = prices.resample_prices(lmp_rows(spark, rows), "da", "hour").orderBy("bucket").collect()
    assert [r.n_rows for r in df] == [2, 0, 0, 1]
    assert df[0].mean_lmp == 2.0 and df[0].last_lmp == 3.0 and df[1].sum_lmp == 0.0 and df[1].mean_lmp is None
