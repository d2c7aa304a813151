import datetime as dt

import pytest
from gridspark.operators import assets, revenue
from gridspark.sources.tables import RAW_SCHEMAS

from .helpers import utc


def _revenue(spark, rows):
    return spark.createDataFrame([(ts, ts.date(), m, v) for ts, m, v in rows], RAW_SCHEMAS["market_revenue"])


def _capacity(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["fleet_capacity"])


def test_revenue_index_groups_and_normalises(spark):
    ts = utc(2024, 1, 10, 20)
    rev = _revenue(spark, [(ts, "ifm energy", 100.0), (ts, "fmm energy", 30.0), (ts, "ruc energy", 10.0),
                           (ts, "ifm ru", 20.0), (ts, "ifm ru", 20.0)])
    cap = _capacity(spark, [(dt.date(2024, 1, 10), 10.0, 40.0)])
    r = revenue.revenue_index(rev, cap).collect()[0]
    assert (r.da_energy, r.rt_energy, r["as"]) == (10.0, 4.0, 2.0)


def test_revenue_index_missing_or_zero_capacity_is_null(spark):
    rev = _revenue(spark, [(utc(2024, 1, 10, 20), "ifm energy", 100.0), (utc(2024, 1, 11, 20), "ifm energy", 1.0)])
    cap = _capacity(spark, [(dt.date(2024, 1, 11), 0.0, 0.0)])
    assert [r.da_energy for r in revenue.revenue_index(rev, cap).collect()] == [None, None]


def test_battery_revenues_annualises_by_whole_days(spark):
    ts = utc(2024, 3, 1, 20)
    rev = _revenue(spark, [(ts, "ifm energy", 18100.0)])
    cap = _capacity(spark, [(dt.date(2024, 3, 1), 1.0, 4.0)])
    v = revenue.battery_revenues(rev, cap, "2024-01-01", "2024-06-30").collect()[0].value
    assert v == pytest.approx(36.5)


def test_service_group_flags_keep_daily_totals(spark):
    ts = utc(2024, 1, 10, 20)
    rev = _revenue(spark, [(ts, "ifm energy", 1.0), (ts, "rtd energy", 2.0), (ts, "fmm rd", 4.0), (ts, "odd", 8.0)])
    for flags in [(False, True, True), (True, True, True), (False, False, False), (False, True, False)]:
        rows = revenue.service_group_revenue(rev, *flags).collect()
        assert sum(r.revenue for r in rows) == 15.0
    groups = {r.service for r in revenue.service_group_revenue(rev, False, False, False).collect()}
    assert groups == {"ifm_energy", "rtd_energy", "rd", ""}


def test_revenue_waterfall_rows(spark):
    ref_ts, curr_ts = utc(2024, 1, 10, 20), utc(2024, 2, 10, 20)
    rev = _revenue(spark, [(ref_ts, "ifm energy", 10.0), (ref_ts, "ifm ru", 5.0), (ref_ts, "ruc energy", 9.0),
                           (curr_ts, "ifm energy", 14.0), (curr_ts, "ifm ru", 3.0), (curr_ts, "ruc energy", 1.0)])
    cap = _capacity(spark, [(dt.date(2024, 1, 10), 1.0, 1.0), (dt.date(2024, 2, 10), 1.0, 1.0)])
    df = revenue.revenue_waterfall(rev, cap, curr_end="2024-02-28", ref_start="2024-01-01", ref_end="2024-01-31",
                                   curr_start="2024-02-01").orderBy("position").collect()
    assert [r.value for r in df] == [15.0, 4.0, -2.0, None]
    assert [r.label for r in df] == ["Jan 01, 2024 to Jan 31, 2024", "Integrated Forward Market Energy",
                                     "Regulation Up", "Feb 01, 2024 to Feb 28, 2024"]


def test_regulation_prices_weighting(spark):
    ts = utc(2024, 1, 10, 20)
    anc = spark.createDataFrame(
        [(ts, ts, ts.date(), 1, 0, "AS_SYS_EXP", "DAM", 10.0, 4.0, 0.0, 0.0, "$/MW"),
         (ts, ts, ts.date(), 1, 0, "AS_SOUTH", "DAM", 99.0, 99.0, 0.0, 0.0, "$/MW")],
        RAW_SCHEMAS["anc_prices"],
    )
    vol = spark.createDataFrame([(ts, ts.date(), 60, "ifm ru", 300.0), (ts, ts.date(), 60, "ifm rd", 100.0)],
                                RAW_SCHEMAS["market_volume"])
    v = revenue.regulation_prices(anc, vol, "2024-01-01", "2024-02-01").collect()[0].value
    assert v == pytest.approx(8.5)


def test_contracted_volumes_drop_only_mislabelled(spark):
    from gridspark.plans.curation import curate_volumes

    ts = utc(2024, 1, 10, 20)
    vol = spark.createDataFrame([(ts, ts.date(), 60, m, 1.0) for m in ("ifm nr", "ifm nsr", None)],
                                RAW_SCHEMAS["market_volume"])
    assert sorted(str(r.market) for r in curate_volumes(vol, True).collect()) == ["None", "ifm nsr"]


def _gen(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["gen_capabilities"])


def test_capacity_asof_takes_earliest_version(spark):
    cod = utc(2023, 6, 1)
    gen = _gen(spark, [
        ("R1", "a", "LESR", 10.0, 10.0, cod, utc(2024, 1, 1), utc(2024, 3, 31), "Z"),
        ("R1", "b", "LESR", 20.0, 20.0, cod, utc(2024, 2, 1), None, "Z"),
        ("R2", "c", "SUN", 99.0, 99.0, cod, utc(2024, 1, 1), None, "Z"),
    ])
    cap = {r.period_end: r.existing_capacity for r in assets.fleet_buildout(gen, "month", "2024-01-01", "2024-04-30").collect()}
    daily = {r.date: r.capacity_mw for r in assets.fleet_capacity_asof(gen, "2024-01-31", "2024-03-31").collect()}
    assert daily[dt.date(2024, 1, 31)] == 10.0 and daily[dt.date(2024, 2, 29)] == 10.0
    assert daily[dt.date(2024, 3, 31)] == 20.0
    assert cap[dt.date(2024, 4, 30)] == 20.0


def test_capacity_change_series(spark):
    fc = _capacity(spark, [(dt.date(2024, m, 10), v, 0.0) for m, v in zip((1, 2, 3, 4), (10.0, 15.0, 15.0, 12.0))])
    rows = assets.fleet_buildout_from_index_capacity(fc, "month", "2024-01-01", "2024-12-31").orderBy("period_end").collect()
    assert [r.existing_capacity for r in rows] == [10.0, 10.0, 15.0, 15.0]
    assert [r.new_capacity for r in rows] == [None, 5.0, 0.0, -3.0]


def test_block_average(spark):
    days = [dt.date(2024, m, 15) for m in range(1, 6)]
    rev = _revenue(spark, [(utc(d.year, d.month, d.day, 20), "ifm energy", float(i + 1)) for i, d in enumerate(days)])
    cap = _capacity(spark, [(d, 1.0, 1.0) for d in days])
    rows = revenue.index_lookback(rev, cap, "2024-01-01", "month", 2).orderBy("period_end").collect()
    assert [r.average for r in rows] == [1.5, 1.5, 3.5, 3.5, 5.0]


def test_regulation_prices_real_time_uses_every_region(spark):
    ts = utc(2024, 1, 10, 20)
    anc = spark.createDataFrame(
        [(ts, ts, ts.date(), 1, 1, "AS_SYS_EXP", "RTM", 10.0, 4.0, 0.0, 0.0, "$/MW"),
         (ts, ts, ts.date(), 1, 1, "AS_SOUTH", "RTM", 20.0, 8.0, 0.0, 0.0, "$/MW"),
         (ts, ts, ts.date(), 1, 1, "AS_SOUTH", "RTM", 20.0, 8.0, 0.0, 0.0, "$/MW")],
        RAW_SCHEMAS["anc_prices"],
    )
    vol = spark.createDataFrame([(ts, ts.date(), 60, "ifm ru", 1.0), (ts, ts.date(), 60, "ifm rd", 1.0)],
                                RAW_SCHEMAS["market_volume"])
    v = revenue.regulation_prices(anc, vol, "2024-01-01", "2024-02-01", market="rt").collect()[0].value
    assert v == pytest.approx((15.0 + 6.0) / 2)


def test_regulation_prices_null_without_weights(spark):
    ts = utc(2024, 1, 10, 20)
    anc = spark.createDataFrame([(ts, ts, ts.date(), 1, 0, "AS_SYS_EXP", "DAM", 10.0, 4.0, 0.0, 0.0, "$/MW")],
                                RAW_SCHEMAS["anc_prices"])
    vol = spark.createDataFrame([(ts, ts.date(), 60, "fmm ru", 5.0)], RAW_SCHEMAS["market_volume"])
    assert revenue.regulation_prices(anc, vol, "2024-01-01", "2024-02-01").collect()[0].value is None
