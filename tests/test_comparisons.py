"""Schedules, gaps and comparisons against plain versions and hand-worked cases."""

import datetime as dt
import random

from pyspark.sql import functions as F

from gridspark.operators import comparisons, coverage
from gridspark.operators.arbitrage import battery_arbitrage_capture, best_earnings
from gridspark.sources.tables import RAW_SCHEMAS

from .helpers import lmp_rows, pacific_hours, utc


def best_by_trying(prices, power, energy):
    """The best schedule in whole megawatt-hours, which is the best of all when power and energy are whole."""
    best = {0: 0.0}
    for p in prices:
        after = {}
        for stored, earned in best.items():
            for bought in range(-power, power + 1):
                if 0 <= stored + bought <= energy:
                    after[stored + bought] = max(after.get(stored + bought, -1e9), earned - bought * p)
        best = after
    return best[0]


def test_best_schedule_equals_trying_all(spark):
    r = random.Random(7)
    cases = [([r.choice([-20.0, 0.0, r.uniform(-50, 90), 35.0]) for _ in range(r.randint(0, 12))], r.randint(1, 4), r.randint(1, 9)) for _ in range(300)]
    cases += [([10.0, 50.0, 20.0, 60.0], 1, 1), ([50.0, 10.0], 1, 1)]
    df = spark.createDataFrame([(i, p, e / k) for i, (p, k, e) in enumerate(cases)], "i int, p array<double>, h double")
    got = {x.i: x.earned for x in df.select("i", best_earnings("p", "h").alias("earned")).collect()}
    for i, (prices, power, energy) in enumerate(cases):
        assert abs(got[i] * power - best_by_trying(prices, power, energy)) < 1e-6, cases[i]
    assert got[300] == 80 and got[301] == 0


def test_batteries_earn_at_their_nodes(spark):
    lmp = lmp_rows(spark, pacific_hours(dt.date(2024, 12, 1), [10.0, None, 50.0, 20.0, float("nan"), 60.0]) * 2)
    units = [("A", "A1", "N", "LESR", "2024-01-01", 1.5), ("A", "A1", "N", "LESR", "2024-01-01", 1.5), ("A", "A2", "N", "LESR", "2024-01-01", 0.5),
             ("B", "B1", "N", "LESR", None, 5.0), ("C", "C1", "N", "LESR", "2024-01-01", 5.0)]
    units = spark.createDataFrame(units, "RESOURCE_ID string, GEN_UNIT_NAME string, RESOURCE_AGG_TYPE string, ENERGY_SOURCE string, COD string, NET_DEPENDABLE_CAPACITY double")
    nodes = spark.createDataFrame([("A", "N1"), ("A", "N1"), ("A", "N2"), ("B", "N1"), ("C", "N1")], RAW_SCHEMAS["resource_nodes"])
    energy = spark.createDataFrame([("A", 2.0), ("A", 2.0), ("B", 9.0), ("C", None)], RAW_SCHEMAS["storage_ratings"])
    got = battery_arbitrage_capture(lmp, units, nodes, energy).collect()
    assert list(map(tuple, got)) == [("A", "N1", dt.date(2024, 12, 1), 2.0, 2.0, 160.0, 80.0)]


def test_gaps_equal_covered_minutes(spark):
    r, start = random.Random(4), utc(2024, 11, 2, 20)
    rows = []
    for series in "abcdef":
        for _ in range(r.randint(1, 40)):
            at = start + dt.timedelta(minutes=r.randrange(6000))
            rows.append((series, at, at + dt.timedelta(minutes=r.choice([5, 60, 60, 700, 3000 if series == "a" else 30]))))
    rows += rows[:9]
    df = spark.createDataFrame(rows, "series string, start timestamp, stop timestamp").withColumn("dataset", F.lit("made up"))
    got = sorted((x.series, x.gap_start.timestamp(), x.gap_end.timestamp(), x.missing_hours) for x in coverage.series_gaps(df).collect())
    want = []
    for series in "abcdef":
        own = [(a.timestamp() // 60, b.timestamp() // 60) for s, a, b in rows if s == series]
        covered = {m for a, b in own for m in range(int(a), int(b))}
        missing = sorted(set(range(min(covered), max(covered))) - covered)
        for m in missing:
            if m - 1 in covered:
                stop = next(x for x in range(m, max(covered) + 1) if x in covered)
                want.append((series, m * 60.0, stop * 60.0, (stop - m) / 60))
    assert got == sorted(want) and want


def test_one_sided_revenue_is_kept(spark):
    at = utc(2024, 12, 1, 12)
    revenue = spark.createDataFrame([(at, at.date(), "ifm energy", 7.0), (at, at.date(), "ifm energy", 7.0), (at, at.date(), "rtd ru", float("nan"))], RAW_SCHEMAS["market_revenue"])
    price = spark.createDataFrame([(at, at.date(), "fmm ru", 4.0, "$/MW"), (at, at.date(), "fmm ru", 6.0, "$/MW"), (at, at.date(), None, 1.0, "$/MW")], RAW_SCHEMAS["market_price"])
    volume = spark.createDataFrame([(at, at.date(), 15, "fmm ru", 8.0), (at, at.date(), 15, "ifm energy", None)], RAW_SCHEMAS["market_volume"])
    got = sorted(map(tuple, comparisons.index_revenue_reconciliation(revenue, price, volume).collect()))
    assert got == [("fmm ru", dt.date(2024, 12, 1), None, 10.0, 1, None), ("ifm energy", dt.date(2024, 12, 1), 7.0, None, 0, None)]


def test_constant_spreads_have_no_correlation(spark):
    rows = []
    for i in range(3):
        day = dt.date(2024, 12, 1 + i)
        for node, step in (("HUB", i), ("N1", 2 * i), ("N2", 0)):
            rows += pacific_hours(day, [0.1] * 6 + [10.0 + step] * 6, node)
    units = spark.createDataFrame([("A", "A1", "N", "LESR", "2024-01-01", 1.0)], "RESOURCE_ID string, GEN_UNIT_NAME string, RESOURCE_AGG_TYPE string, ENERGY_SOURCE string, COD string, NET_DEPENDABLE_CAPACITY double")
    nodes = spark.createDataFrame([("A", "N1"), ("A", "N2"), ("X", "HUB")], RAW_SCHEMAS["resource_nodes"])
    got = {r.node: r for r in comparisons.node_price_correlation(lmp_rows(spark, rows), units, nodes, hub="HUB").collect()}
    assert set(got) == {"N1", "N2"} and got["N1"].n_days == 3
    assert abs(got["N1"].correlation - 1) < 1e-9 and got["N2"].correlation is None


def test_zones_are_compared_where_both_have_prices(spark):
    day = dt.date(2024, 12, 1)
    rows = pacific_hours(day, [10.0, 20.0, 30.0], "A1") + pacific_hours(day, [20.0, None, 30.0], "A2") * 2 + pacific_hours(day, [5.0, 25.0], "B1") + pacific_hours(day, [1.0], "C1")
    zones = spark.createDataFrame([("A1", "a"), ("A2", "a"), ("A2", "a"), ("B1", "b"), ("C1", None)], RAW_SCHEMAS["node_zones"])
    got = list(map(tuple, comparisons.zone_price_separation(lmp_rows(spark, rows), zones).collect()))
    assert got == [("a", "b", dt.date(2024, 12, 1), 2, 2.5, 7.5, 10.0)]
