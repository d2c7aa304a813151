"""Queries without an exact statement, checked against brute-force answers computed in the test."""

import datetime as dt
import math
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridspark.functions import arrays as A
from gridspark.operators import prices
from gridspark.sources.tables import read_table

from .conftest import data_root


def _rt_frame(spark, d):
    rows = prices.distinct_intervals(prices.price_rows(read_table(spark, d, "lmp"), "rt"))
    return rows.select("node", F.trunc("day", "month").alias("month"), "day", "lmp").toPandas()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_within_rank_tolerance(spark, scale):
    d = os.path.join(data_root(), scale)
    exact = _rt_frame(spark, d).dropna(subset=["lmp"])
    got = prices.approx_price_percentiles(read_table(spark, d, "lmp")).toPandas()
    groups = {k: sorted(g["lmp"].tolist()) for k, g in exact.groupby(["node", "month"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.node, r.month)]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_negative_node_count_within_tolerance(spark, scale):
    d = os.path.join(data_root(), scale)
    frame = _rt_frame(spark, d)
    exact = frame.assign(neg=frame["lmp"] < 0).groupby("day").apply(
        lambda g: g.loc[g["neg"], "node"].nunique(), include_groups=False
    )
    got = {r.day: r.n_nodes_negative for r in prices.approx_negative_node_count(read_table(spark, d, "lmp")).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        if n < 20:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def _spread(values, n):
    if any(v is None for v in values):
        return None
    if len(values) <= n:
        return 0.0
    s = sorted(values)
    return sum(s[-n:]) - sum(s[:n])


def _run(values):
    best = cur = 0
    for v in values:
        cur = cur + 1 if (v is not None and v < 0) else 0
        best = max(best, cur)
    return best


prices_st = st.lists(st.one_of(st.none(), st.floats(-50, 50, allow_nan=False).map(lambda x: round(x, 2))),
                     min_size=1, max_size=30)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=st.lists(prices_st, min_size=1, max_size=4), n=st.integers(1, 6))
def test_day_reducers_match_brute_force(spark, days, n):
    base = dt.datetime(2024, 5, 1, 7, tzinfo=dt.timezone.utc)
    rows = []
    for i, day in enumerate(days):
        for j, v in enumerate(day):
            rows.append((i, base + dt.timedelta(days=i, minutes=5 * j), v))
    df = spark.createDataFrame(rows, "day int, ts_utc timestamp, lmp double")
    out = prices.daily_observations(df, by=(), slot="day").select(
        "day", A.top_bottom_spread("obs", n).alias("spread"), A.longest_negative_run("obs").alias("run")
    )
    got = {r.day: (r.spread, r.run) for r in out.collect()}
    for i, day in enumerate(days):
        spread, run = got[i]
        want = _spread(day, n)
        assert (spread is None and want is None) or spread == pytest.approx(want)
        assert run == _run(day)


def test_negative_node_sketch_within_tolerance(spark):
    d = os.path.join(data_root(), "sf0.01")
    exact = {r.day: r.n_nodes_negative for r in prices.approx_negative_node_count(read_table(spark, d, "lmp")).collect()}
    sketch = {r.day: r.n_nodes_negative
              for r in prices.approx_negative_node_count(read_table(spark, d, "lmp"), rsd=0.01).collect()}
    assert set(exact) == set(sketch)
    assert all(abs(sketch[k] - v) <= max(1, 0.05 * v) for k, v in exact.items())


def _asof_brute(versions, day):
    best = {}
    for rid, src, cap, cod, vf, vt in versions:
        if src != "LESR" or cod is None or vf is None:
            continue
        if cod <= day and vf <= day and (vt is None or vt > day):
            key = (vf, -cap)
            if rid not in best or key < best[rid][0]:
                best[rid] = (key, cap)
    return sum(c for _, c in best.values()), len(best)


dates = st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2024, 3, 31))
version_st = st.tuples(
    st.sampled_from(["R1", "R2", "R3"]), st.sampled_from(["LESR", "LESR", "SUN"]),
    st.sampled_from([5.0, 10.0, 20.0]), st.one_of(st.none(), dates), st.one_of(st.none(), dates),
    st.one_of(st.none(), dates),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions=st.lists(version_st, min_size=1, max_size=8))
def test_fleet_capacity_asof_matches_brute_force(spark, versions):
    from gridspark.operators import assets
    from gridspark.sources.tables import RAW_SCHEMAS

    def instant(d):
        return None if d is None else dt.datetime(d.year, d.month, d.day, 8, tzinfo=dt.timezone.utc)

    rows = [(rid, "n", src, cap, cap, instant(cod), instant(vf), instant(vt), "Z")
            for rid, src, cap, cod, vf, vt in versions]
    gen = spark.createDataFrame(rows, RAW_SCHEMAS["gen_capabilities"])
    got = {r.date: (r.capacity_mw, r.n_resources)
           for r in assets.fleet_capacity_asof(gen, "2024-01-01", "2024-03-31").collect()}
    assert len(got) == 91
    for day, value in got.items():
        assert value == _asof_brute(versions, day)
