"""Calendar buckets for every market and frequency, against a DuckDB statement built here."""

import os

import pytest

from gridspark.operators import prices
from gridspark.sources.tables import read_table

from .conftest import data_root
from .oracle import assert_same, duck

BUCKETS = {
    "hour": ("date_trunc('hour', t)", "INTERVAL 1 HOUR", "c.bucket"),
    "day": ("CAST(CAST(t AS DATE) AS TIMESTAMP)", "INTERVAL 1 DAY", "c.bucket"),
    "month": ("date_trunc('month', t)", "INTERVAL 1 MONTH", "CAST(last_day(CAST(c.bucket AS DATE)) AS TIMESTAMP)"),
    "quarter": ("date_trunc('quarter', t)", "INTERVAL 3 MONTH",
                "CAST(last_day(CAST(c.bucket + INTERVAL 2 MONTH AS DATE)) AS TIMESTAMP)"),
}


def _sql(run, freq):
    bucket, step, label = BUCKETS[freq]
    return f"""
WITH rows AS (
    SELECT DISTINCT node, intervalstarttime AS ts, CASE WHEN CAST(lmp AS VARCHAR) = 'nan' THEN NULL ELSE lmp END AS lmp,
           timezone('America/Los_Angeles', intervalstarttime) AS t
    FROM lmp WHERE market_run_id = '{run}'
), agg AS (
    SELECT node, {bucket} AS bucket, count(*) AS n, avg(lmp) AS me, min(lmp) AS mi, max(lmp) AS ma,
           coalesce(sum(lmp), 0) AS su, arg_max(lmp, ts) FILTER (WHERE lmp IS NOT NULL) AS la
    FROM rows GROUP BY ALL
), bounds AS (SELECT node, min(bucket) AS b0, max(bucket) AS b1 FROM agg GROUP BY node),
cal AS (SELECT node, unnest(generate_series(b0, b1, {step})) AS bucket FROM bounds)
SELECT c.node, {label} AS bucket, coalesce(a.n, 0), a.me, a.mi, a.ma, coalesce(a.su, 0), a.la
FROM cal c LEFT JOIN agg a USING (node, bucket)
"""


@pytest.mark.parametrize("freq", list(BUCKETS))
@pytest.mark.parametrize("market,run", [("da", "DAM"), ("rt", "RTM")])
def test_resample_matches_statement(spark, market, run, freq):
    d = os.path.join(data_root(), "odd")
    got = prices.resample_prices(read_table(spark, d, "lmp"), market, freq)
    assert_same(got, duck(d), _sql(run, freq))


def test_resample_rejects_unknown_frequency(spark):
    d = os.path.join(data_root(), "odd")
    with pytest.raises(ValueError):
        prices.resample_prices(read_table(spark, d, "lmp"), "da", "week")
