import os

from gridspark import cli


def test_run_writes_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "spreads")
    assert cli.main(["run", "daily_tb_spreads", "--tables", small_dir, "--out", out,
                     "--param", "market=rt", "--param", "tb=2"]) == 0
    assert spark.read.parquet(out).columns == ["node", "day", "n_rows", "spread"]


def test_param_values_are_typed():
    assert [cli._value(v) for v in ("2", "1.5", "true", "none", "rt")] == [2, 1.5, True, None, "rt"]
