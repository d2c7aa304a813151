"""Published tables change as a whole or not at all."""

import os

import pytest
from pyspark.sql import functions as F

from gridspark.sources import published
from gridspark.sources.published import publish, read_published, upsert


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _table(spark, values, month="2024-11-01"):
    return spark.createDataFrame([(i, v, month) for i, v in values], "id long, value string, month string")


def test_earlier_results_stay_readable(spark, scratch):
    path = os.path.join(scratch, "t")
    assert read_published(spark, path) is None
    first = publish(_table(spark, [(1, "a"), (2, "b")]), path, ["month"])
    publish(_table(spark, [(3, "c")]), path, ["month"])
    assert _rows(first) == [(1, "a", "2024-11-01"), (2, "b", "2024-11-01")]
    assert _rows(read_published(spark, path)) == [(3, "c", "2024-11-01")]


def test_only_touched_partitions_are_replaced(spark, scratch):
    path = os.path.join(scratch, "t")
    both = _table(spark, [(1, "a"), (2, "b")]).union(_table(spark, [(3, "c")], "2024-12-01")).union(_table(spark, [(4, "d")], None))
    publish(both, path, ["month"])
    changed = upsert(_table(spark, [(2, "B"), (5, "e")]), path, ["id"], ["month"])
    want = [(1, "a", "2024-11-01"), (2, "B", "2024-11-01"), (3, "c", "2024-12-01"), (4, "d", None), (5, "e", "2024-11-01")]
    assert _rows(changed) == want
    assert _rows(upsert(_table(spark, [(2, "B"), (5, "e")]), path, ["id"], ["month"])) == want
    assert _rows(upsert(_table(spark, [(4, "D")], None), path, ["id"], ["month"]))[3] == (4, "D", None)
    assert len(_rows(publish(_table(spark, [(6, "f")]), path, ["month"], "add"))) == 6
    with pytest.raises(ValueError, match="other columns"):
        publish(spark.range(1), path, (), "add")


@pytest.mark.parametrize("change", ["all", "partitions", "add"])
def test_a_stop_at_any_step_leaves_the_old_table(spark, scratch, monkeypatch, change):
    path = os.path.join(scratch, "t")
    publish(_table(spark, [(1, "a")]), path, ["month"])
    broken = _table(spark, [(2, "b"), (3, "stop")]).withColumn(
        "value", F.when(F.col("value") == "stop", F.raise_error(F.lit("stopped on purpose")).cast("string")).otherwise(F.col("value")))
    with pytest.raises(Exception, match="stopped on purpose"):
        publish(broken, path, ["month"], change)
    assert _rows(read_published(spark, path)) == [(1, "a", "2024-11-01")]
    for step in ("folders_of", "switch"):
        with monkeypatch.context() as m:
            m.setattr(published._Folder, step, lambda *a: (_ for _ in ()).throw(RuntimeError("stopped on purpose")))
            with pytest.raises(RuntimeError, match="stopped on purpose"):
                publish(_table(spark, [(2, "b")]), path, ["month"], change)
        assert _rows(read_published(spark, path)) == [(1, "a", "2024-11-01")]
    assert (2, "b", "2024-11-01") in _rows(publish(_table(spark, [(2, "b")]), path, ["month"], change))


def test_empty_tables_keep_their_columns(spark, scratch):
    path = os.path.join(scratch, "t")
    made = publish(_table(spark, []), path, ["month"])
    assert made.columns == ["id", "value", "month"] and made.count() == 0


def test_file_count_follows_size_not_tasks(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.range(4000).repartition(40).withColumn("month", (F.col("id") % 3).cast("string"))
    assert len(publish(df, path, ["month"]).inputFiles()) == 3
