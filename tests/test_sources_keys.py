import io
import os
import zipfile

import pytest

from gridspark.operators.assets import intersect_keys, key_filter_join, union_keys
from gridspark.sources import ranges
from gridspark.sources.files import scan_report_archives
from gridspark.sources.tables import read_source, read_table, union_by_name


def test_union_by_name_fills_absent_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([("y", 2.5)], "name string, score double")
    rows = sorted(union_by_name([a, b]).collect(), key=lambda r: r.name)
    assert [(r.id, r.name, r.score) for r in rows] == [(1, "x", None), (None, "y", 2.5)]


def test_read_source_from_catalog_and_query(spark):
    spark.createDataFrame([(1,)], "k int").createOrReplaceTempView("gridspark_test_keys")
    assert read_source(spark, table="gridspark_test_keys").count() == 1
    assert read_source(spark, sql="SELECT k + 1 AS k FROM gridspark_test_keys").collect()[0].k == 2
    with pytest.raises(ValueError):
        read_source(spark)
    with pytest.raises(ValueError):
        read_source(spark, table="a", sql="b")


def test_key_sets_union_and_intersection_skip_nulls(spark):
    a = ["N1", "N2", None, "N2"]
    b = spark.createDataFrame([("N2",), ("N3",), (None,)], "node string")
    assert sorted(r.node for r in union_keys(spark, [a, b]).collect()) == ["N1", "N2", "N3"]
    assert sorted(r.node for r in intersect_keys(spark, [a, b]).collect()) == ["N2"]


def test_key_filter_join_semi_and_carry(spark):
    df = spark.createDataFrame([("N1", 1), ("N2", 2), (None, 3)], "node string, v int")
    keys = spark.createDataFrame([("N1", "a"), ("N1", "a"), (None, "z")], "node string, tag string")
    assert [r.v for r in key_filter_join(df, keys, "node").collect()] == [1]
    carried = key_filter_join(df, keys, "node", carry=True).collect()
    assert len(carried) == 2 and {r.tag for r in carried} == {"a"}


def test_range_read_rejects_unknown_market(spark, small_dir):
    lmp = read_table(spark, small_dir, "lmp")
    with pytest.raises(ValueError):
        ranges.read_energy_prices(lmp, ["x"], market="xx")
    with pytest.raises(ValueError):
        ranges.read_energy_prices(lmp, [], market="da")


def test_report_archives_apply_selectors(spark, small_dir, scratch):
    nodes = read_table(spark, small_dir, "resource_nodes").toPandas()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("resource_node.csv", nodes.to_csv(index=False))
        zf.writestr("readme.xml", "<x>made up for the test</x>")
    with open(os.path.join(scratch, "nodes.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    whole = scan_report_archives(spark, scratch, "resource_node")
    assert whole.count() == len(nodes)
    rid = nodes.iloc[0]["RESOURCE_ID"]
    one = scan_report_archives(spark, scratch, "resource_node", resource_id=rid)
    assert one.count() == int((nodes["RESOURCE_ID"] == rid).sum())
    with pytest.raises(ValueError):
        scan_report_archives(spark, scratch, "unknown")
