"""Landing and updating datasets from an outside source."""

import os

import pytest
from pyspark.sql import functions as F

from gridspark.plans import curation, loading
from gridspark.sources.published import publish, read_published

from .oracle import spark_rows


def _multiset(df):
    return sorted(spark_rows(df), key=repr)


def _gone(name):
    raise AssertionError(f"{name} was read from the source")


def test_datasets_are_landed_curated_and_reused(spark, small_dir, scratch, monkeypatch):
    source = loading.folder_source(spark, small_dir)
    first = loading.load_datasets(spark, scratch, source)
    assert set(first) == set(curation.DATASETS)
    assert _multiset(read_published(spark, os.path.join(scratch, "landed", "lmp"))) == _multiset(source("lmp"))
    for name in ("energy_prices", "contracted_volumes", "battery_master_list"):
        assert _multiset(first[name]) == _multiset(curation.curated(spark, small_dir, name, refresh=True))
    again = loading.load_datasets(spark, scratch, _gone)
    assert all(_multiset(again[name]) == _multiset(first[name]) for name in ("load", "index_capacity"))


def test_landed_rows_keep_the_order_that_decides(spark, small_dir, scratch):
    # Made-up units: the first file by name is the smaller one, so Spark reads it last.
    row = loading.folder_source(spark, small_dir)("master_list").where("COD is not null").limit(1)
    units = row.withColumn("RESOURCE_ID", F.lit("R")).withColumn("RESOURCE_AGG_TYPE", F.lit("N")).withColumn("ENERGY_SOURCE", F.lit("LESR"))
    folder = os.path.join(scratch, "tables", "master_list.parquet")
    many = units.withColumn("GEN_UNIT_NAME", F.explode(F.transform(F.sequence(F.lit(1), F.lit(5000)), lambda i: F.concat(F.lit("later"), i))))
    many.coalesce(1).write.parquet(f"{folder}/b")
    units.withColumn("GEN_UNIT_NAME", F.lit("first")).write.parquet(f"{folder}/a")
    source = lambda name: spark.read.parquet(f"{folder}/*")
    made = loading.load_datasets(spark, os.path.join(scratch, "store"), source, datasets=["battery_master_list"])["battery_master_list"]
    assert [r.GEN_UNIT_NAME for r in made.collect()] == ["first"]


def test_a_missing_dataset_comes_from_landed_rows(spark, small_dir, scratch):
    publish(loading.folder_source(spark, small_dir)("system_load"), os.path.join(scratch, "landed", "system_load"))
    made = loading.load_datasets(spark, scratch, _gone, datasets=["load"])["load"]
    assert _multiset(made) == _multiset(curation.curated(spark, small_dir, "load", refresh=True))
    with pytest.raises(LookupError, match="^fuel_mix: "):
        loading.load_datasets(spark, scratch, lambda name: None, datasets=["load", "fuel_mix"])
    with pytest.raises(LookupError, match="^load: "):
        loading.load_datasets(spark, scratch, lambda name: None, refresh=True, datasets=["load"])
    assert read_published(spark, os.path.join(scratch, "curated", "load")).count() == made.count()


def test_a_stopped_run_does_not_pass_as_complete(spark, small_dir, scratch):
    source = loading.folder_source(spark, small_dir)
    stop = F.when(F.col("load") > 0, F.raise_error(F.lit("stopped on purpose")).cast("double"))
    with pytest.raises(Exception, match="stopped on purpose"):
        loading.load_datasets(spark, scratch, lambda name: source(name).withColumn("load", stop), datasets=["load"])
    made = loading.load_datasets(spark, scratch, source, datasets=["load"])["load"]
    assert _multiset(made) == _multiset(curation.curated(spark, small_dir, "load", refresh=True))


def test_counts_of_all_datasets(spark, small_dir):
    got = {r.dataset: r for r in loading.load_all_datasets(spark, small_dir).collect()}
    assert len(got) == 13
    lmp = loading.folder_source(spark, small_dir)("lmp")
    keys = lmp.select("node", "market_run_id", "intervalstarttime").distinct()
    first, last = keys.agg(F.min("intervalstarttime"), F.max("intervalstarttime")).first()
    assert tuple(got["energy_prices"])[1:] == (lmp.count(), keys.count(), first, last)
    assert got["resource_nodes"].first_ts is None and got["contracted_volumes"].landed_rows == got["index_volume"].landed_rows


def test_only_missing_days_are_added(spark, small_dir, scratch):
    source = loading.folder_source(spark, small_dir)
    names = ["energy_prices", "index_capacity", "load"]
    for name in names:
        made = curation.DATASETS[name]
        kept = made.curate(source(made.raw)).where(F.dayofmonth(loading._day_of_curated(name)) % 3 != 0)
        publish(kept, os.path.join(scratch, "curated", name), made.partition_by)
    report = {r.dataset: r for r in loading.add_missing_days(spark, scratch, source, names).collect()}
    for name in names:
        made = curation.DATASETS[name]
        whole = made.curate(source(made.raw)).select(*made.columns)
        stored = read_published(spark, os.path.join(scratch, "curated", name)).select(*made.columns)
        assert _multiset(stored) == _multiset(whole)
        day = loading._day_of_curated(name)
        added = whole.where(F.dayofmonth(day) % 3 == 0)
        assert report[name].rows_added == added.count() > 0 and report[name].rows_after == whole.count()
        assert report[name].days_added == added.select(day).distinct().count()
    assert {r.rows_added for r in loading.add_missing_days(spark, scratch, source, names).collect()} == {0}
