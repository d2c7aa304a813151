import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from gridspark.operators import prices
from gridspark.plans import curation
from gridspark.sources import files
from gridspark.sources.published import publish, read_published
from gridspark.sources.tables import RAW_SCHEMAS, MissingColumnsError, read_table, require_columns
from gridspark.streaming import jobs

from .helpers import lmp_rows, pacific_hours
from .oracle import spark_rows


def _multiset(df):
    return sorted(spark_rows(df), key=repr)


def test_csv_folder_matches_columns_by_header(spark, small_dir, scratch):
    lmp = read_table(spark, small_dir, "lmp")
    names = lmp.columns
    text = lmp.select(*[
        (F.concat(F.date_format(F.col(c).cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))
         if lmp.schema[c].dataType.simpleString() == "timestamp" else F.col(c)).cast("string").alias(c)
        for c in names
    ])
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        half = F.abs(F.hash(*names)) % 2
        text.where(half == 0).write.option("header", True).csv(os.path.join(scratch, "a"))
        text.where(half == 1).select(*reversed(names)).write.option("header", True).csv(os.path.join(scratch, "b"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    # A made-up junk file in a hidden file that the scan must skip.
    with open(os.path.join(scratch, "a", ".junk.csv"), "w") as fh:
        fh.write("junk,junk\n1,2\n")
    got = files.scan_csv_folder(spark, os.path.join(scratch, "*"), RAW_SCHEMAS["lmp"])
    assert _multiset(got) == _multiset(lmp)


def test_zip_archives_keep_csv_members_only(spark, small_dir, scratch):
    ml = read_table(spark, small_dir, "master_list")
    pdf = ml.toPandas()
    cols = list(pdf.columns)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("one.csv", pdf.iloc[:4].to_csv(index=False))
        zf.writestr("two.csv", pdf.iloc[4:7][list(reversed(cols))].to_csv(index=False))
        zf.writestr("notes.xml", "<x>made up for the test</x>")
    with open(os.path.join(scratch, "report.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    pdf.iloc[7:].to_csv(os.path.join(scratch, "loose.csv"), index=False)
    got = files.scan_zip_archives(spark, scratch, RAW_SCHEMAS["master_list"])
    assert _multiset(got) == _multiset(ml)


def test_required_columns_fail_before_reading(spark, small_dir):
    lmp = read_table(spark, small_dir, "lmp").drop("congestion_price")
    with pytest.raises(MissingColumnsError):
        curation.curate_energy_prices(lmp)
    with pytest.raises(MissingColumnsError):
        require_columns(lmp, ["nope"], "lmp")


def test_curation_rerun_adds_nothing(spark, small_dir, scratch):
    path = os.path.join(scratch, "prices")
    raw = read_table(spark, small_dir, "lmp")
    first = curation.build_prices(spark, path, raw).count()
    again = curation.build_prices(spark, path, raw).count()
    distinct = raw.select("node", "market_run_id", "intervalstarttime").distinct().count()
    assert first == again == distinct


def test_merge_equals_curating_everything(spark, sf_dir, scratch):
    path = os.path.join(scratch, "merged")
    raw = read_table(spark, sf_dir, "lmp")
    curation.build_prices(spark, path, raw.where("opr_dt < DATE'2024-11-03'"))
    batch = raw.where("opr_dt >= DATE'2024-11-02'")
    curation.merge_prices(spark, path, batch)
    merged = curation.merge_prices(spark, path, batch)
    whole = curation.curate_energy_prices(raw).select(*curation.PRICE_COLUMNS)
    assert _multiset(merged) == _multiset(whole)


def test_streamed_spreads_equal_batch(spark, sf_dir, scratch):
    src = os.path.join(scratch, "feed")
    raw = read_table(spark, sf_dir, "lmp")
    raw.repartition(6).write.parquet(src)
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    jobs.run_rt_daily_spreads(spark, src, table, ckpt, max_files_per_trigger=2)
    streamed = read_published(spark, table).select("node", "day", "n_rows", "spread")
    batch = prices.daily_price_stats(prices.price_rows(raw, "rt"), by=("node",), n=48, fill=False).select(
        "node", "day", "n_rows", "spread"
    )
    assert _multiset(streamed) == _multiset(batch)
    # A restart from the checkpoint with nothing new changes nothing.
    jobs.run_rt_daily_spreads(spark, src, table, ckpt, max_files_per_trigger=2)
    assert _multiset(read_published(spark, table).select("node", "day", "n_rows", "spread")) == _multiset(batch)


def test_streamed_dedup_writes_each_interval_once(spark, small_dir, scratch):
    src = os.path.join(scratch, "feed")
    raw = read_table(spark, small_dir, "lmp")
    raw.union(raw).repartition(4).write.parquet(src)
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    jobs.run_price_dedup(spark, src, table, ckpt, max_files_per_trigger=1)
    out = spark.read.parquet(table)
    assert out.count() == raw.select("node", "market_run_id", "intervalstarttime").distinct().count()


def test_odd_tables_run_and_keep_keys_unique(spark):
    from .conftest import data_root
    from gridspark.plans import market_jobs

    odd = os.path.join(data_root(), "odd")
    spreads = market_jobs.daily_tb_spreads(spark, odd)
    assert spreads.count() == spreads.select("node", "day").distinct().count()
    assert spreads.where("spread < 0").count() == 0
    idx = market_jobs.revenue_index(spark, odd)
    assert idx.count() == idx.select("timestamp").distinct().count()
    ml = market_jobs.asset_database(spark, odd)
    assert ml.count() == ml.select("RESOURCE_ID", "NODE_ID").distinct().count()


def test_streamed_negative_counts_survive_restart(spark, small_dir, scratch):
    src = os.path.join(scratch, "feed")
    raw = read_table(spark, small_dir, "lmp")
    raw.repartition(4).write.parquet(src)
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    jobs.run_negative_price_counts(spark, src, table, ckpt, max_files_per_trigger=1)
    first = _multiset(read_published(spark, table).select("node", "market", "day", "n_rows", "n_negative"))
    # More copies arrive later: counts must not change.
    raw.write.mode("append").parquet(src)
    jobs.run_negative_price_counts(spark, src, table, ckpt, max_files_per_trigger=1)
    again = _multiset(read_published(spark, table).select("node", "market", "day", "n_rows", "n_negative"))
    assert first == again
    rows = prices.price_rows(raw)
    distinct = rows.select("node", "market", "ts_utc").distinct().count()
    assert sum(r[3] for r in again) == distinct


@pytest.mark.parametrize("run", [jobs.run_negative_price_counts, jobs.run_rt_daily_spreads])
def test_a_stream_writes_one_file_a_day_for_each_batch(spark, scratch, run):
    src, table = os.path.join(scratch, "feed"), os.path.join(scratch, "t")
    days = [dt.date(2024, 12, d) for d in (1, 2, 3)]
    rows = [row for node in range(40) for day in days for row in pacific_hours(day, [5.0, -1.0], f"N{node}", "RTM")]
    lmp_rows(spark, rows).repartition(4).write.parquet(src)
    run(spark, src, table, os.path.join(scratch, "c"))
    got = read_published(spark, table)
    assert got.count() == got.where("n_rows = 2").count() == 120
    assert len(got.inputFiles()) == 1  # the days of a month share it


@pytest.mark.parametrize("run, keys", [(jobs.run_negative_price_counts, ["node", "market", "day"]), (jobs.run_rt_daily_spreads, ["node", "day"])])
def test_streamed_daily_tables_have_one_file_a_month(spark, scratch, run, keys):
    src, table, ckpt = (os.path.join(scratch, x) for x in ("feed", "t", "c"))
    days = [dt.date(2024, month, d) for month in (10, 11, 12) for d in (1, 2, 3, 20)]
    rows = [row for node in range(5) for day in days for row in pacific_hours(day, [5.0, -1.0], f"N{node}", "RTM")]
    lmp_rows(spark, rows).repartition(4).write.parquet(src)
    run(spark, src, table, ckpt)
    first = read_published(spark, table)
    assert first.count() == 60 and len(first.inputFiles()) == 3
    # A table with a folder for each day goes on by month, and a late price changes only its own row.
    publish(first.drop("month"), table, ["day"])
    lmp_rows(spark, pacific_hours(days[0], [5.0, -1.0, 7.0], "N0", "RTM")).write.mode("append").parquet(src)
    run(spark, src, table, ckpt)
    again = read_published(spark, table)
    assert len(again.inputFiles()) == 3 and again.select(*keys).distinct().count() == again.count() == 60
    assert [(r.node, r.day) for r in again.where("n_rows <> 2").collect()] == [("N0", days[0])]


def test_curated_reads_built_tables_and_refreshes_on_request(spark, small_dir):
    first = curation.curated(spark, small_dir, "load", refresh=True)
    again = curation.curated(spark, small_dir, "load")
    assert sorted(again.columns) == sorted(first.columns)
    assert again.count() == first.count() == read_table(spark, small_dir, "system_load").select(
        "interval_start_utc").distinct().count()
    with pytest.raises(ValueError):
        curation.curated(spark, small_dir, "unknown")


def test_stream_keeps_running_with_a_processing_time_trigger(spark, small_dir, scratch):
    src = os.path.join(scratch, "feed")
    read_table(spark, small_dir, "lmp").repartition(2).write.parquet(src)
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    query = jobs.run_rt_daily_spreads(spark, src, table, ckpt, trigger={"processingTime": "1 second"})
    try:
        assert query.isActive
        query.processAllAvailable()
        assert read_published(spark, table).count() > 0
    finally:
        query.stop()


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def test_csv_layouts_lose_no_file(spark, scratch):
    # Made-up files: a leading extra column, a missing column, another order and a quoted line break.
    _write(scratch, "extra.csv", "c,a,b\nx,1,one\n")
    _write(scratch, "missing.csv", "a\n2\n")
    _write(scratch, "order 3.csv", 'b,a\n"th\nree",3\n')
    _write(scratch, "empty.csv", "")
    got = files.scan_csv_folder(spark, scratch, "a int, b string", multi_line=True)
    assert sorted(map(tuple, got.collect())) == [(1, "one"), (2, None), (3, "th\nree")]


def test_csv_problems_are_reported(spark, scratch):
    _write(scratch, "bad.csv", "a,b\nmany,one\n")
    assert files.scan_csv_folder(spark, scratch, "a int, b string", bad_values="null").collect() == [(None, "one")]
    with pytest.raises(Exception, match="not a int: many"):
        files.scan_csv_folder(spark, scratch, "a int, b string").collect()
    with pytest.raises(ValueError, match="no header line"):
        files.scan_csv_folder(spark, scratch, "x int")
    _write(scratch, "bad.csv", "a,b\n1,one,more\n")
    with pytest.raises(Exception, match="MALFORMED"):
        files.scan_csv_folder(spark, scratch, "a int, b string").select("a").collect()


def _zip(folder, name, members):
    with zipfile.ZipFile(os.path.join(folder, name), "w", zipfile.ZIP_DEFLATED) as zf:
        for member, text in members.items():
            zf.writestr(member, text)


def test_large_archive_members_arrive_whole(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "BATCH_ROWS", 7)
    lines = "".join(f'{i},"x, {i}"\n' for i in range(100))
    _zip(scratch, "a.zip", {"one.csv": "a,b\n" + lines, "two.csv": "b,a\nlast,100\n", "note.xml": "<x/>"})
    got = files.scan_zip_archives(spark, scratch, "a int, b string")
    assert sorted(map(tuple, got.collect())) == [(i, f"x, {i}") for i in range(100)] + [(100, "last")]


def test_archive_problems_are_reported(spark, scratch):
    # Made-up broken archives.
    _zip(scratch, "a.zip", {"one.csv": "a,b\nabc,x\n"})
    with pytest.raises(Exception, match="not a int: abc"):
        files.scan_zip_archives(spark, scratch, "a int, b string").collect()
    assert files.scan_zip_archives(spark, scratch, "a int, b string", bad_values="null").collect() == [(None, "x")]
    _zip(scratch, "a.zip", {"one.csv": "a,b\n1,x,y\n"})
    with pytest.raises(Exception, match="3 fields instead of 2"):
        files.scan_zip_archives(spark, scratch, "a int, b string").collect()


def test_stacked_files_keep_every_row_and_column(spark, scratch):
    spark.sql("SELECT 1 a, 'p' b").write.parquet(os.path.join(scratch, "p1"))
    spark.sql("SELECT 2 a, 2.5D own").write.parquet(os.path.join(scratch, "p2"))
    _write(scratch, "c1.csv", "b,a\nq,3\nq,3\n")
    _write(scratch, "c2.csv", "feed,a\n\"five, minute\",4\n")
    _zip(scratch, "z.zip", {"m.csv": "a,when\n5,2024-11-03T01:30:00-07:00\n", "n.csv": "late\nx\n"})
    for name in ("p1", "p2"):
        for part in os.listdir(os.path.join(scratch, name)):
            if part.endswith(".parquet"):
                os.rename(os.path.join(scratch, name, part), os.path.join(scratch, f"{name}.parquet"))
    got = files.stack_files(spark, os.path.join(scratch, "*.*"), "when timestamp, a int, b string")
    assert dict(got.dtypes) == {"when": "timestamp", "a": "int", "b": "string", "own": "double", "feed": "string", "late": "string"}
    rows = got.select("a", "b", "own", "feed", F.unix_seconds("when"), "late").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        (1, "p", None, None, None, None), (2, None, 2.5, None, None, None), (3, "q", None, None, None, None), (3, "q", None, None, None, None),
        (4, None, None, "five, minute", None, None), (5, None, None, None, 1730622600, None), (None, None, None, None, None, "x")], key=str)


def test_tables_keep_columns_of_all_files(spark, scratch):
    spark.sql("SELECT 1 a").write.parquet(os.path.join(scratch, "t.parquet"))
    spark.sql("SELECT 2 a, 'x' b").write.mode("append").parquet(os.path.join(scratch, "t.parquet"))
    assert sorted(map(tuple, read_table(spark, scratch, "t").select("a", "b").collect())) == [(1, None), (2, "x")]
