"""Every curation job gives the same table when run again over the same input."""

import pytest

from gridspark.plans import curation

from .oracle import spark_rows


@pytest.mark.parametrize("name", sorted(curation.DATASETS))
def test_rerun_gives_the_same_table(spark, small_dir, name):
    job = getattr(curation, name if name == "battery_master_list" else f"ingest_{name}")
    first = sorted(spark_rows(job(spark, small_dir)), key=repr)
    second = sorted(spark_rows(job(spark, small_dir)), key=repr)
    assert first == second and len(first) > 0
