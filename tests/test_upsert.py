"""The stored table after a merge equals a table built at once, and untouched files stay."""

import pytest
from pyspark.sql import functions as F

from frothguard.operators.rollup import modelling_table
from frothguard.plans.sqltext import reference_sql
from frothguard.plans.upsert import merge_readings, modelling_table_upsert, stored_hours
from frothguard.sources.tables import read_raw_readings
from tests.conftest import assert_same_rows, data_dir, duck_views


def files(folder):
    return {str(f.relative_to(folder)): f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_table_equals_one_built_at_once(spark, scale, tmp_path):
    folder = data_dir(scale)
    got = modelling_table_upsert(spark, folder, folder=str(tmp_path))
    assert_same_rows(got, duck_views(folder).sql(reference_sql("modelling_table")), ["circuit_id", "date"], rel_tol=1e-6, abs_tol=1e-6)


def test_only_days_with_changes_are_written(spark, tmp_path):
    folder, store = data_dir("sf0.001"), tmp_path / "hours"
    raw = read_raw_readings(spark, folder)
    modelling_table_upsert(spark, folder, folder=str(tmp_path))
    before = files(store)
    merge_readings(spark, str(store), raw, raw.filter("ingested_at >= '2026-04-01'"))
    assert files(store) == before
    # a made-up late reading of the first stored hour
    first = stored_hours(spark, str(store)).orderBy("date").first()
    one = raw.where((F.col("circuit_id") == first.circuit_id) & (F.col("date") == str(first.date))).limit(1)
    late = one.withColumn("silica_conc_pct", F.lit("7,5"))
    merge_readings(spark, str(store), raw.unionByName(late), late)
    after = files(store)
    assert before.items() <= after.items()
    assert len({name.split("/")[0] for name in after.keys() - before.keys()}) == 1
    assert stored_hours(spark, str(store)).count() == modelling_table(raw).count()
