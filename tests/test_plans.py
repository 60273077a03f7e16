"""Plan checks: jobs stay inside the JVM, never pair every row with every row, and
push filters and column pruning into the Parquet scan."""

import datetime as dt
import os

import pytest

from shelfcast.operators import sales
from shelfcast.plans import features, inventory
from tests.test_oracles import _cases


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,sql", _cases())
def test_no_python_evaluation_or_row_pairing(spark, data_root, job, sql):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_signal_filters_reach_the_scan(spark, data_root):
    df = inventory.signal_series(spark, os.path.join(data_root, "sf0.001"), skus=["SKU-000-00001"],
                                 start="2024-01-01")
    plan = _plan(df)
    assert "PushedFilters" in plan and "sku_id" in plan.split("PushedFilters")[1][:400]


def test_positions_scan_reads_only_needed_columns(spark, data_root):
    df = inventory.warehouse_summary(spark, os.path.join(data_root, "sf0.001"))
    scan = [line for line in _plan(df).splitlines() if "ReadSchema" in line][0]
    assert "snapshot_at" in scan and "struct<sku_id" in scan


def test_demand_features_read_clean_sales_once_written(spark, data_root):
    """Four feature families need clean sales; none of them cleans the raw records again."""
    files = features.feature_table(spark, f"{data_root}/sf0.001").inputFiles()
    assert any("/sales/v=" in f for f in files)
    assert not any("unit_sales.parquet" in f for f in files)


def test_panel_fills_gaps_up_to_the_last_day_of_all_skus(spark):
    d = dt.date
    clean = spark.createDataFrame([("a", d(2024, 1, 1), 2), ("a", d(2024, 1, 1), 3), ("a", d(2024, 1, 4), 0), ("b", d(2024, 1, 5), 7)],
                                  "sku_id string, date date, units_sold long")
    rows = sales.daily_panel(clean).orderBy("sku_id", "date").collect()
    assert [tuple(r) for r in rows] == [
        ("a", d(2024, 1, 1), 5, False), ("a", d(2024, 1, 2), 0, True), ("a", d(2024, 1, 3), 0, True),
        ("a", d(2024, 1, 4), 0, False), ("a", d(2024, 1, 5), 0, True), ("b", d(2024, 1, 5), 7, False)]
