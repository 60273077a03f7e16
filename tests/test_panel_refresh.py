"""The stored daily panel after any deliveries equals one built from all records."""

import datetime as dt

import pytest

from shelfcast.operators import sales as S
from shelfcast.plans.demand import update_stored_panel

COLUMNS = ("record_id long, date date, store_id string, sku_id string, brand_id string, category string, "
           "segment_id string, units_sold long, recorded_at timestamp")


def record(number, sku, day, units, arrived):
    """Made-up sales record; one natural key per SKU and day."""
    return (number, dt.date(2024, 1, day), "S1", sku, None, None, None, units, dt.datetime(2024, 2, arrived))


OLD = [record(1, "A", 3, 5, 1), record(2, "A", 6, 2, 1), record(3, "B", 4, 7, 1), record(4, "C", 9, 1, 1)]
DELIVERIES = {
    "nothing": [],
    "re-delivery": [OLD[0]],
    "later latest date": [record(5, "B", 12, 3, 2)],
    "first day becomes null": [record(6, "A", 3, None, 2)],
    "last day becomes null": [record(7, "C", 9, None, 2)],
    "earlier first day and new product": [record(8, "A", 1, 4, 2), record(9, "D", 5, -2, 2)],
    "late but outdated": [record(10, "A", 3, 50, 3), record(11, "A", 3, 9, 2)],
}


@pytest.mark.parametrize("name", DELIVERIES)
def test_refreshed_panel_equals_a_full_build(spark, tmp_path, name):
    new = DELIVERIES[name]
    old = update_stored_panel(spark, spark.createDataFrame(OLD, COLUMNS), str(tmp_path))
    for part in (new[:1], new[1:]):
        got = update_stored_panel(spark, spark.createDataFrame(part, COLUMNS), str(tmp_path))
    want = S.daily_panel(S.clean_sales(spark.createDataFrame(OLD + new, COLUMNS)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    changes = {(r.sku_id, r.date): r for r in S.panel_changes(old, got).collect()}
    assert bool(changes) == (name not in ("nothing", "re-delivery"))
    applied = {(r.sku_id, r.date): r.units_sold for r in old.collect()}
    for key, r in changes.items():
        assert applied.pop(key, None) == r.old_units
        if r.change != "removed":
            applied[key] = r.new_units
    assert applied == {(r.sku_id, r.date): r.units_sold for r in want.collect()}
