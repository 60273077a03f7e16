"""Forecasts months ahead, purchasing and campaign effects, on rows the tests make up."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import impact as P
from shelfcast.operators import inventory as I
from shelfcast.operators.trees import Growth, TreeModel, fit_trees
from shelfcast.sources.tables import SCHEMAS, read_csv_table, write_table

START = dt.date(2023, 1, 1)
EVENTS = "event_key string, event_date date, pre_window int, post_window int, brands array<string>, categories array<string>"


def _panel(spark, sales):
    rows = [(s, START + dt.timedelta(i), int(u)) for s, units in sales.items() for i, u in enumerate(units)]
    return spark.createDataFrame(rows, "sku_id string, date date, units_sold long")


def test_replenishment_equals_a_greedy_loop(spark):
    rng, rows = random.Random(11), []
    for sku in range(12):
        for wh in range(rng.randint(1, 7)):
            rows.append((f"s{sku}", f"w{wh}", float(rng.randint(0, 40)), float(rng.randint(0, 60)), rng.choice([5.0, 20.5, 40.0])))
    cover = spark.createDataFrame(rows, "sku_id string, warehouse_id string, stock_on_hand double, available double, expected double")
    want = set()
    for sku in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == sku]
        needs = sorted(((math.ceil(e - a), w) for _, w, _, a, e in own if e > 1.15 * a), key=lambda x: (-x[0], x[1]))
        spares = sorted(((max(0, math.floor(min(h, a - e))), w) for _, w, h, a, e in own if e < a and e <= 1.15 * a),
                        key=lambda x: (-x[0], x[1]))
        spares = [[u, w] for u, w in spares if u]
        for need, to in needs:
            while need:
                if not spares:
                    want.add((sku, to, None, need))
                    break
                units = min(need, spares[0][0])
                want.add((sku, to, spares[0][1], units))
                need, spares[0][0] = need - units, spares[0][0] - units
                spares = [s for s in spares if s[0]]
    assert {tuple(r) for r in I.replenishment(cover).collect()} == want


def test_reorder_point_and_order_deadline(spark):
    position = spark.createDataFrame([("A", "W1", 25.0, 2), ("A", "W2", 25.0, None), ("A", "W3", 25.0, 9)],
                                     "sku_id string, warehouse_id string, available double, lead_time_days int")
    r = I.reorder_points(position, _panel(spark, {"A": [1, 2, 3, 4]})).collect()
    assert [x.warehouse_id for x in r] == ["W1"]
    assert (r[0].spans, r[0].mean_demand, r[0].reorder) == (3, 5.0, False)
    assert r[0].reorder_point == pytest.approx(6.8) and r[0].safety_stock == pytest.approx(1.8)
    daily = _panel(spark, {"A": [10] * 6}).select("sku_id", "date", F.col("units_sold").cast("double").alias("predicted_units"))
    found = {x.warehouse_id: x for x in I.order_deadlines(position, daily).collect()}
    assert sorted(found) == ["W1", "W3"]
    assert found["W1"].run_out == START + dt.timedelta(2) and not found["W1"].overdue and found["W3"].overdue
    assert found["W1"].short_units == 35.0


def test_sales_impact_example(spark):
    posts = spark.createDataFrame(
        [("p", "A", 1, dt.datetime(2023, 1, 8, 23), 5.0), ("p", "A", 1, dt.datetime(2023, 1, 8, 23), 5.0),
         ("q", "A", 1, dt.datetime(2023, 1, 3), 5.0), ("r", "A", 0, dt.datetime(2023, 1, 8), 5.0)],
        "post_id string, product_id string, is_brand_post int, post_timestamp timestamp_ntz, peak_lift_pct double")
    got = P.sales_impact(posts, _panel(spark, {"A": [10] * 7 + [15, 15, 10, 10]})).collect()
    assert [tuple(r) for r in got] == [("p", "A", 10.0, 50, 10.0, 25.0, 5.0, 1)]


def test_campaign_never_leaves_more_stock(spark):
    requests = spark.createDataFrame([(1, "A", [0.5, -1.0]), (2, "A", [0.0])], "request_id long, sku_id string, lifts array<double>")
    positions = spark.createDataFrame([("A", 30.0), ("A", 5.0)], "sku_id string, available double")
    demand = spark.createDataFrame([("A", d, 10.0) for d in range(1, 6)], "sku_id string, day int, demand double")
    rows = P.stock_impact(requests, positions, demand).orderBy("request_id", "day").collect()
    assert [r.plain_stock for r in rows] == [25.0, 15.0, 5.0, 0.0, 0.0] * 2
    assert [r.campaign_stock for r in rows] == [20.0, 10.0, 0.0, 0.0, 0.0, 25.0, 15.0, 5.0, 0.0, 0.0]


def test_csv_delivery_keeps_every_value(spark, tmp_path):
    # Made-up captions with what CSV files tend to lose.
    captions = ['a "quoted", comma', "two\nlines", "back\\slash\\", "", " blanks ", None, "sofa \U0001F6CB", '"', "\\\"", "cr\r\nlf"]
    names = SCHEMAS["posts"].names
    rows = [{"post_id": f"p{i}", "caption": c, "post_timestamp": dt.datetime(2024, 1, 2, 3, 4, 5, 123456), "peak_lift_pct": 0.1 + i / 3}
            for i, c in enumerate(captions)]
    posts = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["posts"])
    first = write_table(posts.where("post_id < 'p5'").coalesce(1), str(tmp_path / "posts"), "csv")
    second = write_table(posts.where("post_id >= 'p5'").select(*reversed(names)).coalesce(1), str(tmp_path / "posts"), "csv")
    got = read_csv_table(spark, f"{tmp_path}/posts/v=*/*.csv", "posts")
    assert sorted(map(str, got.select(*names).collect())) == sorted(map(str, posts.collect()))
    short = write_table(posts.drop("caption").coalesce(1), str(tmp_path / "short"), "csv")
    with pytest.raises(ValueError, match="caption"):
        read_csv_table(spark, f"{short}/*.csv", "posts")
    assert first != second


def test_workers_grow_one_model_and_attributions_are_exact(spark):
    rng = np.random.default_rng(2)
    x = rng.random((300, 3))
    rows = pd.DataFrame(x, columns=["a", "b", "c"]).assign(y=4 * x[:, 0] * (x[:, 1] > 0.5) + x[:, 2])
    df, growth = spark.createDataFrame(rows), Growth(trees=8, depth=3, rate=0.4)
    one, two = (TreeModel(fit_trees(df, ["a", "b", "c"], "y", growth, partitions=n).toPandas(), ["a", "b", "c"]) for n in (1, 2))
    assert np.allclose(one.predict(x), two.predict(x))
    values = one.attributions(x)
    assert np.allclose(values.sum(axis=1), one.predict(x) - one.mean())
