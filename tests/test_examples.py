"""Worked examples: thresholds, ties, short history and empty input, on rows the
tests build."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import campaigns as C
from shelfcast.operators import evaluation as V
from shelfcast.operators import events as E
from shelfcast.operators import inventory as I
from shelfcast.operators import regional as R
from shelfcast.operators import sales as S


def _dates(start, n):
    d0 = dt.date.fromisoformat(start)
    return [d0 + dt.timedelta(days=i) for i in range(n)]


def test_clean_sales_keeps_latest_version_and_drops_redeliveries(spark):
    t = dt.datetime
    rows = [  # record_id, date, store, sku, segment, units, recorded_at
        (1, dt.date(2024, 1, 1), "S1", "A", None, 5, t(2024, 1, 2)),
        (1, dt.date(2024, 1, 1), "S1", "A", None, 5, t(2024, 1, 2)),   # re-delivered
        (2, dt.date(2024, 1, 1), "S1", "A", None, 7, t(2024, 1, 9)),   # later correction
        (3, dt.date(2024, 1, 1), "S1", "B", "G1", 4, t(2024, 1, 2)),
        (4, dt.date(2024, 1, 1), "S1", "B", "G1", None, t(2024, 1, 5)),  # latest is null
        (5, dt.date(2024, 1, 2), "S1", "B", "G1", -2, t(2024, 1, 3)),    # a return
    ]
    raw = spark.createDataFrame(rows, "record_id long, date date, store_id string, sku_id string, "
                                      "segment_id string, units_sold long, recorded_at timestamp") \
        .withColumn("brand_id", F.lit(None).cast("string")).withColumn("category", F.lit(None).cast("string"))
    got = sorted((r.record_id, r.units_sold) for r in S.clean_sales(raw).collect())
    assert got == [(2, 7), (5, -2)]
    counts = S.ingest_counts(raw).first()
    assert (counts.rows_read, counts.duplicates, counts.superseded, counts.quarantined,
            counts.written) == (6, 1, 2, 1, 2)


def test_panel_fills_gaps_and_moving_average_includes_today(spark):
    clean = spark.createDataFrame(
        [("A", d, u) for d, u in zip(_dates("2024-01-01", 5), [1, 2, 3, 4, 5]) if u != 3]
        + [("B", dt.date(2024, 1, 4), 9)],
        "sku_id string, date date, units_sold long")
    panel = S.daily_panel(clean)
    a = [(r.units_sold, r.filled) for r in panel.where("sku_id = 'A'").orderBy("date").collect()]
    assert a == [(1, False), (2, False), (0, True), (4, False), (5, False)]
    assert panel.where("sku_id = 'B'").count() == 2  # from its first date to the table's last
    full = spark.createDataFrame([("A", d, u) for d, u in zip(_dates("2024-01-01", 5), [1, 2, 3, 4, 5])],
                                 "sku_id string, date date, units_sold long")
    ma = [r.predicted_units for r in S.with_moving_average(full).orderBy("date").collect()]
    assert ma == [1, 1.5, 2, 2.5, 3]


def test_lags_never_see_the_future(spark):
    base = [("A", d, i) for i, d in enumerate(_dates("2023-01-01", 400))]
    df = spark.createDataFrame(base, "sku_id string, date date, units_sold long")
    changed = df.withColumn("units_sold", F.when(F.col("date") > "2023-12-01", 999)
                            .otherwise(F.col("units_sold")))
    cut = F.col("date") <= "2023-12-01"
    a = S.with_lag_features(df).where(cut).orderBy("date").collect()
    b = S.with_lag_features(changed).where(cut).orderBy("date").collect()
    assert a == b
    row = S.with_lag_features(df).where("date = '2024-01-31'").first()
    assert row.lag_365 == row.units_sold - 365 and row.rolling_7 == row.units_sold - 4


def _scored(spark, sku, units, start="2024-01-01"):
    rows = [(sku, d, u) for d, u in zip(_dates(start, len(units)), units)]
    df = spark.createDataFrame(rows, "sku_id string, date date, units_sold long")
    return S.with_moving_average(df)


@pytest.mark.parametrize("units,available,kind,severity,cover", [
    ([10] * 28, 300.0, "stockout", 0.3333, 4.29),
    ([10] * 21 + [8] * 7, 1000.0, "overstock", 0.4706, 14.71),
    ([0] * 28, 0.0, "stockout", -0.6, 0.0),
])
def test_risk_register_examples(spark, units, available, kind, severity, cover):
    rates = I.run_rate(_scored(spark, "A", units))
    positions = spark.createDataFrame([("A", "W", available, 40)],
                                      "sku_id string, warehouse_id string, available double, "
                                      "lead_time_days int")
    reg = I.risk_register(I.stock_cover(positions, rates)).first()
    assert (reg.risk_type, reg.severity, reg.weeks_cover) == (kind, severity, cover)


def test_run_rate_trend_needs_fifteen_rows(spark):
    assert I.run_rate(_scored(spark, "A", [1] * 7 + [5] * 7)).first().trend == 1.0
    r = I.run_rate(_scored(spark, "A", [1] * 8 + [5] * 7)).first()
    assert r.rows_used == 15 and math.isclose(r.trend, 5 / ((1 * 7) / 7))


def test_project_stock_floors_at_zero(spark):
    positions = spark.createDataFrame([("A", "W1", 5.0, 7)],
                                      "sku_id string, warehouse_id string, available double, lead_time_days int")
    scenarios = spark.createDataFrame([(1, "A", None, None, -10)],
                                      "scenario_id long, sku_id string, warehouse_id string, "
                                      "extra_on_order double, lead_time_delta_days int")
    demand = spark.createDataFrame([("A", d, float(v), "forecast") for d, v in
                                    zip(range(1, 15), [10, -3, 1] + [0] * 11)],
                                   "sku_id string, day int, demand double, source string")
    out = I.project_stock(positions, scenarios, demand).orderBy("day").collect()
    assert [r.stock for r in out[:3]] == [0.0, 3.0, 2.0]
    assert out[0].lead_days == 1


def test_accuracy_example(spark):
    rows = spark.createDataFrame([(dt.date(2024, 10, 1), 10, 12.0), (dt.date(2024, 10, 2), 0, 1.0),
                                  (dt.date(2024, 10, 3), 30, 24.0)],
                                 "date date, units_sold long, predicted_units double")
    m = V.accuracy(V.evaluation_rows(rows)).first()
    assert (m.wmape, m.mape, m.rmse, m.mae, m.r2, m.bias, m.p90_abs_error) == \
        (22.5, 20.0, 3.6968, 3.0, 0.9121, -1.0, 5.2)


def test_event_kernels_and_multiplier(spark):
    occ = spark.createDataFrame([("x", dt.date(2024, 1, 10), 28, 3, None, None)],
                                "event_key string, event_date date, pre_window int, post_window int, "
                                "brands array<string>, categories array<string>")
    dates = spark.createDataFrame([(dt.date(2024, 1, 3),), (dt.date(2024, 1, 11),)], "date date")
    d = {r.date.day: (r.pre_decay, r.post_decay) for r in E.event_decays(dates, occ).collect()}
    assert d[3] == (0.3679, 0.0) and d[11] == (0.0, 0.5134)
    pairs = spark.createDataFrame([("B1", "Decor")], "brand_id string, category string")
    m = {r.date.day: r.multiplier for r in
         E.event_multiplier(pairs, occ, "2024-01-10", "2024-01-11").collect()}
    assert m[10] == 2.5 and round(m[11], 3) == 0.846


def test_scope_matches_whole_values_only(spark):
    occ = spark.createDataFrame([("x", dt.date(2024, 1, 10), 1, 1, [" br01", "BR02 "], None)],
                                "event_key string, event_date date, pre_window int, post_window int, "
                                "brands array<string>, categories array<string>")
    items = spark.createDataFrame([("A", "BR01", "Decor"), ("B", "BR0", "Decor"), ("C", "br02", "Bath")],
                                  "sku_id string, brand_id string, category string")
    assert sorted(r.sku_id for r in E.in_scope(items, occ).collect()) == ["A", "C"]


def test_days_to_event_tie_goes_to_earlier(spark):
    occ = spark.createDataFrame([("christmas", dt.date(2023, 12, 25)), ("christmas", dt.date(2024, 12, 25))],
                                "event_key string, event_date date")
    dates = spark.createDataFrame([(dt.date(2024, 6, 25),)], "date date")
    assert E.days_to_event(dates, occ).first().days_to == -183


def test_text_scores(spark):
    df = spark.createDataFrame([("Warm blanket, so cozy", ["cozy", "blanket", "warm", "throw"],
                                 ["#ThrowBlanket", "#ad", "#home", "#sale"])],
                               "caption string, keywords array<string>, tags array<string>")
    r = df.select(C.keyword_score(F.col("caption"), F.col("keywords")).alias("k"),
                  C.hashtag_score(F.col("tags"), F.col("keywords")).alias("h")).first()
    assert (r.k, r.h) == (0.5, 0.5)


def test_surge_example(spark):
    df = spark.createDataFrame([(0.1, "luxury", 1.5, 1.3)], "v double, c string, s double, w double")
    got = df.select(R.surge_units(F.col("v"), F.col("c"), F.col("s"), F.col("w")).alias("u")).first().u
    assert math.isclose(got, 7.55)


def test_global_position_matches_sort(spark):
    rows = [(f"p{i}", dt.datetime(2024, 1, 1 + i % 5, i % 24)) for i in range(60)]
    df = spark.createDataFrame(rows, "post_id string, ts timestamp_ntz")
    got = [r.post_id for r in C.global_position(df, ["ts", "post_id"], F.to_date("ts"))
           .orderBy("position").collect()]
    assert got == [p for p, _ in sorted(rows, key=lambda x: (x[1], x[0]))]


def test_unknown_tier_or_platform_has_no_decay_rate(spark):
    rows = spark.createDataFrame([("nano", "tiktok", 1), ("other", "tiktok", 1), ("nano", "radio", 1),
                                  ("other", "radio", 0)], "tier string, platform string, brand int")
    got = rows.select(C.expected_decay(F.col("tier"), F.col("platform"), F.col("brand"))).collect()
    assert [r[0] for r in got] == [0.286, None, None, 0.0]


def test_engagement_without_followers_is_unknown(spark):
    rows = spark.createDataFrame([(100, 4, 1), (100, 50, None), (0, 5, 1)],
                                 "followers_count long, likes long, comments long")
    got = rows.select(*C.engagement_columns()).collect()
    assert [(r.engagement_rate, r.norm_engagement_rate) for r in got] == [(0.05, 0.5), (0.5, 1.0), (None, None)]
