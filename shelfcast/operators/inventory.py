"""Inventory decisions: current positions, run rates, cover, the risk register,
stock projections and their summaries.

Run rates only need each SKU's last few weeks, so they are computed on a recent
slice of the panel (:func:`recent_panel`) whose size does not grow with history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import round_half_up

POSITION_KEY = ["sku_id", "warehouse_id"]
MICROS_PER_DAY = 86_400_000_000


def current_positions(snapshots: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per position, and per value of the columns ``by``, from its latest snapshot.

    Ties on the latest snapshot go to the largest stock on hand, then on order, then
    lead time (nulls lose).  ``available`` = stock on hand + on order (null as 0).
    Resolved with one partial-aggregating ``max`` over a struct.
    """
    order = F.struct(
        "snapshot_at", "stock_on_hand",
        F.col("on_order").isNotNull().alias("has_order"), "on_order",
        F.col("lead_time_days").isNotNull().alias("has_lead"), "lead_time_days")
    latest = snapshots.groupBy(*POSITION_KEY, *by).agg(F.max(order).alias("w"))
    return latest.select(
        *POSITION_KEY, *by, F.col("w.stock_on_hand").alias("stock_on_hand"),
        F.col("w.on_order").alias("on_order"), F.col("w.lead_time_days").alias("lead_time_days"),
        F.col("w.snapshot_at").alias("snapshot_at"),
        (F.col("w.stock_on_hand") + F.coalesce(F.col("w.on_order"), F.lit(0.0))).alias("available"))


def position_history(snapshots: DataFrame) -> DataFrame:
    """One row per position and UTC day with a snapshot, from that day's latest one."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("snapshot_at") / MICROS_PER_DAY).cast("int"))
    return current_positions(snapshots.withColumn("day", day), ("day",))


def recent_panel(clean: DataFrame, days: int) -> DataFrame:
    """The last ``days`` days of the gap-free daily panel for every SKU.

    Equal to filtering :func:`shelfcast.operators.sales.daily_panel` to dates after
    ``last_date - days``, but reads and windows only that slice; each SKU's first date
    still comes from its whole history.
    """
    last_date = clean.agg(F.max("date")).scalar()
    start = F.date_sub(last_date, days - 1)
    first = clean.groupBy("sku_id").agg(F.min("date").alias("first_date"))
    daily = (clean.where(F.col("date") >= start)
             .groupBy("sku_id", "date").agg(F.sum("units_sold").alias("units")))
    grid = first.select("sku_id", F.explode(F.sequence(
        F.greatest("first_date", start), last_date)).alias("date"))
    return (grid.join(daily, ["sku_id", "date"], "left")
            .select("sku_id", "date",
                    F.coalesce("units", F.lit(0)).cast("long").alias("units_sold"),
                    F.col("units").isNull().alias("filled")))


def _latest_rows(demand: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("sku_id").orderBy(F.col("date").desc())
    return demand.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)


def run_rate(demand: DataFrame, rows: int = 28, floor: float = 0.01) -> DataFrame:
    """Run rate and trend per SKU over its last ``rows`` demand rows.

    rate = max(mean units, mean prediction, floor), nulls skipped; trend = mean units of
    the last 7 rows over the 7 before, 1.0 with fewer than 15 rows or a divisor <= 0.
    """
    last = _latest_rows(demand, rows)
    recent = F.avg(F.when(F.col("rn") <= 7, F.col("units_sold")))
    prior = F.avg(F.when(F.col("rn").between(8, 14), F.col("units_sold")))
    n = F.count(F.lit(1))
    return last.groupBy("sku_id").agg(
        F.greatest(F.avg("units_sold"), F.avg("predicted_units"), F.lit(floor)).alias("rate"),
        F.when((n < 15) | (prior <= 0), F.lit(1.0)).otherwise(recent / prior).alias("trend"),
        n.cast("int").alias("rows_used"))


def planning_rate(demand: DataFrame, rows: int = 30, floor: float = 0.5) -> DataFrame:
    """The planning variant: max(mean units, mean prediction, 0.5) over 30 rows."""
    last = _latest_rows(demand, rows)
    return last.groupBy("sku_id").agg(
        F.greatest(F.avg("units_sold"), F.avg("predicted_units"), F.lit(floor)).alias("rate"))


def stock_cover(positions: DataFrame, rates: DataFrame) -> DataFrame:
    """Expected demand over lead time and weeks of cover per position.

    Positions without a lead time are skipped; positions whose SKU has no demand rows
    drop out of the inner join.
    """
    return (positions.where(F.col("lead_time_days").isNotNull())
            .join(rates, "sku_id", "inner")
            .withColumn("expected", F.col("rate") * F.col("lead_time_days"))
            .withColumn("weeks_cover",
                        F.col("available") / F.greatest(7 * F.col("rate"), F.lit(0.01))))


def risk_register(cover: DataFrame, stockout_ratio: float = 1.15, cover_weeks: float = 10.0,
                  falling_trend: float = 0.92, rising_trend: float = 1.05) -> DataFrame:
    """Positions at risk of stockout or overstock, with unrounded ``severity_raw``.

    Stockout: expected demand over lead time above ``stockout_ratio`` x available;
    severity min(1, expected / max(available, 1) - 1).  Otherwise overstock: more than
    ``cover_weeks`` weeks of cover while the trend is below ``falling_trend``; severity
    min(1, (cover - cover_weeks) / cover_weeks).  Other positions give no row.
    """
    exp_, avail, cover_, trend = (F.col("expected"), F.col("available"), F.col("weeks_cover"),
                                  F.col("trend"))
    stockout = exp_ > stockout_ratio * avail
    overstock = (cover_ > cover_weeks) & (trend < falling_trend)
    kind = F.when(stockout, "stockout").when(overstock, "overstock")
    severity = F.when(stockout, F.least(F.lit(1.0), exp_ / F.greatest(avail, F.lit(1.0)) - 1)) \
        .otherwise(F.least(F.lit(1.0), (cover_ - cover_weeks) / cover_weeks))
    reasons = F.when(stockout, F.array_compact(F.array(
        F.format_string("Expected lead-time demand %.2f exceeds available stock %.2f",
                        exp_, avail),
        F.when(trend > rising_trend,
               F.format_string("Demand is rising: last week runs at %.2f times the week before",
                               trend))))).otherwise(F.array(
                                   F.format_string("%.2f weeks of cover while demand is "
                                                   "falling (trend %.2f)", cover_, trend)))
    return (cover.withColumn("risk_type", kind).where(F.col("risk_type").isNotNull())
            .select("sku_id", "warehouse_id", "risk_type",
                    severity.alias("severity_raw"),
                    round_half_up(severity, 4).alias("severity"),
                    round_half_up(cover_, 2).alias("weeks_cover"),
                    round_half_up(exp_, 2).alias("expected"),
                    round_half_up(avail, 2).alias("available"),
                    "lead_time_days", reasons.alias("reasons"), "trend"))


def replenishment(cover: DataFrame, stockout_ratio: float = 1.15) -> DataFrame:
    """Units to move between warehouses, or to buy, so that every stockout risk is covered.

    ``cover`` is the result of :func:`stock_cover`.  A position with ``expected`` above
    ``stockout_ratio`` x ``available`` needs the gap; one with more than it expects to sell can
    spare the surplus that it has on hand.  Within a SKU the largest need is served first, from the
    largest surplus.  Both are laid end to end as stretches of units; each piece between two
    neighbouring ends belongs to one need and one surplus, which a window finds without pairing
    positions.
    """
    gap = round_half_up(F.col("expected") - F.col("available"), 6)
    need = F.when(F.col("expected") > stockout_ratio * F.col("available"), F.ceil(gap))
    spare = F.when(gap < 0, F.greatest(F.floor(F.least("stock_on_hand", -gap)), F.lit(0)))
    sides = cover.select("sku_id", "warehouse_id", F.coalesce(need, spare).cast("long").alias("units"),
                         need.isNotNull().alias("needs")).where("units > 0")
    ends = Window.partitionBy("sku_id", "needs").orderBy(F.col("units").desc(), "warehouse_id")
    sides = sides.withColumn("end", F.sum("units").over(ends.rowsBetween(Window.unboundedPreceding, 0)))
    line = Window.partitionBy("sku_id").orderBy("end", "needs", "warehouse_id")
    onward = line.rowsBetween(0, Window.unboundedFollowing)
    pieces = sides.select(
        "sku_id", F.first(F.when(F.col("needs"), F.col("warehouse_id")), True).over(onward).alias("to_warehouse"),
        F.first(F.when(~F.col("needs"), F.col("warehouse_id")), True).over(onward).alias("from_warehouse"),
        (F.col("end") - F.coalesce(F.lag("end").over(line), F.lit(0))).alias("units"))
    return pieces.where("to_warehouse is not null and units > 0")


def reorder_points(positions: DataFrame, panel: DataFrame, service_level: float = 0.95) -> DataFrame:
    """Stock level at which each position must reorder: the ``service_level`` percentile, with
    linear interpolation, of what its SKU sold over any span as long as the lead time.

    A SKU's running totals are one array as long as the calendar, so each span is one difference.
    Positions without a lead time, or with one longer than the SKU's history, give no row.
    """
    w = Window.partitionBy("sku_id").orderBy("date")
    totals = panel.select("sku_id", "date", F.sum("units_sold").over(w).alias("total")).groupBy("sku_id").agg(
        F.concat(F.array(F.lit(0).cast("long")), F.transform(
            F.array_sort(F.collect_list(F.struct("date", "total"))), lambda x: x["total"])).alias("totals"))
    lead = F.col("lead_time_days")
    leads = positions.where(lead >= 1).select("sku_id", "lead_time_days").distinct().join(totals, "sku_id") \
        .where(F.size("totals") > lead)
    sums = F.array_sort(F.transform(F.sequence(lead, F.size("totals") - 1),
                                    lambda i: F.get("totals", i) - F.get("totals", i - lead)))
    at = service_level * (F.size("sums") - 1)
    low = F.floor(at).cast("int")
    below, above = F.get("sums", low), F.coalesce(F.get("sums", low + 1), F.get("sums", low))
    point = below + (at - low) * (above - below)
    found = leads.select("sku_id", "lead_time_days", sums.alias("sums")).select(
        "sku_id", "lead_time_days", F.size("sums").cast("long").alias("spans"),
        (F.aggregate("sums", F.lit(0).cast("long"), lambda a, x: a + x) / F.size("sums")).alias("mean_demand"),
        point.alias("reorder_point"))
    return positions.join(found, ["sku_id", "lead_time_days"]).select(
        *POSITION_KEY, "spans", "mean_demand", "reorder_point",
        (F.col("reorder_point") - F.col("mean_demand")).alias("safety_stock"), "available",
        (F.col("available") < F.col("reorder_point")).alias("reorder"))


def order_deadlines(positions: DataFrame, forecast: DataFrame) -> DataFrame:
    """When each position runs out under a daily forecast, and the day to order by.

    A SKU's forecast is one array as long as the horizon.  ``overdue`` compares with the day
    before the forecast starts; positions without a lead time or a forecast give no row.
    """
    w = Window.partitionBy("sku_id").orderBy("date")
    curve = forecast.select("sku_id", "date", F.sum("predicted_units").over(w).alias("total")).groupBy("sku_id").agg(
        F.array_sort(F.collect_list(F.struct("date", "total"))).alias("curve"))
    run_out = F.get(F.filter("curve", lambda x: x["total"] > F.col("available")), F.lit(0))["date"]
    short = F.element_at("curve", -1)["total"] - F.col("available")
    rows = positions.where("lead_time_days is not null").join(curve, "sku_id").withColumn("run_out", run_out)
    order_by = F.date_sub("run_out", F.col("lead_time_days"))
    return rows.select(
        *POSITION_KEY, "available", "lead_time_days", "run_out", order_by.alias("order_by"),
        F.coalesce(order_by < F.get("curve", F.lit(0))["date"], F.lit(False)).alias("overdue"),
        F.greatest(short, F.lit(0.0)).alias("short_units"))


def rank_risks(register: DataFrame) -> DataFrame:
    """Register order: severity descending, then type, SKU and warehouse."""
    return register.orderBy(F.col("severity_raw").desc(), "risk_type", "sku_id", "warehouse_id")


def top_risks(register: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """The most severe positions of each risk type (default 5 stockouts, 3 overstocks)."""
    limits = limits or {"stockout": 5, "overstock": 3}
    w = Window.partitionBy("risk_type").orderBy(F.col("severity_raw").desc(), "sku_id",
                                                "warehouse_id")
    cap = F.lit(0)
    for kind, k in limits.items():
        cap = F.when(F.col("risk_type") == kind, F.lit(k)).otherwise(cap)
    return (register.withColumn("rank", F.row_number().over(w))
            .where((F.col("rank") <= max(limits.values())) & (F.col("rank") <= cap))
            .select("risk_type", F.col("rank").cast("int"), "sku_id", "warehouse_id",
                    round_half_up("severity_raw", 4).alias("severity")))


def projection_demand(demand: DataFrame, horizon: int = 14, fallback_rows: int = 28,
                      default: float = 5.0) -> DataFrame:
    """Daily demand to project per SKU: its last ``horizon`` non-null predictions,
    oldest first; with fewer, the mean of coalesce(prediction, units) over the last
    ``fallback_rows`` rows on every day, or ``default`` when that is missing or <= 0.

    One row per (sku_id, day, demand, source), day 1..horizon.
    """
    w = Window.partitionBy("sku_id").orderBy(F.col("date").desc())
    ranked = demand.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= fallback_rows)
    with_pred = (demand.where(F.col("predicted_units").isNotNull())
                 .withColumn("prn", F.row_number().over(w))
                 .where(F.col("prn") <= horizon))
    preds = with_pred.groupBy("sku_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("date"), F.col("predicted_units"))))
        .alias("preds"))
    fallback = ranked.groupBy("sku_id").agg(
        F.avg(F.coalesce("predicted_units", F.col("units_sold").cast("double"))).alias("fb"))
    per_sku = fallback.join(preds, "sku_id", "full")
    use_preds = F.coalesce(F.size("preds"), F.lit(0)) >= horizon
    fb = F.when(F.col("fb") > 0, F.col("fb")).otherwise(F.lit(default))
    days = F.sequence(F.lit(1), F.lit(horizon))
    return (per_sku.select("sku_id", "preds", fb.alias("fb"), use_preds.alias("use_preds"),
                           F.explode(days).alias("day"))
            .select("sku_id", "day",
                    F.when(F.col("use_preds"),
                           F.element_at("preds", F.col("day")).getField("predicted_units"))
                    .otherwise(F.col("fb")).alias("demand"),
                    F.when(F.col("use_preds"), "forecast").otherwise("fallback").alias("source")))


def project_stock(positions: DataFrame, scenarios: DataFrame, daily_demand: DataFrame,
                  default_warehouse: str = "W1", default_demand: float = 5.0,
                  horizon: int = 14) -> DataFrame:
    """Day-by-day stock for every scenario of extra orders and lead-time change.

    stock_t = max(0, stock_(t-1) - demand_t) from the opening stock, computed in closed
    form as x_t - min(0, min_(s<=t) x_s) with x_t = opening - cumulative demand, so two
    running-window aggregates replace the recursion.
    """
    pos = positions.where(F.col("lead_time_days").isNotNull())
    scen = scenarios.select(
        "scenario_id", "sku_id",
        F.coalesce("warehouse_id", F.lit(default_warehouse)).alias("warehouse_id"),
        F.coalesce("extra_on_order", F.lit(0.0)).alias("extra"),
        F.coalesce("lead_time_delta_days", F.lit(0)).alias("delta"))
    joined = scen.join(pos, POSITION_KEY, "inner").select(
        "scenario_id", "sku_id", (F.col("available") + F.col("extra")).alias("opening"),
        F.greatest(F.lit(1), F.col("lead_time_days") + F.col("delta")).alias("lead_days"))
    days = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("day")
    grid = joined.select("*", days)
    demand = daily_demand.select("sku_id", "day", "demand", "source")
    rows = (grid.join(demand, ["sku_id", "day"], "left")
            .withColumn("source", F.coalesce("source", F.lit("fallback")))
            .withColumn("demand", F.coalesce("demand", F.lit(default_demand))))
    w = Window.partitionBy("scenario_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    x = F.col("opening") - F.sum("demand").over(w)
    rows = rows.withColumn("x", x)
    stock = F.col("x") - F.least(F.lit(0.0), F.min("x").over(w))
    return rows.select("scenario_id", F.col("day").cast("int"), "demand",
                       round_half_up(stock, 2).alias("stock"), "source",
                       F.col("lead_days").cast("int"))


def warehouse_summary(positions: DataFrame) -> DataFrame:
    return positions.groupBy("warehouse_id").agg(
        F.sum("available").alias("available"), F.count_distinct("sku_id").alias("skus"))


def movers(rates: DataFrame, fast: int = 3, slow: int = 4) -> DataFrame:
    """The fastest and slowest SKUs by rate (ties by SKU); a SKU may be in both."""
    wf = Window.orderBy(F.col("rate").desc(), "sku_id")
    ws = Window.orderBy(F.col("rate").asc(), "sku_id")
    top = rates.orderBy(F.col("rate").desc(), "sku_id").limit(fast).withColumn(
        "rank", F.row_number().over(wf)).withColumn("kind", F.lit("fast"))
    bottom = rates.orderBy(F.col("rate").asc(), "sku_id").limit(slow).withColumn(
        "rank", F.row_number().over(ws)).withColumn("kind", F.lit("slow"))
    return top.unionByName(bottom)


def count_column(df: DataFrame, predicate: Column | None = None) -> Column:
    """Scalar subquery counting ``df``'s rows (matching ``predicate``); 0 when empty."""
    agg = F.count_if(predicate) if predicate is not None else F.count(F.lit(1))
    return F.coalesce(df.agg(agg).scalar(), F.lit(0)).cast("long")
