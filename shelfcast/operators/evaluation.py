"""Forecast evaluation: residuals, accuracy by any grouping, calibration and event
windows.

Every report is one aggregate over the scored rows; grouped reports run as one
shuffle on the group key with map-side partial aggregation.  Exact percentiles keep a
group's distinct values in memory; the ``approx_*`` variants bound that memory for
very large groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import round_half_up

EVAL_START = "2024-10-01"
METRIC_COLUMNS = ["n", "wmape", "mape", "rmse", "mae", "r2", "bias", "p90_abs_error"]


def evaluation_rows(scored: DataFrame, start: str = EVAL_START, actual: str = "units_sold",
                    predicted: str = "predicted_units") -> DataFrame:
    """Rows dated on or after ``start`` with y, p = max(pred, 0) and e = p - y."""
    y = F.col(actual).cast("double")
    p = F.greatest(F.col(predicted), F.lit(0.0))
    return (scored.where(F.col("date") >= F.lit(start).cast("date"))
            .withColumn("y", y).withColumn("p", p).withColumn("e", p - y))


def residual_columns() -> list[Column]:
    e = F.col("e")
    return [F.col("y").cast("long").alias("actual"), F.col("p").alias("predicted"),
            e.alias("error"), F.abs(e).alias("abs_error"),
            F.when(F.col("y") > 0, 100 * F.abs(e) / F.col("y")).alias("pct_error")]


def metric_aggs(digits: int | None = 4) -> list[Column]:
    """Accuracy of p against y over a set of rows, as aggregate columns.

    wmape = 100 sum|e| / (sum|y| + 1e-9); mape over y > 0; r2 = 1 - sum e^2 /
    (n var_pop(y) + 1e-9); p90 of |e| with linear interpolation.
    """
    y, e = F.col("y"), F.col("e")
    n = F.count(F.lit(1))
    cols = {
        "wmape": 100 * F.sum(F.abs(e)) / (F.sum(F.abs(y)) + 1e-9),
        "mape": 100 * F.avg(F.when(y > 0, F.abs(e) / y)),
        "rmse": F.sqrt(F.avg(e * e)),
        "mae": F.avg(F.abs(e)),
        "r2": 1 - F.sum(e * e) / (n * F.var_pop(y) + 1e-9),
        "bias": F.avg(e),
        "p90_abs_error": F.percentile(F.abs(e), 0.9),
    }
    out = [n.alias("n")]
    for name, c in cols.items():
        out.append((round_half_up(c, digits) if digits is not None else c).alias(name))
    return out


def accuracy(rows: DataFrame, by: list[str | Column] | None = None) -> DataFrame:
    """Accuracy metrics over all rows, or per group of ``by``."""
    if by:
        return rows.groupBy(*by).agg(*metric_aggs())
    return rows.agg(*metric_aggs())


def accuracy_by_levels(rows: DataFrame, levels: dict[str, str]) -> DataFrame:
    """Accuracy per value of several columns in one pass: ``levels`` maps the level
    name to its column.  Runs as grouping sets, so the rows are shuffled once."""
    names = list(levels)
    cols = [levels[k] for k in names]
    grouped = rows.groupingSets([[c] for c in cols], *cols).agg(
        *metric_aggs(), *[F.grouping(c).alias(f"_g_{i}") for i, c in enumerate(cols)])
    level = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, (name, c) in enumerate(zip(names, cols)):
        hit = F.col(f"_g_{i}") == 0
        level = F.when(hit, F.lit(name)).otherwise(level)
        value = F.when(hit, F.col(c).cast("string")).otherwise(value)
    return grouped.select(level.alias("level"), value.alias("group_value"), *METRIC_COLUMNS)


def calibration(rows: DataFrame, quantiles: int = 10) -> DataFrame:
    """Calibration of p in quantile bins with right-closed, de-duplicated edges.

    Edges are the exact 0, 1/q, ..., 1 percentiles of p; bin = number of edges strictly
    below p, at least 1.  The edges are a one-row aggregate read as a scalar subquery.
    """
    probs = [i / quantiles for i in range(quantiles + 1)]
    edges = rows.agg(F.array_distinct(F.percentile("p", probs))).scalar()
    return _binned_means(rows, edges, quantiles + 1)


def approx_calibration(rows: DataFrame, quantiles: int = 10, accuracy_: int = 10000) -> DataFrame:
    """As :func:`calibration` with approximate inner edges (rank error about
    1/``accuracy_``) and exact outer edges; memory per task stays bounded."""
    probs = [i / quantiles for i in range(1, quantiles)]
    inner = F.percentile_approx("p", probs, accuracy_)
    edges = rows.agg(F.array_distinct(F.concat(
        F.array(F.min("p")), inner, F.array(F.max("p"))))).scalar()
    binned = _binned(rows, edges, quantiles + 1)
    return binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"),
                                     F.avg("p").alias("mean_predicted"),
                                     F.avg("y").alias("mean_actual"))


def _binned(rows: DataFrame, edges: Column, n_edges: int) -> DataFrame:
    """bin = number of edges strictly below p, at least 1.  ``edges`` is a scalar
    subquery holding at most ``n_edges`` values; it is counted with one term per
    possible edge because subqueries cannot sit inside higher-order functions."""
    size = F.size(edges)
    below = sum(F.when((F.lit(i) <= size) & (F.element_at(edges, i) < F.col("p")), 1)
                .otherwise(0) for i in range(1, n_edges + 1))
    return rows.withColumn("bin", F.greatest(below, F.lit(1)).cast("int"))


def _binned_means(rows: DataFrame, edges: Column, n_edges: int) -> DataFrame:
    agg = _binned(rows, edges, n_edges).groupBy("bin").agg(
        F.count(F.lit(1)).alias("count"),
        round_half_up(F.avg("p"), 2).alias("mean_predicted"),
        round_half_up(F.avg("y"), 2).alias("mean_actual"))
    return agg.withColumn(
        "ratio", F.when(F.col("mean_actual") != 0,
                        round_half_up(F.col("mean_predicted") / F.col("mean_actual"), 3)))


def window_accuracy(rows: DataFrame, occurrences: DataFrame, before: int = 14,
                    after: int = 3) -> DataFrame:
    """Accuracy inside each occurrence's window [date - before, date + after] against
    all other evaluation rows.

    Rows are first summed per date (a table as small as the calendar span); windows
    are then expanded to their days and joined on date, and "outside" is the total
    minus the window.  No row-level range join is needed.
    """
    daily = rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.abs("e")).alias("abs_e"),
        F.sum(F.abs("y")).alias("abs_y"), F.sum("e").alias("sum_e"))
    total = daily.agg(F.sum("abs_e").alias("abs_e"), F.sum("abs_y").alias("abs_y"))
    tot_e, tot_y = (total.select("abs_e").scalar(), total.select("abs_y").scalar())
    days = occurrences.select(
        "event_key", "event_date",
        F.explode(F.sequence(F.date_sub("event_date", before),
                             F.date_add("event_date", after))).alias("date"))
    inside = (days.join(daily, "date", "left")
              .groupBy("event_key", "event_date")
              .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("window_n"),
                   F.coalesce(F.sum("abs_e"), F.lit(0.0)).alias("w_abs_e"),
                   F.coalesce(F.sum("abs_y"), F.lit(0.0)).alias("w_abs_y"),
                   F.sum("sum_e").alias("w_sum_e")))
    return inside.select(
        "event_key", "event_date", "window_n",
        round_half_up(100 * F.col("w_abs_e") / (F.col("w_abs_y") + 1e-9), 4).alias("window_wmape"),
        round_half_up(F.try_divide("w_sum_e", "window_n"), 4).alias("window_bias"),
        round_half_up(100 * (tot_e - F.col("w_abs_e")) / (tot_y - F.col("w_abs_y") + 1e-9), 4)
        .alias("outside_wmape"))
