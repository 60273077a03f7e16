"""Table profiling: missing values, row and key counts and feature correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_audit(df: DataFrame, table_name: str) -> DataFrame:
    """Missing values per top-level column (null, or NaN for floating columns), with
    the table's row count; one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*aggs)
    stacked = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("missing"))
        for f in df.schema.fields])).alias("x"))
    return stacked.select(F.lit(table_name).alias("table_name"), "x.column_name",
                          F.col("_rows").alias("rows"), "x.missing",
                          (F.col("x.missing") > 0).alias("has_missing"))


def assert_complete(audit: DataFrame) -> None:
    """Raise when any audited column has missing values."""
    bad = audit.where("has_missing").select("table_name", "column_name").limit(20).collect()
    if bad:
        raise ValueError("missing values in: " + ", ".join(
            f"{r.table_name}.{r.column_name}" for r in bad))


def profile(df: DataFrame, table_name: str, date: F.Column, key: str,
            flag: F.Column) -> DataFrame:
    return df.agg(F.lit(table_name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                  F.min(date).alias("min_date"), F.max(date).alias("max_date"),
                  F.count_distinct(key).alias("distinct_keys"),
                  (F.count_if(flag) / F.count(F.lit(1))).alias("flagged_share"))


def pearson(x: F.Column, y: F.Column) -> tuple[F.Column, F.Column]:
    """(n, corr) over rows where both are present; corr null with zero variance or
    fewer than 2 rows."""
    both = x.isNotNull() & y.isNotNull()
    xf, yf = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    n = F.count_if(both)
    vx, vy = F.var_samp(xf), F.var_samp(yf)
    corr = F.when((n >= 2) & (vx > 0) & (vy > 0), F.covar_samp(xf, yf) / F.sqrt(vx * vy))
    return n, corr
