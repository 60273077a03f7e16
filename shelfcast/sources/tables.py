"""Declared schemas of the input tables, and readers and writers for them.

Every input is read with its declared schema, so a file whose columns drift fails on
read instead of silently changing types downstream.
"""

from __future__ import annotations

import csv
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _L, _I, _F, _B = (T.StringType(), T.DateType(), T.LongType(), T.IntegerType(),
                          T.DoubleType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "unit_sales": _schema(
        ("record_id", _L), ("date", _D), ("store_id", _S), ("sku_id", _S), ("brand_id", _S),
        ("category", _S), ("segment_id", _S), ("units_sold", _L), ("recorded_at", T.TimestampType())),
    "products": _schema(
        ("sku_id", _S), ("sku_name", _S), ("brand_id", _S), ("brand_name", _S), ("category", _S),
        ("subcategory", _S), ("price_tier", _S), ("price_usd", _F), ("base_demand", _I),
        ("keywords", T.ArrayType(_S))),
    "event_calendar": _schema(
        ("event_name", _S), ("event_date", _D), ("pre_impact_window", _I),
        ("post_impact_window", _I), ("affected_brands", _S), ("affected_categories", _S)),
    "segments": _schema(
        ("segment_id", _S), ("segment_name", _S), ("ltv_tier", _S), ("channel", _S),
        ("is_gift_buyer", _B), ("is_registry_buyer", _B), ("conversion_rate", _F)),
    "registry": _schema(
        ("sku_id", _S), ("year_month", _S), ("active_registries", _I),
        ("items_fulfilled_this_month", _I)),
    "stock_positions": _schema(
        ("sku_id", _S), ("warehouse_id", _S), ("stock_on_hand", _F), ("on_order", _F),
        ("lead_time_days", _I), ("snapshot_at", T.TimestampType())),
    "demand_signals": _schema(
        ("date", _D), ("sku_id", _S), ("signal_type", _S), ("volume", _F), ("source", _S)),
    "posts": _schema(
        ("post_id", _S), ("influencer_handle", _S), ("influencer_tier", _S), ("platform", _S),
        ("product_id", _S), ("post_timestamp", T.TimestampNTZType()), ("followers_count", _L),
        ("likes", _L), ("comments", _L), ("caption", _S), ("hashtags", _S),
        ("is_brand_post", _I), ("is_gifted", _I), ("is_video_post", _I), ("has_swipe_link", _I),
        ("avg_past_lift", _F), ("post_count_90d", _L), ("days_since_last_brand_post", _F),
        ("audience_overlap_score", _F), ("embedding_similarity", _F), ("sentiment_score", _F),
        ("search_trend_score", _F), ("platform_trending_score", _F),
        ("competitor_posts_24h", _L), ("current_inventory", _L), ("days_since_last_promo", _L),
        ("lift_6h", _F), ("lift_24h", _F), ("lift_48h", _F), ("lift_72h", _F), ("lift_96h", _F),
        ("peak_lift_pct", _F), ("decay_lambda", _F)),
    "city_demand": _schema(
        ("date", _D), ("city", _S), ("category", _S), ("median_income", _F),
        ("median_home_price", _F), ("units_sold", _L), ("extra_units_sold", _F)),
    "city_profiles": _schema(
        ("city", _S), ("wealth", _F), ("luxury_sensitivity", _F), ("income", _F),
        ("house_price", _F)),
    "forecast_requests": _schema(
        ("request_id", _L), ("product_id", _S), ("city", _S), ("date", _D),
        ("influencer", _schema(("id", _S), ("followers", _F), ("engagement_rate", _F),
                               ("platform", _S))),
        ("campaign_active", _B)),
    "stock_scenarios": _schema(
        ("scenario_id", _L), ("sku_id", _S), ("warehouse_id", _S), ("extra_on_order", _F),
        ("lead_time_delta_days", _I)),
}


#: How CSV files are written and read: no value changes on the way.
CSV_FORMAT = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema; fails when the files
    lack one of the declared columns."""
    path = table_path(data_dir, name)
    if name not in SCHEMAS:
        return spark.read.parquet(path)
    missing = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path}: no column {', '.join(sorted(missing))}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _csv_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names in the first line of one CSV file."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([(line or "").removeprefix("\ufeff")]), []))


def read_csv_table(spark: SparkSession, path: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read CSV deliveries of an input table, one file or a folder of files, with its declared types.

    Columns are found by the header line of each file, so their order may differ between files; a
    file without one of ``columns`` (default: all declared ones) fails the read.  Quoted values may
    hold line breaks and doubled quotes, backslashes are plain text, and ``""`` is empty text while
    nothing at all is null.  A value that does not fit its type fails the run.

    One file is read by one task, as only its start tells which line breaks are quoted.
    """
    fields = [f for f in SCHEMAS[name] if columns is None or f.name in columns]
    files = [f"{r[0]}" for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    if not files:
        raise FileNotFoundError(f"no CSV file under {path}")
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in files:
        header = _csv_header(spark, file)
        missing = [f.name for f in fields if f.name not in header]
        if missing:
            raise ValueError(f"{file}: no column {', '.join(missing)} in the header")
        by_header.setdefault(header, []).append(file)
    parts = []
    for header, found in by_header.items():
        text = T.StructType([T.StructField(f"{i}", _S) for i in range(len(header))])
        rows = spark.read.schema(text).options(**CSV_FORMAT, nullValue="\0", emptyValue="", mode="FAILFAST").csv(found)
        parts.append(rows.select(*[F.col(f"`{header.index(f.name)}`").cast(f.dataType).alias(f.name) for f in fields]))
    return reduce(DataFrame.unionByName, parts)


def new_version(root: str) -> str:
    """Path of a new version under ``root``; no two writers ever get the same one."""
    return f"{root}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_version(spark: SparkSession, root: str, done: str = "_SUCCESS") -> str | None:
    """Path of the newest complete version under ``root``: one that holds ``done``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(path)), reverse=True)
    return next((f"{root}/{n}" for n in names
                 if n.startswith("v=") and fs.exists(hadoop.Path(f"{root}/{n}/{done}"))), None)


def write_table(df: DataFrame, root: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Write the next version of a table and return its path; CSV carries a header row.

    Earlier versions stay, so jobs that still read one are never disturbed, and a job that
    dies while it writes leaves the previous version current.
    """
    path = new_version(root)
    writer = df.write.format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_FORMAT, nullValue="", emptyValue='""', timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
                                timestampFormat="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_metrics(df: DataFrame, root: str) -> str:
    """Write the next version of a small metrics table as one JSON document (one object
    per row) and return its path."""
    return write_table(df.coalesce(1), root, "json")


def read_metrics(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    """Read the newest complete version of a table, or None."""
    path = newest_version(spark, root)
    return None if path is None else spark.read.parquet(path)


def write_new_version(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version of a table and return it read back, which makes
    replacing a table that the new content was computed from safe."""
    return spark.read.parquet(write_table(df, root))
