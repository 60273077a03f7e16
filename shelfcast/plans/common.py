"""Shared inputs of the jobs: table loading and the cleaned, derived tables that
most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import sales as S
from shelfcast.session import job_dir
from shelfcast.sources.tables import read_table, write_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.clean_sales(load(spark, data_dir, "unit_sales"))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_panel(clean_sales(spark, data_dir))


def scored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily panel with the seven-row moving-average prediction."""
    return S.with_moving_average(panel(spark, data_dir))


def write_by_key(df: DataFrame, path: str, key: str, order: list[str]) -> str:
    """Write ``df`` laid out for per-key reads and return its path: files hold ranges of the
    key and ``order``, so a filter on the key skips the other files by their statistics,
    and a key with very many rows spreads over several files."""
    return write_table(df.repartitionByRange(key, *order).sortWithinPartitions(key, *order), path)


def output_path(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    return f"{job_dir(spark, job, data_dir)}/{table}"
