"""Scans of the delivered Parquet tables, each with its explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one delivered table by name (``load_batches``, ``bar_lines``, ...)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def load_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_batches")


def bar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines, the largest table."""
    return read_table(spark, tables_dir, "bar_lines")


def watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watermarks")


def models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "models")


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_requests")


def job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_runs")
