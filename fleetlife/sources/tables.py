"""Readers for the fleet's stored tables and text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlife.schema import LIFETIME_SCHEMA, MESSAGE_SCHEMA, TELEMETRY_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as parquet in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Run-to-failure telemetry history (``engine_cycles``) with the fixed schema."""
    return spark.read.schema(TELEMETRY_SCHEMA).parquet(table_path(folder, "engine_cycles"))


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry topic messages as stored (``sensor_messages``)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(folder, "sensor_messages"))


def read_lifetime_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Observed failure lifetimes (``lifetime_samples``)."""
    return spark.read.schema(LIFETIME_SCHEMA).parquet(table_path(folder, "lifetime_samples"))


def scan_telemetry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless 27-column telemetry CSV read with the fixed schema.

    A field that is missing or not a number of its type becomes NULL and the
    other fields of the line are kept; ``NaN`` stays NaN.
    """
    return (
        spark.read.schema(TELEMETRY_SCHEMA)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("nanValue", "NaN")
        .csv(path)
    )


def scan_lifetimes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless lifetimes file(s), one number per line.

    A line that is not a number gives NULL; blank lines give no row.
    """
    return spark.read.schema(LIFETIME_SCHEMA).option("header", "false").option("mode", "PERMISSIVE").csv(path)
