"""Replaceable CSV outputs that readers never see half-written.

A refreshed output (the health report, the merged lifetimes) is written
as a new folder ``data/refresh=<n>/attempt=<id>`` and then registered by
appending a one-row commit marker under ``commits``.  Readers take the
latest committed attempt of the highest version, so a reader sees one
whole refresh or the previous one, never a mix.  Nothing is deleted: a
retried batch writes a new attempt instead of replacing files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlife.streaming.store import has_no_files


def _data(path: str, refresh: int, attempt: str) -> str:
    return f"{path.rstrip('/')}/data/refresh={int(refresh)}/attempt={attempt}"


def _commits(path: str) -> str:
    return f"{path.rstrip('/')}/commits"


def write_refresh_csv(df: DataFrame, path: str, refresh: int, header: bool = True, folders_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as comma-separated text for version ``refresh`` and commit it.

    NULL is written as an empty field.  Columns in ``folders_by`` name folders
    instead of standing in the files.
    """
    attempt = uuid.uuid4().hex
    df.write.partitionBy(*folders_by).mode("errorifexists").option("header", str(header).lower()).option("nullValue", "").option(
        "emptyValue", ""
    ).csv(_data(path, refresh, attempt))
    spark = df.sparkSession
    spark.createDataFrame([(int(refresh), attempt)], "refresh bigint, attempt string").withColumn(
        "committed_at", F.current_timestamp()
    ).write.mode("append").parquet(_commits(path))


def latest_refresh(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The newest committed (version, attempt) of an output, or None."""
    try:
        commits = spark.read.parquet(_commits(path))
    except AnalysisException as error:
        if not has_no_files(error):
            raise
        return None  # no commit yet
    row = commits.agg(F.max_by(F.struct("refresh", "attempt"), F.struct("refresh", "committed_at")).alias("c")).first()
    if row is None or row["c"] is None:
        return None
    return int(row["c"]["refresh"]), row["c"]["attempt"]


def latest_folder(spark: SparkSession, path: str) -> str | None:
    """Folder of the latest committed version, or None."""
    latest = latest_refresh(spark, path)
    return latest and _data(path, *latest)


def read_latest_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """The latest committed version of a CSV output, read with ``schema``."""
    latest = latest_refresh(spark, path)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("header", str(header).lower()).csv(_data(path, *latest))


def write_lifetimes(life: DataFrame, path: str, version: int = 0, column: str = "lifetime") -> None:
    """Store all known lifetimes as a new version of a headerless one-column CSV."""
    write_refresh_csv(life.select(column), path, version, header=False)


def export_scores(scored: DataFrame, path: str, version: int = 0) -> None:
    """Store scored rows as a new version of a CSV with header."""
    write_refresh_csv(scored, path, version, header=True)
