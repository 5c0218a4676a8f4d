"""Tables of a streaming job, one partition per micro-batch.

Each micro-batch overwrites its own ``batch_id`` partition, also when it has no
rows, so a retried batch replaces exactly what its first attempt wrote and
nothing else.  Readers that must not see the
current batch's own earlier attempt filter ``batch_id < n``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def has_no_files(error: AnalysisException) -> bool:
    """Whether a read failed because the folder is missing or holds no files."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _partition(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of the table at ``path``."""
    df.write.mode("overwrite").parquet(_partition(path, batch_id))


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``.

    Without a ``schema``, None when nothing was written yet.  With one, an
    empty table is returned instead, also when the folder exists but no
    batch wrote rows.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not has_no_files(error):
            raise
        if schema is None:
            return None
        return spark.createDataFrame([], schema)


def upto(df: DataFrame | None, batch_id: int, inclusive: bool = True) -> DataFrame | None:
    """Rows of batches before (or up to) ``batch_id``; partition-pruned."""
    if df is None:
        return None
    cond = F.col("batch_id") <= batch_id if inclusive else F.col("batch_id") < batch_id
    return df.where(cond)


def read_partition(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The rows one batch wrote, or None when it wrote none."""
    try:
        rows = spark.read.parquet(_partition(path, batch_id))
    except AnalysisException as error:
        if not has_no_files(error):
            raise
        return None
    return None if rows.isEmpty() else rows
