"""The table store: named Parquet tables under the session's shared folder,
plus the CSV export of predictions.

Stored tables double as lineage cuts: a job that writes a stage and reads
it back starts later stages from files, so a lost executor only recomputes
work since the last stored stage.
"""

from __future__ import annotations

import hashlib
import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.session import table_path


def source_key(root: str) -> str:
    """Short stable name for an input folder, so that tables and streams over
    different folders keep apart."""
    return hashlib.md5(root.rstrip("/").encode()).hexdigest()[:10]


def named(root: str, table: str) -> str:
    """Name of a stored table that belongs to one input folder."""
    return f"{table}_{source_key(root)}"


def content_key(df: DataFrame, *columns: str) -> str:
    """Short name for the set of values in ``columns``: what was stored for
    other rows is never taken for these."""
    row = df.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()
    return hashlib.md5(f"{row[0]}:{row[1]}".encode()).hexdigest()[:10]


def write_table(df: DataFrame, name: str, key: str | None = None, partition_by: str | None = None) -> DataFrame:
    """Write a new version of stored table ``name`` and return it read back
    from files.  Earlier versions stay, so results that read them still work.

    Rows are sorted by ``key`` inside each file so Parquet statistics let
    lookups by key skip row groups.
    """
    spark = df.sparkSession
    path = f"{table_path(spark, name)}/version-{time.time_ns():020d}-{uuid4().hex[:8]}"
    out = df
    if key is not None:
        out = out.sortWithinPartitions(key)
    writer = out.write
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def read_stored(spark: SparkSession, name: str) -> DataFrame:
    """The newest complete version of stored table ``name``."""
    return spark.read.parquet(_versions(spark, name)[-1])


def _versions(spark: SparkSession, name: str) -> list[str]:
    """Folders of all complete versions, oldest first."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(spark, name) + "/version-*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(f.getPath().getParent().toString() for f in found or ())


def stored_exists(spark: SparkSession, name: str) -> bool:
    """True when some version of stored table ``name`` has been written completely."""
    return bool(_versions(spark, name))


def write_predictions_csv(df: DataFrame, name: str, column: str = "relevance") -> str:
    """Export ``id,<column>`` as CSV with a header line; returns the folder."""
    spark = df.sparkSession
    path = table_path(spark, name)
    df.select("id", column).write.mode("overwrite").option("header", True).csv(path)
    return path
