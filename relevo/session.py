"""Session-level settings shared by the jobs: where shared tables live."""

from __future__ import annotations

from pyspark.sql import SparkSession

STORE_CONF = "relevo.store.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    The jobs never pick a machine-local folder themselves: if the session
    names none, that is a configuration error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def store_dir(spark: SparkSession) -> str:
    """Folder for stored tables: ``relevo.store.dir`` or <checkpoint dir>/relevo-store."""
    path = spark.conf.get(STORE_CONF, None)
    if path:
        return path.rstrip("/")
    return shared_dir(spark) + "/relevo-store"


def table_path(spark: SparkSession, name: str) -> str:
    """Path of one stored table under the store folder."""
    return f"{store_dir(spark)}/{name}"
