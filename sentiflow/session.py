"""Spark session helpers and the shared output folder.

Jobs that write (exports, review stores, model artefacts, stream checkpoints)
put their files under the cluster's shared checkpoint folder, which the
session names in ``spark.checkpoint.dir``.  Each run takes a fresh
sub-folder, so nothing written earlier is ever overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "sentiflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings these jobs rely on.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at runtime; skew-join handling splits hot product keys.  ``master`` and
    ``shuffle_partitions`` are left to the cluster unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that every "
            "executor can reach before running jobs that write output")
    return base.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of ``name``."""
    return f"{shared_folder(spark)}/sentiflow/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Later steps read finished files, so a lost executor never repeats the work behind them, and
    adaptive execution knows the true sizes.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
