"""Session settings the jobs rely on.

Two folders come from the session, never from code:

* ``spark.checkpoint.dir`` -- the shared folder where lineage is cut
  (``DataFrame.checkpoint``); the cluster names it.
* ``spark.fundmart.warehouse`` -- root of the published gold tables and their
  commit log; when unset, ``<spark.sql.warehouse.dir>/fundmart`` is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.fundmart.warehouse"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings a production session should carry; the builder in tests sets them too.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.pushVariantIntoScan": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Taken from ``spark.checkpoint.dir``; a session that does not name one
    (a test or a notebook) checkpoints under ``<warehouse>/_checkpoints``,
    which lives on the same shared storage as the published tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get(CHECKPOINT_CONF, None) or warehouse_dir(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once into the session's shared checkpoint folder and read it back.

    This cuts lineage like ``checkpoint()``, but readers load only the columns
    they need, and a lost executor costs only a new read.  The shuffle files of
    the write are freed as soon as it ends, not at some later garbage collection.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of published tables."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/fundmart"
