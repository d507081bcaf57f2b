"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "panelcast",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster, pass the cluster's master and a shuffle partition count sized to the data
    (about 128-256 MB of shuffle per partition); adaptive execution then coalesces small ones.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Only when the setting is absent on a local master (as in tests) is a fresh local folder
    made and set, so that ``DataFrame.checkpoint()`` can cut lineage reliably. A cluster session
    without the setting is an error: a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster (for example on HDFS or S3)")
    folder = tempfile.mkdtemp(prefix="panelcast-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    Used before loops of model fits so that a lost executor recomputes from the checkpoint,
    not from the raw scan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_by_key(df, key: str):
    """Write ``df`` to a fresh folder under the shared checkpoint folder, laid out by ``key``, and
    return a DataFrame reading it back. A filter on ``key`` then reads only that key's files, so a
    loop of per-key fits costs one pass over the data in total, not one per key."""
    import uuid

    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/by-{key}-{uuid.uuid4().hex}"
    df.write.partitionBy(key).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def store(df):
    """Write ``df`` as Parquet to the shared checkpoint folder and return a DataFrame that reads it.

    Reads fewer bytes than a checkpoint where later steps need few columns or many passes.
    """
    import uuid

    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
