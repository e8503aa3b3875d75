"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution for runtime re-planning
# (partition coalescing, skew-join splitting, broadcast conversion by
# measured size), UTC for all timestamp arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "kurslake",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster the session normally comes from the launcher; this helper is
    for local runs and tests. ``checkpoint_dir`` is only applied when the
    session has none configured yet.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if checkpoint_dir and not shared_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster-wide checkpoint folder, from ``spark.checkpoint.dir``.

    Returns ``None`` when neither the configuration nor the context names one.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Like :func:`shared_checkpoint_dir` but never returns ``None``.

    On a cluster a missing setting is an error: lineage-cutting saves must go
    to a folder every executor can read. A local-mode session has a single
    machine, so it gets a fresh scratch folder instead.
    """
    folder = shared_checkpoint_dir(spark)
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kurslake-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: the job needs a shared folder "
        "to cut lineage and keep state"
    )


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder inside the shared checkpoint folder."""
    return os.path.join(require_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def save_once(df):
    """Save ``df`` to the checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches, so it is
    computed once, and where a retry must see exactly the same rows.
    """
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def send_few_rows_at_once(spark: SparkSession, rows: int = 1000) -> None:
    """Let Python workers get whole texts in batches of ``rows``, unless the session sets a size of its own.

    Spark keeps every batch outside its heap, in several copies, beside the worker's own.
    """
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
