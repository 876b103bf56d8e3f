"""Session helpers: a local session for development and the shared storage root."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", app: str = "travelpanel") -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    On a cluster, build the session with the cluster's own settings instead;
    the jobs only rely on ``spark.checkpoint.dir`` naming a shared folder.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode, a fresh temporary
    folder is set as the checkpoint directory. On a cluster an unset
    checkpoint directory is an error: stored tables must live on shared
    storage that survives the loss of any executor.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store path) before running stored jobs"
        )
    path = tempfile.mkdtemp(prefix="travelpanel-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def job_storage(spark: SparkSession, raw_dir: str, job: str) -> str:
    """A storage folder for one job's tables over one raw folder.

    Reruns of the same job over the same raw folder reuse the folder, so
    their stored tables are replaced rather than duplicated.
    """
    key = raw_dir if "://" in raw_dir else os.path.abspath(raw_dir)
    tag = hashlib.sha1(key.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/travelpanel/{tag}/{job}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and continue from the files.

    Used before iterative work (model fitting) so each pass reads the stored
    rows instead of recomputing the whole lineage, and so a lost executor
    costs a re-read rather than a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
