"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pitwall", conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    The jobs interpret clock text in UTC explicitly, but a UTC session keeps
    displayed timestamps equal to the stored instants.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    On a cluster this must name shared storage. Only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="pitwall-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/pitwall/{label}-{uuid.uuid4().hex[:12]}"


def side_by_side(work: Callable, items: Iterable) -> list:
    """``work(item)`` for all items at once, so that Spark fills the cores that one item's last tasks leave idle.

    The items must not depend on each other. An error is raised after the others have ended.
    """
    with ThreadPoolExecutor() as pool:
        return list(pool.map(work, items))


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a stored table can be read at ``path``."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return False
    return True


def materialize(df, spark: SparkSession, label: str):
    """Write ``df`` to a fresh Parquet table under the checkpoint root and read it back.

    This cuts the lineage like ``DataFrame.checkpoint`` but also resets the
    optimizer's size estimates to the real file sizes; chained checkpoints keep
    the estimates of their original plans, which compound over many rounds of
    an iterative job.
    """
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
