"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC timestamps, adaptive execution with
# skew splitting (hot workspaces and hot assets), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# A Python worker holds up to 10,000 rows at once. Parsed documents take several times their text, so tasks get fewer.
TEXTS_A_TASK = 2_000


def build_session(master: str = "local[*]", app: str = "bundleforge",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's settings."""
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
    """Return the cluster's checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is used as it is.  Only a
    local-mode session without one gets a fresh folder of its own.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="bundleforge-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per context.

    Operators that run Python inside tasks (YAML parsing and writing, file
    copies, run-state folding) call this; it ships a zip of the package the
    way ``--py-files`` would, unless the workers can already import it.
    """
    sc = spark.sparkContext
    if getattr(sc, "_bundleforge_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="bundleforge-pkg-", dir=os.environ.get("TMPDIR", "/tmp"))
    archive = shutil.make_archive(os.path.join(folder, "bundleforge"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="bundleforge")
    sc.addPyFile(archive)
    sc._bundleforge_shipped = True


def checkpoint_path(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for one named job."""
    return os.path.join(ensure_checkpoint_dir(spark), name)


def materialize(df: DataFrame, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and return
    a frame that reads it.

    Used where one result feeds many later steps (parsed manifests, the
    definition lookup, library flags, the node table, the artifact plan):
    later plans start from the written rows instead of re-running, and
    re-planning, the whole lineage.  The table is computed once, survives a
    lost executor, and its file sizes let the optimizer pick broadcast
    joins for small results.

    Parquet holds a whole row group in memory, both to write and to read it.  Tables with
    rows of megabytes set ``group_rows``, the most rows of a group.
    """
    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), "tables", uuid.uuid4().hex)
    (df.write.option("parquet.block.row.count.limit", group_rows) if group_rows else df.write).parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame, n_rows: int = 0) -> DataFrame:
    """``df`` dealt evenly to all cores, for rows that take long to work on, such as texts to parse.

    Spark cuts partitions by bytes, which leaves a small table with such rows to one task.
    With ``n_rows``, about how many there are, no task gets many more than ``TEXTS_A_TASK``."""
    spark = df.sparkSession
    cores = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(max(cores, -(-n_rows // TEXTS_A_TASK)))
