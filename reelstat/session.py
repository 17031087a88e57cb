"""Session settings and the shared work folder.

Jobs that write (ingest, export, streaming snapshots) place their output under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder is
shared by every executor, so written tables and checkpoints survive the loss
of any single machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on: UTC days and years, adaptive re-planning with skew
# splitting, and ANSI arithmetic (bad input is handled with try_* functions).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def builder(app_name: str = "reelstat", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings above; the caller adds cluster options."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which
    its single machine can always read.  On a cluster the setting is required:
    a machine-local folder would hide one executor's files from the others.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        master = spark.conf.get("spark.master", "")
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can read")
        d = tempfile.mkdtemp(prefix="reelstat-")
        spark.conf.set("spark.checkpoint.dir", d)
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at the shared folder, so
    ``DataFrame.checkpoint()`` writes where every executor can read it."""
    d = work_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{d}/checkpoints")
    return d


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the work folder."""
    return f"{work_dir(spark)}/reelstat/{job}/{uuid.uuid4().hex}"


# Tables that materialize() wrote in this process, with the application that did.
_written: dict[str, str] = {}


def materialize(df: DataFrame, label: str = "derived") -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder under the shared work
    folder and return the table read back.

    This cuts the lineage like a reliable checkpoint, but computes ``df``
    only once (an RDD checkpoint recomputes its input unless it is cached),
    and the written table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table._materialized_path = path
    _written[path] = spark.sparkContext.applicationId
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` returned, once nothing will read them again.

    Only folders written by this process are deleted; any other DataFrame is left alone.
    """
    for table in tables:
        path = getattr(table, "_materialized_path", None)
        if _written.pop(path, None):
            _delete(table.sparkSession, path)


def discard_all(spark: SparkSession) -> int:
    """Delete every table this application has written with ``materialize``.

    Call it after the results that read them have been written or collected.
    Returns the number of tables deleted.
    """
    paths = [p for p, app in _written.items() if app == spark.sparkContext.applicationId]
    for path in paths:
        del _written[path]
        _delete(spark, path)
    return len(paths)


def _delete(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
