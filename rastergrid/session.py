"""Session helpers: the shared folder for checkpoints and scratch tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. In local mode an unset
    setting is filled with a fresh folder, since there is only one machine.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        master = sc.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        path = tempfile.mkdtemp(prefix="rastergrid-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared checkpoint folder for a job's working table."""
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under ``spark.checkpoint.dir`` and reads it back.

    This cuts the lineage at a place every executor can read, so losing executors costs only the
    tasks that ran on them, and it gives the planner the table's true size for choosing joins.
    The folder's own retention removes these tables.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_shipped: set = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in the Python workers of the session's executors.

    Arrow UDFs and ``mapInPandas`` functions are defined in this package, so workers must be able
    to import it. When it is not installed on the executors, a zip of it is added to the
    SparkContext once, and Spark ships it to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="rastergrid-pkg-")
    archive = os.path.join(out_dir, "rastergrid.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _shipped.add(key)
