"""Session helpers: where jobs write their tables, and shipping this package to Python workers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Jobs that write tables (stores, warehouse, streaming state) put them under it,
    so every executor can read what another wrote. The setting must be present.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
        # A local session runs on one machine, which is then the whole cluster.
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nosewise-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a writing job, under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Python tasks (the page parsers) unpickle functions by module name, so the
    package is zipped into the shared folder and added with addPyFile, which
    distributes it to every executor.
    """
    import importlib.util
    import io
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    try:
        root = os.path.dirname(importlib.util.find_spec("nosewise").origin)
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            for d, _, files in os.walk(root):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(d, f)
                        zf.write(full, os.path.relpath(full, os.path.dirname(root)))
        target = f"{new_run_dir(spark, 'pyfiles')}/nosewise.zip"
        write_bytes(spark, target, buf.getvalue())
        spark.sparkContext.addPyFile(target)
    except (RuntimeError, OSError):
        # Without a shared folder the workers must already have the package installed.
        pass
    _SHIPPED.add(app)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file to any Hadoop-supported path (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
