"""Session helpers: shipping the package to Python workers and choosing
where jobs may write intermediate and output tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``plansight`` importable in Python workers.

    Jobs that parse HTML run Python code inside tasks.  Workers may start
    in another folder than the driver, so the package is zipped once per
    SparkContext and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="plansight-pyfiles-")
    zpath = os.path.join(out_dir, "plansight.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in dirpath:
                continue
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) as
    the cluster names it.  Only a local session without one gets a fresh
    folder of its own, which is then also set as the checkpoint folder.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = sc.getCheckpointDir()
    if ctx_dir:
        # The context appends a random sub-folder; its parent is the shared root.
        return os.path.dirname(ctx_dir.rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running plansight jobs"
        )
    base = tempfile.mkdtemp(prefix="plansight-work-")
    sc.setCheckpointDir(os.path.join(base, "checkpoints"))
    return base


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/plansight/{job}/{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


#: Removes the shuffle files of a query when it ends, not when the driver next collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df, path: str) -> None:
    """Write ``df`` as Parquet and give the disk of its shuffles back.

    Once the table is there nothing reads them again, and jobs of many steps
    would otherwise hold those of all steps at once."""
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, None)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(_FREE_SHUFFLES)
        else:
            conf.set(_FREE_SHUFFLES, before)


def materialize(df, job: str):
    """Write ``df`` once as Parquet under the shared work folder and return
    the table read back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    once (a checkpoint of an uncached frame computes it twice) and keeps
    the result columnar, so later reads prune columns.  The table is removed
    when the application ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    hadoop_path, fs = _file_system(spark, path)
    _write(df, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one job, removed when the ``with`` block ends.

    >>> with Scratch(spark, "components") as scratch:
    ...     links = scratch.table(links)
    ...     result = materialize(labels(links), "components")
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.paths: dict[int, str] = {}
        self.made = 0

    def table(self, df):
        """``df`` written once and read back."""
        self.made += 1
        path = f"{self.folder}/{self.made}"
        _write(df, path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(out)] = path
        return out

    def drop(self, table) -> None:
        """Remove a table that ``table()`` returned, before the job ends."""
        self._delete(self.paths.pop(id(table)))

    def _delete(self, path: str) -> None:
        hadoop_path, fs = _file_system(self.spark, path)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc) -> None:
        self._delete(self.folder)
