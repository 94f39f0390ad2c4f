"""Session helpers: a recommended configuration and the shared work folder.

Jobs that store intermediate tables (chunk tables, answers, indexes) write
them under ``spark.checkpoint.dir``, which on a cluster names a folder on
the shared file system.  The setting is read from the session; only a
local session without one gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName("lexivec")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    A local session without either gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder would not
    be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder (e.g. HDFS or S3)"
            )
        root = tempfile.mkdtemp(prefix="lexivec-")
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's stored tables."""
    return f"{checkpoint_root(spark)}/lexivec-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    Used before a table has a second consumer (or before a costly model
    call is reused), so that later stages read stored rows instead of
    recomputing the lineage, and a lost executor does not re-run it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into ``spark.checkpoint.dir``, cutting the lineage.

    Used where a table feeds several later stages (or a size check), so
    it is computed once and survives the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_ARCHIVE = "lexivec.zip"
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Operators that run Python on executors (model calls, NumPy scoring)
    need the package there; it is zipped from its installed location and
    added with ``addPyFile``, the same as ``--py-files`` on submit.  All
    sessions of a context share its files, also those that streams clone.
    """
    with _SHIPPING:
        if not any(file.endswith(f"/{_ARCHIVE}") for file in spark.sparkContext.listFiles):
            spark.sparkContext.addPyFile(_packed())


def _packed() -> str:
    """A new archive of this package's files."""
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="lexivec-pyfiles-"), _ARCHIVE)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    return archive


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which jobs use to spread costly per-row work."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as file listings show it, and without a slash at the end."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString().rstrip("/")
