"""SparkSession construction and the shared scratch folder.

Jobs that cut lineage (iterative graph rounds) or stage intermediate tables
write into the folder named by ``spark.checkpoint.dir``. On a cluster that
folder must be shared storage that every executor can reach, and it must be
set by whoever launches the job. Only a local-mode session without the
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Optimizer settings the log queries need. Constraint propagation derives
# every implied predicate from each alias; over the wide per-event
# expressions of this package (85 canonical columns feeding device-id
# arrays, geohash bit arithmetic and tag arrays) that inference grows
# combinatorially and can take minutes or exhaust the heap while planning.
# Turning it off changes no result, only which redundant filters get added.
#
# Adaptive execution is required too, not just welcome: the joins keyed by
# device id or app id meet hot keys (a placeholder id on a third of all
# events), and adaptive skew handling splits those partitions at run time.
PLANNER_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # a JSON object may repeat a name; the last value counts
    "spark.sql.variant.allowDuplicateKeys": "true",
}

DEFAULT_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    **PLANNER_CONF,
}


def build_session(master: str | None = None, app_name: str = "adpulse",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def tune(spark: SparkSession) -> SparkSession:
    """Apply ``PLANNER_CONF`` to a session (runtime settings only)."""
    for key, value in PLANNER_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created for local sessions only.

    Reads ``spark.checkpoint.dir`` (or the directory already given to the
    SparkContext). A local session without one gets a fresh folder; any other
    session without one is an error, because a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="adpulse-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run's table."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with os functions."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def materialize(df, name: str):
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    Used to cut lineage between the rounds of iterative jobs: the next round
    plans over a plain scan, and a lost executor never forces a recompute of
    earlier rounds. One write job, unlike ``checkpoint()`` which computes the
    data once for the action and once more for the checkpoint file.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RunTables:
    """Intermediate tables of one run, removed when the ``with`` block ends.

    ``store`` writes a table under the checkpoint root and reads it back; ``folder``
    names a new path for callers that write there themselves. Whatever must
    outlive the block is written with ``materialize``.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def folder(self, name: str) -> str:
        self.paths.append(scratch_path(self.spark, name))
        return self.paths[-1]

    def store(self, df, name: str):
        path = self.folder(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self):
        return self

    def __exit__(self, *_):
        for path in self.paths:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
