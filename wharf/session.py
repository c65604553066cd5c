"""Session helpers: where jobs keep their own output, and lineage cuts.

Jobs never invent a machine-local folder on a cluster.  Output and state live
under the shared folder the cluster names in ``spark.checkpoint.dir``; only a
local-mode session without that setting (a laptop or a test run) gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating one only for a local session."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running wharf jobs on a cluster"
            )
        root = tempfile.mkdtemp(prefix="wharf-")
        try:
            spark.conf.set(_CHECKPOINT_KEY, root)
        except Exception:
            pass
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/wharf-work/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whichever file system the path names."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and return the re-read frame."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(source_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a source folder."""
    return spark.read.parquet(table_path(source_dir, name))


# Settings for large inputs: adaptive execution sizes shuffle partitions from measured data,
# splits skewed join partitions and rebalanced writes, and scans split files into
# partitions that fit comfortably in executor memory.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def tune_for_scale(spark: SparkSession, total_cores: int | None = None, input_bytes: int | None = None) -> dict:
    """Apply :data:`SCALE_SETTINGS` where the session has not set them, and size the initial
    shuffle partition count from the cluster (3 per core) and the input (one per 256 MB),
    whichever is larger; adaptive execution then merges partitions that turn out small.
    Returns the settings applied."""
    applied = {}
    for key, value in SCALE_SETTINGS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
            applied[key] = value
    cores = total_cores or spark.sparkContext.defaultParallelism
    wanted = max(3 * cores, (input_bytes or 0) // (256 << 20))
    if int(spark.conf.get("spark.sql.shuffle.partitions")) < wanted:
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
        applied["spark.sql.shuffle.partitions"] = str(wanted)
    return applied
