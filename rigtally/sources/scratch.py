"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_setup_lock = threading.Lock()


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configuring checkpointing if needed.

    The directory may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not _LOCAL_MASTER.fullmatch(sc.master):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="rigtally-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{ensure_shared_dir(spark)}/rigtally/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()
