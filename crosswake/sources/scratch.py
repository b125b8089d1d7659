"""Scratch storage for intermediate results that is shared by executors and survives their loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="crosswake-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
