"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from rollmark.sources import paths

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollmark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return paths.child(
        get_shared_folder(spark),
        f"rollmark-{spark.sparkContext.applicationId}",
        f"{prefix}-{uuid.uuid4()}",
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back so it can be reused without recomputation.

    Unlike a cache, the copy survives executor loss and uses no memory. Column pruning still applies.
    """
    scratch_path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(paths.literal(scratch_path))
