"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.runtime.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_workspace(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique subfolder of the shared folder. It is kept after the job, as lazy results still read from it."""
    return (get_shared_folder(spark) / "ledgerloom").unique(f"{purpose}-")


def materialize(df: DataFrame, parent_folder: Folder | None = None) -> DataFrame:
    """Write ``df`` to Parquet under ``parent_folder`` (by default the shared folder) and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = (
        parent_folder.unique("rows-")
        if parent_folder
        else create_workspace(spark, "rows")
    )
    df.write.parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)
