"""Session helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present (a shared file system every
    executor reaches).  Only a local-mode session without the setting gets a
    fresh private folder, which is then registered on the session.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="ratingcast-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the checkpoint root for one job run; writers create it."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    The files outlive any executor, and later reads fetch only the columns they need.
    """
    return written(df, work_folder(df.sparkSession, name))


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new table ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_part(table: str, batch_id: int) -> str:
    """The folder of one batch's rows in a table that is partitioned by ``batch_id``."""
    return f"{table}/batch_id={batch_id}"


def read_existing(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """The rows of ``table``; none if it does not exist yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def earlier_batches(spark: SparkSession, table: str, batch_id: int, schema: StructType) -> DataFrame:
    """Rows that batches before ``batch_id`` wrote to ``table``; none if the table does not exist yet."""
    columns = StructType([*schema.fields, StructField("batch_id", LongType())])
    return read_existing(spark, table, columns).where(F.col("batch_id") < batch_id).drop("batch_id")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
