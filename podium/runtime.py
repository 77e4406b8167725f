"""Where jobs keep the files they write for themselves.

Jobs that save tables, checkpoint streams or cut lineage need a folder every
executor can reach. On a cluster that is the shared folder named by
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder of its own under the system temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions if unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
            "saved tables and stream checkpoints"
        )
    folder = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path unique to this call, inside the shared folder.

    The folder is not created here: writers create it on first use.
    """
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """df written to the shared folder and read back, so that several uses compute it once."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
