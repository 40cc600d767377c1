"""Where jobs keep the files they write.

Jobs that write (versioned tables, catalog tables, stream checkpoints, steps
between jobs) put their files under the shared folder that the session names in
``spark.checkpoint.dir``, each run in a fresh sub-folder so that runs never
collide. A machine's own temporary folder would not do: other machines of a
cluster don't see it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set. Name a folder that all machines share when you build the session: "
            f'SparkSession.builder.config("{_CHECKPOINT_KEY}", "/shared/folder")'
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, under :func:`work_root`."""
    return f"{work_root(spark)}/tessera/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    What follows neither repeats the work nor depends on any executor's disk,
    and the planner knows the size.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_name(label: str) -> str:
    """A catalog-safe name that no other run uses."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
