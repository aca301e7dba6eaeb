"""Session helpers: where jobs keep their outputs and state.

Jobs that write tables, stream state or cut lineage keep them under the shared
folder the cluster names in ``spark.checkpoint.dir``; on a cluster they never fall
back to a machine-local temporary folder. Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``; an error if it is unset."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/baristat/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut by a reliable checkpoint in the shared folder.

    The folder is the session's ``spark.checkpoint.dir``. Without one, a session in
    local mode gets a temporary folder; on a cluster it is an error, as executors
    couldn't read each other's files.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        alone = context.master == "local" or context.master.startswith("local[")
        own = alone and not spark.conf.get(CHECKPOINT_SETTING, None)
        folder = tempfile.mkdtemp(prefix="baristat-") if own else checkpoint_root(spark)
        context.setCheckpointDir(folder)
    return df.checkpoint()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session's settings are ``values`` inside; its own ones are restored after."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streaming queries started inside keep their state in RocksDB, on the executors' disks.

    The default store holds all keys in the executors' memory. A query takes the
    settings as they are when it starts, and one that goes on from an earlier
    checkpoint keeps the store it began with. The session's own settings are restored.
    """
    return settings(spark, STATE_ON_DISK)


def few_partitions(spark: SparkSession, number: int) -> AbstractContextManager[None]:
    """Writes inside may have ``number`` partitions' files open in a task, and don't sort their rows by partition.

    Sorting would spill whole rows to disk. A task that meets more partitions
    sorts the rest of its rows.
    """
    return settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(number)})
