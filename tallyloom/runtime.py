"""Session-level helpers: shared storage locations and reliable materialisation.

Jobs that must cut lineage or persist results write into the shared folder
the cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder, so results survive the loss of any executor.
"""

from __future__ import annotations

import uuid
from hashlib import md5
from types import ModuleType

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return path.rstrip("/")


def output_dir(spark: SparkSession, name: str, folder: str) -> str:
    """Default output folder of a named job over the delivery in ``folder``.

    It lies under the shared folder; each delivery has outputs of its own.
    """
    path = folder.rstrip("/")
    delivery = f"{path.rpartition('/')[2]}-{md5(path.encode()).hexdigest()[:8]}"
    return f"{shared_dir(spark)}/tallyloom/{delivery}/{name}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tallyloom/_runs/{name}-{uuid.uuid4().hex[:12]}"


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The parquet table at ``path``; empty if it does not exist or its first write never ended."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context at the shared folder so ``DataFrame.checkpoint`` works."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` into the shared folder and return the cut DataFrame."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_by_value(module: ModuleType) -> None:
    """Pickle ``module``'s functions by value inside Python UDFs.

    Executors then need only NumPy and pandas, not this package installed.
    """
    cloudpickle.register_pickle_by_value(module)


# Target bytes per shuffle partition and per scan split at cluster scale.
PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Suggested session settings for a run over ``input_bytes`` of extracts.

    The library never sets these itself; pass them to the session builder.
    Shuffle partitions are sized so each holds about ``partition_bytes``
    (adaptive execution coalesces small ones and splits skewed ones), scans
    split files at the same size, streaming state lives in RocksDB, and
    checkpoint files are removed once their DataFrames are garbage.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
