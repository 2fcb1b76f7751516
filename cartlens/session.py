"""Session-level helpers: reliable materialization and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a computed side table may have to be broadcast to every task.
# Rows of the tables broadcast here are small (an itemset and a count), so this keeps a
# broadcast well below Spark's own 8 GB limit; above it the join shuffles instead.
BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, as named by ``spark.checkpoint.dir``.

    The session's setting is used as it is; the library never invents a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "(for example with SparkSession.builder.config('spark.checkpoint.dir', ...))"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the checkpoint folder and return a DataFrame reading it.

    Used between the levels of iterative jobs: the lineage is cut, so a lost executor
    recomputes from the written table instead of from the raw feed, and the result is
    computed once (a reliable RDD checkpoint would compute it twice).
    """
    import uuid

    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/cartlens-stage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_in_order(df: DataFrame) -> DataFrame:
    """Reliable checkpoint that keeps ``df``'s partitions and the row order inside them.

    The rows are cached while the checkpoint is written, so they are computed only once.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def sized_for_broadcast(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its known row count is within ``max_rows``.

    ``rows`` must be an exact count of ``df`` (cheap when ``df`` is materialized).  Above the
    bound the DataFrame is returned unchanged and the join falls back to a shuffle join.
    """
    return F.broadcast(df) if rows <= max_rows else df


def new_output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for ``job``'s tables inside the shared checkpoint folder.

    Every call gets its own folder, so runs never overwrite each other's results.
    """
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/cartlens-tables/{job}-{uuid.uuid4().hex[:12]}"
