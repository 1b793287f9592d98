"""Session helpers: a configured local session and shared scratch folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "placeweave") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach; the
    jobs refuse to fall back to a machine-local folder there.  In local mode,
    where the driver and executors share one machine, an unset directory is
    replaced by a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="placeweave-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for job outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def save_table(df: DataFrame, name: str = "saved") -> DataFrame:
    """Write ``df`` as a parquet table under the checkpoint root and read it back.

    The plan runs exactly once (an eager ``checkpoint()`` would run it a
    second time to write its files), the lineage ends at the table, and the
    table lives in the shared folder, so losing an executor loses nothing.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def save_table_observed(df: DataFrame, name: str, **metrics) -> tuple[DataFrame, dict]:
    """:func:`save_table`, also returning aggregate ``metrics`` gathered during the write.

    ``metrics`` maps names to aggregate columns (such as ``F.count_if(...)``);
    they are computed by the same job that writes the table.
    """
    from pyspark.sql import Observation

    obs = Observation()
    observed = df.observe(obs, *[col.alias(key) for key, col in metrics.items()])
    saved = save_table(observed, name)
    return saved, obs.get
