"""Session-level helpers: where intermediate tables live and how iterative jobs cut lineage.

Iterative jobs (traversals, component labelling, ranking) would otherwise grow their logical
plan by one step per round and, after an executor loss, recompute every earlier round.  They
persist each round and, every few rounds, write a reliable checkpoint into the shared folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Bytes added per row when estimating a table's size for a broadcast decision.
ROW_OVERHEAD_BYTES = 32
# Parts that the rows of a frequent key are spread over in a keyed cache, and the column that tells them apart.
SALTS = 16
# Every key with at least this share of all rows is spread.
SPREAD_SHARE = 0.002
SALT = "_salt"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, registering it with the context if needed.

    The folder comes from the running context or from ``spark.checkpoint.dir``.  Where neither is
    set, a local-mode session (every executor a thread of this one process, so a folder on this
    machine is shared by all of them) gets a fresh folder of its own; a cluster session raises,
    because a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_SETTING, None) or spark.conf.get(CHECKPOINT_SETTING, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hopgraph-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder shared by all executors before running iterative jobs."
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that ``path`` names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for tables a job writes for itself."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def persist_now(df: DataFrame) -> tuple[DataFrame, int]:
    """Persist ``df`` (memory, spilling to disk), materialise it, and return it with its row count."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    return kept, kept.count()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder (one job) and return it read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_sized(df: DataFrame, *extra: Column) -> tuple:
    """Checkpoint ``df``; return it with its row count and an upper estimate of its size in bytes.

    Both figures are observed while the rows are written: strings count their UTF-8 bytes, every
    other column eight bytes, plus a fixed per-row overhead.  Callers use the size to decide whether
    a table may be broadcast.  Any ``extra`` aggregate columns are observed too and returned after
    the size.
    """
    widths = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if f.dataType.typeName() == "string" else F.lit(8)
        for f in df.schema.fields
    ]
    row_bytes = sum(widths, F.lit(ROW_OVERHEAD_BYTES))
    seen = Observation()
    more = [c.alias(f"extra{k}") for k, c in enumerate(extra)]
    kept = cut_lineage(df.observe(seen, F.count(F.lit(1)).alias("rows"), F.sum(row_bytes.cast("bigint")).alias("bytes"), *more))
    found = seen.get
    return (kept, int(found["rows"]), int(found["bytes"] or 0), *(found[f"extra{k}"] for k in range(len(extra))))


def reliable_cache(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` to the shared folder, then keep that copy cached; return it with its row count.

    For tables read many times by an iterative job (the arcs of a search): every round reads the
    cache, and a lost executor's part is re-read from the checkpoint instead of recomputing the
    table from its sources.
    """
    return persist_now(cut_lineage(df))


def keyed_cache(df: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Checkpoint ``df`` and cache it partitioned by ``key`` and a salt.

    An iterative job joins the result to :func:`over_salts` of a changing table on ``key`` and
    ``SALT``: only the changing table is shuffled.  The salt of frequent keys is drawn from
    ``spread_by``, so that a key with a third of all rows is spread over many partitions.  All other
    keys have salt 0.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = cut_lineage(df)
    # At most 1 / SPREAD_SHARE hashes of keys: all frequent ones and perhaps some others.
    frequent = kept.select(F.xxhash64(key).alias("hash")).stat.freqItems(["hash"], SPREAD_SHARE).first()[0] or []
    drawn = F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int")
    salt = F.when(F.xxhash64(key).isin(frequent), drawn).otherwise(0)
    salted = kept.select("*", salt.alias(SALT, metadata={"key": key, "frequent": frequent}))
    # Joins can use the partitioning of a cache only once it is filled.
    return persist_now(salted.repartition(partitions, key, SALT))[0]


def over_salts(df: DataFrame, cache: DataFrame | None = None) -> DataFrame:
    """Every row of ``df`` once for each salt that its key has in ``cache``, a :func:`keyed_cache`.

    Few keys have more than one, so little more than ``df`` itself is shuffled.  Without ``cache``,
    each row comes once for every possible salt.
    """
    salts = F.sequence(F.lit(0), F.lit(SALTS - 1))
    if cache is not None:
        spread = cache.schema[SALT].metadata
        salts = F.when(F.xxhash64(spread["key"]).isin(spread["frequent"]), salts).otherwise(F.array(F.lit(0)))
    return df.withColumn(SALT, F.explode(salts))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
