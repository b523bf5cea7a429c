"""Streaming building blocks: table streams and a keyed output table.

Sources are folders (or exact-name globs) of Parquet files that arrive over
time; each stream reads its files in arrival order and remembers which it has
read in its checkpoint.

``KeyedTable`` is the output of an aggregating stream. Each micro-batch
writes the groups it changed, with their full new values, into an
``epoch=<id>-<attempt>`` folder. Readers take one finished attempt of each
epoch, so a batch replayed after a restart counts once and an unfinished write
never. They see, per key, the row of the latest epoch (merge on read).
``compact`` folds the epochs written so far into a snapshot that later reads
start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casecost.schemas import SCHEMAS
from casecost.sources.tables import conform
from casecost.sources.workspace import completed, is_file, numbered

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless the
    session already chose a state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def table_stream_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Path a stream of table ``name`` reads: its folder, or a glob that
    matches exactly its single stored file."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    if is_file(spark, path):
        return path[:-1] + "[t]"
    return path


def read_table_stream(spark: SparkSession, source_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one source table with its declared schema.

    Files that are there already are checked first: a missing column or an
    unreadable type stops the stream before it starts.
    """
    path = table_stream_path(spark, source_dir, name)
    stored = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    conform(stored, SCHEMAS[name], name)
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(r.parquet(path), SCHEMAS[name], name)


class KeyedTable:
    """A table keyed by ``key``, upserted by micro-batches (see module doc)."""

    def __init__(self, spark: SparkSession, root: str, key: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        if int(epoch_id) not in self._epochs():
            batch.write.parquet(numbered(self.root, "epoch=", int(epoch_id)))

    def _epochs(self) -> dict[int, str]:
        return completed(self.spark, self.root, "epoch=")

    def _snapshots(self) -> dict[int, str]:
        return completed(self.spark, f"{self.root}/_snapshots", "through=")

    def last_epoch(self) -> int:
        return max(self._epochs(), default=-1)

    def _written(self, after: int) -> DataFrame | None:
        """What the epochs after ``after`` wrote, each row with its ``epoch``."""
        later = [f"{self.root}/{name}" for e, name in self._epochs().items() if e > after]
        if not later:
            return None
        rows = self.spark.read.option("basePath", self.root).parquet(*later)
        return rows.withColumn("epoch", F.substring(F.col("epoch").cast("string"), 1, 12).cast("long"))

    def rows_after(self, epoch: int) -> DataFrame | None:
        """Rows written by the epochs after ``epoch`` (the groups they changed)."""
        rows = self._written(epoch)
        return rows.drop("epoch") if rows is not None else None

    def read(self) -> DataFrame | None:
        """Latest row per key: the newest snapshot plus the epochs after it."""
        snaps = self._snapshots()
        through = max(snaps, default=-1)
        df = self._written(through)
        if snaps:
            base = self.spark.read.parquet(f"{self.root}/_snapshots/{snaps[through]}").withColumn("epoch", F.lit(through).cast("long"))
            df = base if df is None else base.unionByName(df)
        if df is None:
            return None
        latest = Window.partitionBy(*[F.col(k) for k in self.key]).orderBy(F.col("epoch").desc())
        return (
            df.withColumn("_rank", F.row_number().over(latest))
            .filter(F.col("_rank") == 1)
            .drop("_rank", "epoch")
        )

    def compact_after(self, epochs: int = 20) -> None:
        """Compact once more than ``epochs`` epochs follow the latest snapshot."""
        through = max(self._snapshots(), default=-1)
        if sum(1 for e in self._epochs() if e > through) > epochs:
            self.compact()

    def compact(self) -> None:
        """Fold everything up to the latest epoch into a snapshot, so later
        reads start from it instead of every epoch ever written."""
        last = self.last_epoch()
        if last > max(self._snapshots(), default=-1):
            self.read().write.parquet(numbered(f"{self.root}/_snapshots", "through=", last))
