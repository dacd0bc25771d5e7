"""An append-only table with idempotent batch writes."""

from pyspark.sql import DataFrame, SparkSession

from boutbook.scale.joins import anti_join
from boutbook.sources.files import Folder
from boutbook.sources.keyed_table import KeyedTable
from boutbook.sources.tables import write_table


class BatchLog:
    """A Parquet table partitioned by batch id. Replaying a batch overwrites its partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = path

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return Folder(self._spark, self._folder).exists()

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch to its partition and return the stored rows."""
        return write_table(df, self._path(batch_id))

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._spark.read.parquet(self._folder).drop("batch")

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/batch={batch_id}"


class DeduplicatedLog(BatchLog):
    """A batch log deduplicated by ``key``, using a separate index to avoid scanning the log."""

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        super().__init__(spark, path)
        self._key = key
        self._index = KeyedTable(spark, f"{path}_index", [key])

    def write_unseen(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write and return rows whose key is in no earlier batch. ``df`` must be unique by key."""
        # A batch can be overwritten until a later one starts, so defer indexing it until then.
        last_indexed_id = self._index.version()
        for previous_id in range(
            0 if last_indexed_id is None else last_indexed_id + 1, batch_id
        ):
            if Folder(self._spark, self._path(previous_id)).exists():
                reader = self._spark.read.schema(df.select(self._key).schema)
                self._index.upsert(previous_id, reader.parquet(self._path(previous_id)))
        if self._index.version() is not None:
            df = anti_join(df, self._index.read(df), [self._key])
        return self.write(batch_id, df)
