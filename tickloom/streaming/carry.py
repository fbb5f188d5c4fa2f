"""State persisted between micro-batches.

Spark's per-key state would shuffle all of a product's trades to one task. Services that must scale with a single
high-volume product instead process each micro-batch with ordinary distributed operators, and use this module to
persist intermediate state in the query's checkpoint directory.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from tickloom.schemas import make_schema
from tickloom.session import empty_dataframe
from tickloom.sources.folders import Folder, OwnedFolder
from tickloom.streaming.runner import checkpoint_path

_COMPLETE_MARKER = "_COMPLETE"


class StateStore:
    """Named state tables, snapshotted together after each micro-batch and after each step of a large one."""

    def __init__(self, spark: SparkSession, work_dir: str, **schemas: StructType):
        self._spark, self._schemas = spark, schemas
        self.folder = Folder(spark, checkpoint_path(work_dir)) / "carry"
        self._written: list[OwnedFolder] = []

    def _labels(self, pattern: str) -> list[str]:
        return [
            name.partition("-")[0]
            for name in self.folder.marked(f"{pattern}-*", _COMPLETE_MARKER)
        ]

    def is_done(self, batch_id: int) -> bool:
        """Return whether the batch was fully processed, even if Spark has not committed it."""
        return bool(self._labels(str(batch_id)))

    def next_batch(self) -> int:
        """Return the next batch ID to process, for jobs that assign their own batch IDs."""
        return max(
            (int(label) + 1 for label in self._labels("*") if label.isdigit()),
            default=0,
        )

    def next_step(self, batch_id: int) -> int:
        """Return the next step to process in an incomplete batch."""
        return max(
            (
                int(label.partition(".")[2]) + 1
                for label in self._labels(f"{batch_id}.*")
            ),
            default=0,
        )

    def load(self, batch_id: int, step: int = 0) -> dict[str, DataFrame]:
        """Load the state tables saved by the previous batch or step. The initial state is empty."""
        schema = make_schema(**self._schemas)
        label = f"{batch_id}.{step - 1}" if step else batch_id - 1
        if batch_id == step == 0:
            state_df = empty_dataframe(self._spark, schema)
        elif snapshots := self.folder.marked(f"{label}-*", _COMPLETE_MARKER):
            state_df = self._spark.read.schema(schema).parquet(
                (self.folder / snapshots[0]).path
            )
        else:
            raise FileNotFoundError(
                f"{self.folder.path} lacks the state of batch {label}"
            )
        return {
            name: state_df.filter(col(name).isNotNull()).select(f"{name}.*")
            for name in self._schemas
        }

    def save(self, batch_id: int, step: int | None = None, **tables: DataFrame) -> None:
        """Save all tables in one write, then delete this run's older snapshots, which retries no longer need.

        Omitting ``step`` marks the whole batch as complete.
        """
        state_dfs = [
            tables[name].select(struct(*schema.names).cast(schema).alias(name))
            for name, schema in self._schemas.items()
        ]
        snapshot_dir = OwnedFolder(
            self.folder, f"{batch_id}-" if step is None else f"{batch_id}.{step}-"
        )
        reduce(
            lambda left, right: left.unionByName(right, True), state_dfs
        ).write.parquet(snapshot_dir.path)
        snapshot_dir.mark(_COMPLETE_MARKER)
        while self._written:
            self._written.pop().remove()
        self._written.append(snapshot_dir)


class Journal:
    """An append-only log of keys, written without a shuffle. Retries may produce duplicate keys.

    Each entry has a sequence number, which lets readers skip irrelevant entries.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def add(self, df: DataFrame, sequence_number: int) -> None:
        """Atomically write the keys in ``df`` as a new entry."""
        staging_dir = OwnedFolder(self._folder, "_")
        df.select(*self._schema.names).write.parquet(staging_dir.path)
        staging_dir.move_to(self._folder / f"{sequence_number}.{uuid.uuid4().hex}")

    def read(self, since: float = float("-inf")) -> DataFrame:
        """Read the keys from entries whose sequence number is at least ``since``."""
        names = [
            name
            for name in self._folder.find("*.*")
            if int(name.partition(".")[0]) >= since
        ]
        if not names:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *[f"{self._folder.path}/{name}" for name in names]
        )
