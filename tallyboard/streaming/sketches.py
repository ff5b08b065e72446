"""Sketches updated incrementally from a stream. Each micro-batch commits a new version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.counting import DEFAULT_WEIGHT, sum_weights
from tallyboard.operators.lookup import Lookup
from tallyboard.operators.ranking import DEFAULT_K, top_k
from tallyboard.operators.sketch import (
    CELL_SCHEMA,
    DEFAULT_SHAPE,
    Sketch,
    SketchShape,
    with_bucket_array,
)
from tallyboard.sources.parts import PartTable
from tallyboard.sources.screening import ValidatedTable, accepted, rejected
from tallyboard.sources.sketch_files import load_state, sum_sketch_files
from tallyboard.sources.sketch_store import SketchStore
from tallyboard.streaming.consumer import Consumer


class StreamSketcher(Consumer):
    """Adds each row to a sketch, weighted by the ``weight`` column if present, otherwise by 1.

    ``earlier_state`` holds at most one JSON state file, which seeds only the first micro-batch.
    Raises ``InvalidSketchState`` if that state is not a matrix matching ``shape``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shape: SketchShape = DEFAULT_SHAPE,
        earlier_state: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.store = SketchStore(spark, f"{folder}/sketch", shape)
        initial_sketch = (
            None if earlier_state is None else load_state(earlier_state, shape)
        )
        self._start = initial_sketch or Sketch.empty(spark, shape)

    def sketch(self) -> Sketch:
        """Return the sketch as of the latest micro-batch."""
        return self.store.read_latest() or self._start

    def _before(self, batch_id: int) -> Sketch:
        return self.store.read(batch_id - 1) if batch_id else self._start

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        weight = (
            F.col("weight") if "weight" in stream_df.columns else F.lit(DEFAULT_WEIGHT)
        )
        return stream_df.select("event_id", weight.alias("weight"))

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.commit(batch_id, self._before(batch_id).add(sum_weights(batch_df)))


class StreamEstimator(StreamSketcher):
    """A sketcher that also stores each distinct id with its buckets, to estimate every id seen."""

    def __init__(
        self, spark: SparkSession, folder: str, shape: SketchShape = DEFAULT_SHAPE
    ) -> None:
        super().__init__(spark, folder, shape)
        schema = f"event_id string, {shape.buckets_column} array<bigint>"
        self.candidates = PartTable(spark, f"{folder}/candidates", schema)

    def estimates(self) -> DataFrame:
        """Return the current ``estimate`` for every id, regardless of when it was last seen."""
        return self.sketch().estimate(self.candidates.read_all())

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_lookup = Lookup(
            with_bucket_array(sum_weights(batch_df), self.store.shape)
        )
        self.store.commit(batch_id, self._before(batch_id).add(counts_lookup.rows))
        self.candidates.commit(
            batch_id, counts_lookup.missing_from(self.candidates.read_all(), "event_id")
        )


class LiveApproximateBoard(StreamEstimator):
    """An estimator that also refreshes a stored leaderboard after each micro-batch.

    Hash collisions can raise the estimate of an id absent from the micro-batch, so all candidates
    are re-estimated. This scans their stored buckets and needs no hashing or shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = DEFAULT_K,
        shape: SketchShape = DEFAULT_SHAPE,
    ) -> None:
        super().__init__(spark, folder, shape)
        self.k = k
        schema = "rank int, event_id string, estimate bigint"
        self.boards = PartTable(spark, f"{folder}/board", schema)

    def board(self) -> DataFrame:
        """Return the leaderboard as of the latest micro-batch."""
        return self.boards.read_latest()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._absorb(batch_df, batch_id)
        self.boards.commit(batch_id, top_k(self.estimates(), self.k, by="estimate"))


class StreamMerger(StreamSketcher):
    """Merges a stream of JSON state files, reporting any that are malformed or the wrong size."""

    def __init__(
        self, spark: SparkSession, folder: str, shape: SketchShape = DEFAULT_SHAPE
    ) -> None:
        super().__init__(spark, folder, shape)
        schema = f"{CELL_SCHEMA}, file_path string"
        self.deliveries = ValidatedTable(spark, f"{folder}/deliveries", schema)

    def refused(self) -> DataFrame:
        """Return the rejected files with their rejection reason."""
        return rejected(self.deliveries.read_all()).select("file_path", "reason")

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("file_path", "file_text")

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        shape = self.store.shape
        if not self.deliveries.has(batch_id):
            self.deliveries.take_in(
                sum_sketch_files(batch_df, shape), "sketch files", batch_id
            )
        batch_sketch = Sketch(
            accepted(self.deliveries.read(batch_id)).drop("file_path"), shape
        )
        self.store.commit(batch_id, self._before(batch_id).merge(batch_sketch))
