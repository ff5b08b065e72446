"""Streaming service that maintains the exact and approximate leaderboards from queue files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.jobs.service import APPROXIMATE, LEADERBOARDS_SCHEMA, EXACT
from tallyboard.jobs.upserts import RunningTotals
from tallyboard.operators.counting import count_items, get_latest_totals
from tallyboard.operators.frames import union_all
from tallyboard.operators.lookup import Lookup
from tallyboard.operators.ranking import DEFAULT_K, top_k
from tallyboard.operators.sketch import Sketch, with_bucket_array
from tallyboard.sources.batch_files import stored_totals
from tallyboard.sources.ledgers import build_consumer_flags
from tallyboard.sources.parts import PartTable
from tallyboard.sources.screening import accepted
from tallyboard.sources.sketch_files import load_state
from tallyboard.sources.sketch_store import SketchStore
from tallyboard.streaming.ingest import QueueIngest

LOGGED_SCHEMA = "file_path string, in_batch boolean, in_sketch boolean"


class LiveService(QueueIngest):
    """Ingests queue files and saves counts, sketch, candidates and leaderboards per micro-batch.

    Part 0 of those tables holds the bootstrapped state; part N + 1 belongs to micro-batch N.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = DEFAULT_K) -> None:
        super().__init__(spark, f"{folder}/ingest")
        self.k = k
        self.totals = RunningTotals(spark, f"{folder}/totals")
        self.store = SketchStore(spark, f"{folder}/sketch")
        candidate_schema = (
            f"event_id string, {self.store.shape.buckets_column} array<bigint>"
        )
        self.candidates = PartTable(spark, f"{folder}/candidates", candidate_schema)
        self.logged = PartTable(spark, f"{folder}/logged", LOGGED_SCHEMA)
        self.boards = PartTable(spark, f"{folder}/top-{k}", LEADERBOARDS_SCHEMA)

    def take_over(
        self,
        batch_files_df: DataFrame,
        state_df: DataFrame,
        ledgers: Mapping[str, DataFrame],
    ) -> None:
        """Bootstrap from stored outputs and the ``batch`` and ``sketch`` ledgers.

        Call this before starting the stream. Later calls are no-ops.
        """
        if self.logged.has(0):
            return
        if sketch := load_state(state_df):
            self.store.commit(0, sketch)
        self.totals.load(stored_totals(batch_files_df))
        self.boards.commit(0, self._exact_board(0))
        self.logged.commit(0, build_consumer_flags(ledgers))

    def read(self) -> DataFrame:
        """Return both leaderboards as of the latest micro-batch: board_mode, rank, event_id, cnt."""
        return self.boards.read_latest()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.boards.has(batch_id) or self.boards.has(batch_id + 2):
            raise ValueError(
                f"{self.boards.path} was not taken over, or is of another stream."
            )
        super()._absorb(batch_df, batch_id)
        events_lookup = Lookup(
            accepted(self.files.read(batch_id)).select("file_path", "event_id")
        )
        ledger_flags_df = events_lookup.narrow(self.logged.read(0), "file_path")
        flagged_df = events_lookup.rows.join(
            ledger_flags_df, "file_path", "left"
        ).fillna(False)
        self.totals.upsert(
            batch_id + 1, count_items(flagged_df.filter(~F.col("in_batch")))
        )
        self._sketch(batch_id + 1, flagged_df)
        board_dfs = [self._exact_board(batch_id + 1)]
        if sketch := self.store.read_latest():
            estimates_df = sketch.estimate(self.candidates.read_all()).toDF(
                "event_id", "cnt"
            )
            board_dfs.append(
                top_k(estimates_df, self.k).withColumn("board_mode", F.lit(APPROXIMATE))
            )
        self.boards.commit(batch_id + 1, union_all(*board_dfs))

    def _sketch(self, part_number: int, events_df: DataFrame) -> None:
        counts_df = events_df.groupBy("event_id").agg(
            F.count_if(~F.col("in_sketch")).alias("cnt")
        )
        counts_lookup = Lookup(with_bucket_array(counts_df, self.store.shape))
        if not counts_lookup.rows.filter("cnt > 0").isEmpty():
            prev_sketch = self.store.read_latest() or Sketch.empty(
                events_df.sparkSession
            )
            self.store.commit(part_number, prev_sketch.add(counts_lookup.rows))
        self.candidates.commit(
            part_number,
            counts_lookup.missing_from(self.candidates.read_all(), "event_id"),
        )

    def _exact_board(self, part_number: int) -> DataFrame:
        """Rank only the previous leaderboard and the updated ids, since totals never decrease."""
        prev_board_df = self.boards.read(part_number - 1).filter(
            F.col("board_mode") == EXACT
        )
        top_updated_df = top_k(
            self.totals.parts.read(part_number).select("event_id", "cnt"), self.k
        )
        board_df = top_k(
            get_latest_totals(union_all(prev_board_df, top_updated_df)), self.k
        )
        return board_df.withColumn("board_mode", F.lit(EXACT))
