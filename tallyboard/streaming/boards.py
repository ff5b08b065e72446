"""Exact leaderboards over an event stream.

The cost of a micro-batch depends on the ids and hours it affects, not on the length of the
stream. All-time totals are kept in Spark's state store, which emits only updated totals. Totals
never decrease, so only the updated ids and the previous leaderboard need to be ranked.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.periods import HOUR, epoch_seconds
from tallyboard.operators.counting import (
    COUNT_SCHEMA,
    sum_counts,
    count_items,
    get_latest_totals,
    pivot_counts,
    with_period,
)
from tallyboard.operators.frames import materialize, union_all
from tallyboard.operators.lookup import Lookup
from tallyboard.operators.ranking import DEFAULT_K, top_k
from tallyboard.operators.timeline import leaderboard_changes, running_top_k
from tallyboard.sources.parts import PART, PartTable
from tallyboard.sources.tables import TOPIC_SCHEMA
from tallyboard.streaming.consumer import Consumer, commit_stateful

BOARD_SCHEMA = f"rank int, {COUNT_SCHEMA}"
HOURLY_BOARDS_SCHEMA = f"{HOUR.column} bigint, {BOARD_SCHEMA}"
CHANGE_SCHEMA = f"{HOURLY_BOARDS_SCHEMA}, prev_event_id string"
HOURLY_RANK_KEY = [HOUR.column, "rank"]


class BoardConsumer(Consumer):
    """A consumer that commits a part to its ``boards`` table after each micro-batch."""

    schema = BOARD_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, k: int = DEFAULT_K) -> None:
        if k < 1:
            raise ValueError(f"A live board needs at least one place, not {k}.")
        super().__init__(spark, folder)
        self.k = k
        # Each part is derived from earlier parts, so all of them must use the same K.
        self.boards = PartTable(spark, f"{folder}/top-{k}", self.schema)

    def _check_length(self, batch_id: int) -> None:
        if batch_id and not self.boards.has(batch_id - 1):
            raise ValueError(f"{self.folder} was started with another K than {self.k}.")


class LiveExactBoard(BoardConsumer):
    """Maintains the exact all-time top K."""

    def read(self) -> DataFrame:
        """Return the leaderboard as of the latest micro-batch."""
        return self.boards.read_latest()

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_items(stream_df)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._check_length(batch_id)
        candidates_df = union_all(
            self.boards.read(batch_id - 1), top_k(batch_df, self.k)
        )
        commit_stateful(
            self.boards, batch_id, top_k(get_latest_totals(candidates_df), self.k)
        )


class HourlyConsumer(BoardConsumer):
    """Saves each micro-batch's hourly ``counts`` and upserts only the affected leaderboards."""

    schema = HOURLY_BOARDS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, k: int = DEFAULT_K) -> None:
        super().__init__(spark, folder, k)
        self.counts = PartTable(
            spark, f"{folder}/counts", f"{HOUR.column} bigint, {COUNT_SCHEMA}"
        )

    def read(self) -> DataFrame:
        """Return the current leaderboard for each hour."""
        return self.boards.read_current(HOUR.column)


class HourlyBoards(HourlyConsumer):
    """Maintains a leaderboard per event-time hour without streaming state.

    Events received ``grace_seconds`` or more after the end of their hour go to ``late_events``.
    Lateness is evaluated per row rather than with a watermark, which a single future-dated event
    would advance past all other events.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = DEFAULT_K,
        grace_seconds: int = 3600,
    ) -> None:
        super().__init__(spark, folder, k)
        self.grace_seconds = grace_seconds
        self.late_events = PartTable(spark, f"{folder}/late", TOPIC_SCHEMA)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_period(stream_df.filter(F.col("event_id").isNotNull()), HOUR)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._check_length(batch_id)
        late_cutoff = epoch_seconds("received_at") - HOUR.seconds - self.grace_seconds
        is_late = F.col(HOUR.column) <= late_cutoff
        self.late_events.commit(batch_id, batch_df.filter(is_late))
        counts_df = count_items(batch_df.filter(~is_late), [HOUR.column])
        self.counts.commit(batch_id, counts_df.sortWithinPartitions(HOUR.column))
        self.boards.commit(
            batch_id, top_k(self._touched_totals(batch_id), self.k, per=[HOUR.column])
        )

    def _touched_totals(self, batch_id: int) -> DataFrame:
        """Return totals for a micro-batch's hours, using the saved leaderboards to prune parts."""
        counts_df = self.counts.read(batch_id)
        hour = F.col(HOUR.column)
        if not batch_id:
            return counts_df
        affected_hours = Lookup(counts_df.select(hour).distinct())
        affected_boards_df = self.boards.read_numbered().join(
            affected_hours.hinted(), HOUR.column, "left_semi"
        )
        parts, min_hour = (
            affected_boards_df.filter(F.col(PART) < batch_id)
            .agg(F.collect_set(PART), F.min(hour))
            .first()
        )
        stored_df = self.counts.read_numbered().filter(
            F.col(PART).isin(parts) & (hour >= F.lit(min_hour))
        )
        prev_counts_df = affected_hours.join_hot_keys(stored_df, [HOUR.column])
        return sum_counts(union_all(counts_df, prev_counts_df), [HOUR.column])


class BoardChangeFeed(HourlyConsumer):
    """Maintains the all-time leaderboard at the end of each arrival hour, and its change ``feed``.

    An hour's changes are appended to the feed once, after a later hour begins; until then they are
    stored in the latest part of ``open_hour``. Late events for a closed hour append rows flagged
    ``revision``. Each replaces the row for its hour and rank, or retracts it if the id is null.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = DEFAULT_K) -> None:
        super().__init__(spark, folder, k)
        self.feed = PartTable(
            spark, f"{folder}/feed", f"{CHANGE_SCHEMA}, revision boolean"
        )
        self.open_hour = PartTable(spark, f"{folder}/open-hour", CHANGE_SCHEMA)

    def changes(self) -> DataFrame:
        """Return the ranks whose id changed in each hour, with their ``prev_event_id``."""
        return union_all(self._published(), self.open_hour.read_latest())

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Union events tagged by arrival hour with their ids' updated totals (null hour)."""
        hour = HOUR.start_of(epoch_seconds("received_at")).alias(HOUR.column)
        events_df = stream_df.select(hour, "event_id").dropna()
        return union_all(count_items(events_df), events_df.withColumn("cnt", F.lit(1)))

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._check_length(batch_id)
        commit_stateful(self.counts, batch_id, sum_counts(batch_df, [HOUR.column]))
        self.boards.commit(
            batch_id, running_top_k(self._affected_counts(batch_id), HOUR, self.k)
        )

        hour = F.col(HOUR.column)
        is_earlier_batch = F.col(PART) < batch_id
        max_hours_df = self.boards.read_numbered().agg(
            F.max(hour), F.max(F.when(is_earlier_batch, hour))
        )
        current_open_hour, prev_open_hour = (
            F.lit(start).cast("bigint") for start in max_hours_df.first()
        )
        changes_df = materialize(leaderboard_changes(self.read(), HOUR))
        updates_df = closed_df = changes_df.filter(hour < current_open_hour)
        if batch_id:
            retractions_df = (
                self._published()
                .select(HOURLY_RANK_KEY)
                .subtract(closed_df.select(HOURLY_RANK_KEY))
            )
            updates_df = union_all(
                closed_df.subtract(self._published()), retractions_df
            )
        self.feed.commit(
            batch_id,
            updates_df.withColumn("revision", (hour < prev_open_hour).eqNullSafe(True)),
        )
        self.open_hour.commit(batch_id, changes_df.filter(hour == current_open_hour))

    def _published(self) -> DataFrame:
        latest_change = F.max_by(
            F.struct("event_id", "cnt", "prev_event_id"), PART
        ).alias("change")
        latest_df = (
            self.feed.read_numbered()
            .groupBy(HOURLY_RANK_KEY)
            .agg(latest_change)
            .select(*HOURLY_RANK_KEY, "change.*")
        )
        return latest_df.filter(F.col("event_id").isNotNull())

    def _affected_counts(self, batch_id: int) -> DataFrame:
        """Return counts from a micro-batch's first hour onward, adding prior totals to that hour.

        Only ids on the preceding leaderboard, or seen since, can appear on a later leaderboard.
        """
        hour = F.col(HOUR.column)
        counts_df = self.counts.read(batch_id)
        if not batch_id or (min_hour := counts_df.agg(F.min(hour)).first()[0]) is None:
            return counts_df.dropna()
        bounds = F.min(F.when(hour >= min_hour, F.col(PART))), F.max(
            F.when(hour < min_hour, hour)
        )
        first_part, prev_hour = self.boards.read_numbered().agg(*bounds).first()
        is_recent = F.col(PART) >= (batch_id if first_part is None else first_part)
        recent_df = self.counts.read_numbered().filter(is_recent)
        affected_df = recent_df.filter(hour >= min_hour)
        pivoted_df = pivot_counts(
            total=get_latest_totals(recent_df.filter(hour.isNull())), since=affected_df
        )
        prev_totals_df = pivoted_df.withColumn(
            "cnt", F.col("total") - F.col("since")
        ).filter("cnt > 0")
        baseline_df = get_latest_totals(
            union_all(prev_totals_df, self.read().filter(hour == F.lit(prev_hour)))
        )
        baseline_with_hour_df = baseline_df.withColumn(HOUR.column, F.lit(min_hour))
        return sum_counts(union_all(baseline_with_hour_df, affected_df), [HOUR.column])
