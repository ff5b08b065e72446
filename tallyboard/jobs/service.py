"""The top-K service: answers from the saved batch outputs or from the refreshed sketch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.jobs.counters import BatchCounter, SketchCounter
from tallyboard.jobs.upserts import EventIdRegistry
from tallyboard.operators.counting import distinct_ids, pivot_counts
from tallyboard.operators.frames import empty_frame, materialize, union_all
from tallyboard.operators.lookup import Lookup
from tallyboard.operators.ranking import DEFAULT_K, MAX_PRESELECTED_K, top_k
from tallyboard.operators.sketch import Sketch, estimate_counts
from tallyboard.sources.folders import Queue
from tallyboard.sources.screening import quarantine_invalid_rows

EXACT, APPROXIMATE = "exact", "approximate"
MODES = (APPROXIMATE, EXACT)
DEFAULT_MODE = APPROXIMATE

LEADERBOARDS_SCHEMA = "board_mode string, rank int, event_id string, cnt bigint"


def rank_candidates(
    sketch: Sketch | None, candidates: DataFrame, k: int | None = DEFAULT_K
) -> DataFrame:
    """The ``event_id`` values with the highest estimates; none if no sketch is saved."""
    return _rank_ids(sketch, distinct_ids(candidates), k)


def refresh_and_rank(
    counter: SketchCounter,
    queue: Queue,
    k: int | None = DEFAULT_K,
    registry: EventIdRegistry | None = None,
) -> DataFrame:
    """Run the sketch counter, then rank the ids of all valid files that are still queued.

    With a ``registry``, its ids rank as well, so an id outlasts the archiving of its files. A
    repeated call parses no file that it has seen, and hashes no id that it knows.
    """
    counter.run(queue)
    registered = [registry.read()] if registry else []
    ids = counter.candidates.current(queue, counter.ledger.read_all(), *registered)
    return _rank_ids(counter.sketch(), ids, k)


def rank_with_recent(
    stored: DataFrame, recent: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """The ids with the highest ``total`` of exact ``stored`` counts and sketched ``recent`` ones.

    Only ids that have a recent count are estimated, so collisions lift no other id.
    """
    estimates = estimate_counts(recent).withColumn("cnt", F.col("estimate"))
    both = pivot_counts(stored_cnt=stored, recent_cnt=estimates)
    return top_k(
        both.withColumn("total", F.col("stored_cnt") + F.col("recent_cnt")),
        k,
        by="total",
    )


@dataclass(frozen=True)
class BoardService:
    """One entry point for both kinds of board. ``read_queue`` lists the queue as it is now."""

    read_queue: Callable[[], Queue]
    batch_counter: BatchCounter
    sketch_counter: SketchCounter
    registry: EventIdRegistry | None = None

    def top(self, mode: str = DEFAULT_MODE, k: int | None = DEFAULT_K) -> DataFrame:
        """The board of one mode: board_mode, rank, event_id and cnt.

        The approximate mode first brings the sketch up to date. The exact mode starts no run, so
        it is as recent as the last batch output. Without any input the board is empty.
        """
        if mode == EXACT:
            board = top_k(self.batch_counter.totals(), k)
        elif mode == APPROXIMATE:
            estimated = refresh_and_rank(
                self.sketch_counter, self.read_queue(), k, self.registry
            )
            board = estimated.withColumnRenamed("estimate", "cnt")
        else:
            raise ValueError(f"The mode must be one of {MODES}, not {mode!r}.")
        return board.select(F.lit(mode).alias("board_mode"), "*")

    def serve(self, requests: DataFrame) -> DataFrame:
        """Answer rows of request_id, board_mode and k, and report those with an unknown mode.

        Null stands for the default mode or K. Each mode's board is computed once, as long as its
        longest request needs it, and every request takes its first ``k`` rows.
        """
        complete = requests.fillna({"board_mode": DEFAULT_MODE, "k": DEFAULT_K})
        reason = F.when(~F.col("board_mode").isin(*MODES), "unknown_mode")
        wanted = quarantine_invalid_rows(
            complete.withColumn("reason", reason), "board requests"
        ).filter("k >= 1")
        lengths = [F.when(F.col("board_mode") == mode, F.col("k")) for mode in MODES]
        longest = wanted.agg(*map(F.max, lengths)).first()
        boards = union_all(
            empty_frame(requests.sparkSession, LEADERBOARDS_SCHEMA),
            *[self.top(mode, k) for mode, k in zip(MODES, longest, strict=True) if k],
        )
        return _top_k_per_request(boards, wanted).select("request_id", *boards.columns)


def _rank_ids(sketch: Sketch | None, ids: DataFrame, k: int | None) -> DataFrame:
    if sketch is None:
        sketch = Sketch.empty(ids.sparkSession)
        ids = ids.select("event_id").limit(0)
    estimates = sketch.estimate(ids)
    if k is None or k > MAX_PRESELECTED_K:
        # Sorting a long board reads its input twice, which would hash every id twice.
        estimates = materialize(estimates)
    return top_k(estimates, k, by="estimate")


def _top_k_per_request(boards: DataFrame, requests: DataFrame) -> DataFrame:
    """Give each request the first ``k`` rows of its board.

    They meet by tiers of 1, 2, 4, ... ranks, so a request sees fewer than 2 * k rows however
    long the board is.
    """
    tiers = requests.withColumn(
        "tier", F.explode(F.sequence(F.lit(1), _rank_bucket("k")))
    )
    tiered = boards.withColumn("tier", _rank_bucket("rank"))
    return (
        Lookup(tiers).join_hot_keys(tiered, ["board_mode", "tier"]).filter("rank <= k")
    )


def _rank_bucket(rank: str) -> Column:
    return F.length(F.bin(rank))
