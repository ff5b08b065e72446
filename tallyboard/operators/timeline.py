"""Boards over time, from counts with one row per period and id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.periods import Period
from tallyboard.operators.counting import add_counts
from tallyboard.operators.frames import materialize
from tallyboard.operators.lookup import Lookup
from tallyboard.operators.ranking import DEFAULT_K, top_k
from tallyboard.operators.sketch import Sketch, locate

# No hour or day that 64-bit epoch seconds can name is further than 2**LEVELS from the epoch.
LEVELS = 52


def trailing_top_k(
    counts: DataFrame, period: Period, length: int, k: int = DEFAULT_K
) -> DataFrame:
    """For each period with counts, the board of the ``length`` periods that end with it.

    Counts must not be negative. Then a window's last place holds at least the ``k``-th count of
    its last period, and ids with less than that in all periods together are not summed for it.
    """
    counts, per = materialize(counts), [period.column]
    floor = F.max(F.when(F.col("rank") == k, F.col("cnt")).otherwise(0)).alias("floor")
    floors = Lookup(top_k(counts, k, per=per).groupBy(*per).agg(floor))
    # This brings an id's rows together, so its windows are summed without shuffling the copies.
    totalled = counts.withColumn(
        "total", F.sum("cnt").over(Window.partitionBy("event_id"))
    )
    windows = floors.join_hot_keys(_into_windows(totalled, period, length), per)
    return top_k(add_counts(windows.filter("total >= floor"), per), k, per=per)


def trailing_sketch_top_k(
    sketches: Sketch,
    ids: DataFrame,
    period: Period,
    length: int,
    k: int = DEFAULT_K,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Trailing boards by estimate, from one sketch per period and the ids seen in each period.

    ``counts`` are what the sketches were built from, a positive one for each row of ``ids``. With
    them, ids that cannot reach a board are ruled out before they are shuffled.
    """
    start = F.col(period.column)
    active = Lookup((ids if counts is None else counts).select(start).distinct())
    cells = _into_windows(sketches.cells, period, length)
    merged = Sketch.of_cells(
        cells.join(active.hinted(), period.column, "left_semi"),
        sketches.shape,
        sketches.per,
    )
    if counts is not None and k is not None:
        ids = _contending_ids(
            ids, merged, _floors(counts, period, length, k), period, length
        )
    # An id enters each window once, from its last period there.
    next_seen = F.lead(start).over(Window.partitionBy("event_id").orderBy(start))
    windows = _into_windows(ids.withColumn("next_seen", next_seen), period, length)
    entries = windows.filter(F.col("next_seen").isNull() | (start < F.col("next_seen")))
    candidates = active.narrow(entries.drop("next_seen"), period.column)
    boards = top_k(
        merged.estimate_in_groups(candidates), k, by="estimate", per=[period.column]
    )
    return boards.join(active.hinted(), period.column, "left_semi")


def running_top_k(counts: DataFrame, period: Period, k: int = DEFAULT_K) -> DataFrame:
    """For each period with counts, the board of all counts up to its end.

    Carrying every id into every later period would take ids times periods rows. Instead each
    running total is kept once, with the span of periods for which it stands. The spans are cut
    into aligned blocks of 1, 2, 4, ... periods and each block keeps its top ``k``. A period lies
    in one block of each size, so its board is the top of those few. Counts may be negative.
    """
    standings = materialize(_contending_standings(counts, period, k))
    blocks = _with_levels(standings).select(
        "level", F.explode(_covering_blocks()).alias("block"), "event_id", "cnt"
    )
    block_boards = top_k(blocks, k, per=["level", "block"])
    periods = _with_levels(standings.select(period.column, "since").distinct())
    enclosing = periods.withColumn("block", F.expr("shiftright(since, level)"))
    contenders = enclosing.join(block_boards, ["level", "block"])
    return top_k(
        contenders.select(period.column, "event_id", "cnt"), k, per=[period.column]
    )


def with_previous_rank(
    counts: DataFrame, period: Period, k: int = DEFAULT_K
) -> DataFrame:
    """Each period's board with ``prev_rank`` in the period before, and the ``climb`` since.

    An earlier rank may be anywhere, but it is wanted for only ``k`` ids a period. So it is found
    by counting the ids that did at least as well, and no period is ever sorted in full.
    """
    keys = [period.column, "event_id"]
    counts = materialize(counts)
    boards = Lookup(top_k(counts, k, per=[period.column]))
    before = counts.withColumn(period.column, period.shifted(1))
    leaders_before = before.join(boards.hinted(), keys, "left_semi").select(
        period.column,
        F.col("event_id").alias("leader"),
        F.col("cnt").alias("leader_cnt"),
    )
    is_not_behind = (F.col("cnt") > F.col("leader_cnt")) | (
        (F.col("cnt") == F.col("leader_cnt")) & (F.col("event_id") <= F.col("leader"))
    )
    previous_ranks = (
        Lookup(leaders_before)
        .join_hot_keys(before, [period.column])
        .filter(is_not_behind)
        .groupBy(period.column, F.col("leader").alias("event_id"))
        .agg(F.count("*").alias("prev_rank"))
    )
    climb = F.col("prev_rank") - F.col("rank")
    joined = boards.rows.join(previous_ranks, keys, "left")
    return joined.select(*boards.rows.columns, "prev_rank", climb.alias("climb"))


def board_changes(boards: DataFrame, period: Period) -> DataFrame:
    """The places of running boards that changed hands, with their ``prev_event_id``.

    A running board never loses a place, so a rank's previous row is on the previous board. The
    window holds one row per period, however many events and ids there are.
    """
    holder_before = F.lag("event_id").over(
        Window.partitionBy("rank").orderBy(period.column)
    )
    compared = boards.withColumn("prev_event_id", holder_before)
    return compared.filter(~F.col("event_id").eqNullSafe(F.col("prev_event_id")))


def _into_windows(rows: DataFrame, period: Period, length: int) -> DataFrame:
    """Copy each row into the windows that hold its period, named by their last period."""
    if length < 1:
        raise ValueError(f"A window must be at least one period long, not {length}.")
    ends = F.array(*[period.shifted(ahead) for ahead in range(length)])
    return rows.withColumn(period.column, F.explode(ends))


def _floors(counts: DataFrame, period: Period, length: int, k: int) -> Lookup:
    """For each window of at least ``k`` ids, a ``floor`` that the counts of so many ids reach."""
    per = [period.column]
    leaders = add_counts(_into_windows(top_k(counts, k, per=per), period, length), per)
    last_places = top_k(leaders, k, per=per).filter(F.col("rank") == k)
    return Lookup(last_places.select(*per, F.col("cnt").alias("floor")))


def _contending_ids(
    ids: DataFrame, windows: Sketch, floors: Lookup, period: Period, length: int
) -> DataFrame:
    """The rows of ids that may reach the board of a window that holds them.

    No estimate is below its count, so all on a board reach the floor, and so do their cells in the
    sketch's first row. Those are at most ``width`` a period, however many ids there are. If they
    are too many to broadcast, all ids stay.
    """
    cells = windows.cells.filter("depth_row = 0").join(
        floors.hinted(), period.column, "left"
    )
    high = cells.filter(F.col("cnt") >= F.zeroifnull("floor"))
    starts = F.explode(F.array(*[period.shifted(-back) for back in range(length)]))
    wanted = Lookup(high.select(starts.alias(period.column), "bucket").distinct())
    if not wanted.is_small:
        return ids
    placed = locate(ids, windows.shape).withColumn(
        "bucket", F.col(windows.shape.buckets_column)[0]
    )
    contenders = placed.join(wanted.hinted(), [period.column, "bucket"], "left_semi")
    return materialize(contenders.select(ids.columns))


def _contending_standings(counts: DataFrame, period: Period, k: int) -> DataFrame:
    """The running totals that may reach a board, each standing from ``since`` to before ``until``.

    A total cannot fall before the id's next negative count. So among the totals set in one period
    with the same next fall, those outside the top ``k`` stay beaten for as long as they stand.
    """
    history = Window.partitionBy("event_id").orderBy("since")
    standings = counts.withColumn("since", period.number(F.col(period.column))).select(
        period.column,
        "event_id",
        F.sum("cnt")
        .over(history.rowsBetween(Window.unboundedPreceding, 0))
        .alias("cnt"),
        "since",
        F.lead("since", default=2**LEVELS).over(history).alias("until"),
        F.expr("lead(if(cnt < 0, since, null)) ignore nulls")
        .over(history)
        .alias("next_fall"),
    )
    return top_k(standings, k, per=["since", "next_fall"]).drop("rank", "next_fall")


def _with_levels(rows: DataFrame) -> DataFrame:
    """Repeat each row per ``level``, whose blocks are 2**level periods long."""
    return rows.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))


def _covering_blocks() -> Column:
    """The blocks of a level, at most two, that lie within a span while their parents do not."""
    first = -F.expr("shiftright(-since, level)")
    last = F.expr("shiftright(until, level)") - 1
    edges = F.array(F.when(first % 2 != 0, first), F.when(last % 2 == 0, last))
    return F.when(first <= last, F.array_compact(edges))
