"""Checking stored inputs without changing them, so that damage does not go unnoticed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.file_names import is_batch_file
from tallyboard.jobs.service import APPROXIMATE, EXACT
from tallyboard.operators.frames import materialize, union_all
from tallyboard.sources.batch_files import (
    ENTRY_REJECT_REASONS,
    FILE_REJECT_REASONS,
    parse_entries,
)
from tallyboard.sources.parts import PartTable
from tallyboard.sources.queue import event_files, parse_events
from tallyboard.sources.screening import materialize_and_report_rejects
from tallyboard.sources.sketch_files import InvalidSketchState, load_state


def validate_batch_files(files: DataFrame, quarantine: str) -> DataFrame:
    """Each file's ``status``, its good and bad entries, and the ``total`` of the good ones.

    The statuses are ``ignored``, ``bad_json`` and ``not_array``, which have no numbers,
    ``bad_entries`` and ``ok``. Damaged files are added to the table ``files`` in ``quarantine``,
    and bad entries with their position from 0 to ``entries``, unless they are there already.
    """
    reason = F.col("reason")
    is_bad_entry = reason.isin(*ENTRY_REJECT_REASONS)
    position = F.when(is_bad_entry, F.col("position")).alias("position")
    groups = parse_entries(files).groupBy("file_name", "reason", position)
    found = materialize(
        groups.agg(F.count("*").alias("entries"), F.sum("cnt").alias("cnt"))
    )
    damage = F.max(F.when(reason.isin(*FILE_REJECT_REASONS), reason))

    def total(column: str, condition: Column) -> Column:
        return F.when(
            damage.isNull(), F.sum(F.when(condition, F.col(column)).otherwise(0))
        )

    checked = found.groupBy("file_name").agg(
        F.coalesce(
            damage, F.max(F.when(is_bad_entry, "bad_entries")), F.lit("ok")
        ).alias("status"),
        total("entries", reason.isNull()).alias("good_entries"),
        total("entries", is_bad_entry).alias("bad_entries"),
        total("cnt", reason.isNull()).alias("total"),
    )
    _append_new_rows(
        checked.filter("status != 'ok'").select("file_name", "status"),
        f"{quarantine}/files",
    )
    _append_new_rows(
        found.filter(is_bad_entry).drop("entries", "cnt"), f"{quarantine}/entries"
    )
    ignored = files.filter(~is_batch_file(F.col("file_name")))
    return union_all(
        checked, ignored.select("file_name", F.lit("ignored").alias("status"))
    )


def diagnose_exact(batch_files: DataFrame) -> DataFrame:
    """One row that says whether the batch outputs can give a board. Damaged files are reported."""
    reason = F.when(F.col("reason").isin(*FILE_REJECT_REASONS), F.col("reason"))
    event_id = F.when(F.col("reason").isNull(), F.col("event_id"))
    is_first = (F.zeroifnull("position") == 0).cast("int")
    entries = parse_entries(batch_files).select("file_name", event_id, reason, is_first)
    return _summarize_diagnosis(
        EXACT, entries, F.when(F.col("files") == 0, "no_batch_files")
    )


def diagnose_approximate(
    queue: DataFrame, logged: DataFrame, state: DataFrame
) -> DataFrame:
    """The same for the saved sketch and the files that are ``logged`` and still queued."""
    try:
        cause = None if load_state(state) else "no_state"
    except InvalidSketchState:
        cause = "bad_state"
    parsed = parse_events(event_files(queue)).select(
        "file_path", "event_id", "reason", F.lit(1)
    )
    events = parsed.join(logged, "file_path")
    return _summarize_diagnosis(APPROXIMATE, events, F.lit(cause).cast("string"))


def _summarize_diagnosis(mode: str, rows: DataFrame, cause: Column) -> DataFrame:
    """Sum up rows of a file's name, an id in it, its damage, and 1 for its first row."""
    damaged = F.when(F.col("reason").isNotNull(), F.col("file_name")).alias("file_name")
    named = rows.toDF("file_name", "event_id", "reason", "files")
    groups = named.groupBy(damaged, "event_id", "reason")
    summed = materialize_and_report_rejects(
        groups.agg(F.sum("files").alias("files")), f"files of the {mode} board"
    ).agg(
        F.coalesce(F.sum("files"), F.lit(0)).alias("files"),
        F.count("reason").alias("bad_files"),
        F.count("event_id").alias("ids"),
    )
    otherwise = F.when(F.col("ids") == 0, "no_ids").when(
        F.col("bad_files") > 0, "damaged_files"
    )
    status = F.coalesce(cause, otherwise, F.lit("ok")).alias("status")
    return summed.select(F.lit(mode).alias("board_mode"), status, "*")


def _append_new_rows(rows: DataFrame, path: str) -> None:
    table = PartTable(rows.sparkSession, path, rows.schema.toNullable())
    table.append(rows.join(table.read_all(), rows.columns, "left_anti"))
