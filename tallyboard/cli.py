"""Publish events, run the counters, ask for boards, or run a ready-made query as a job."""

import argparse
import inspect
import json
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.jobs.counters import BatchCounter, SketchCounter
from tallyboard.jobs.exporting import JsonMirror
from tallyboard.jobs.publishing import publish
from tallyboard.jobs.service import DEFAULT_MODE, MODES, BoardService
from tallyboard.operators.counting import DEFAULT_EVENT_TYPE
from tallyboard.operators.ranking import DEFAULT_K
from tallyboard.plans import (
    accuracy,
    approximate,
    boards,
    exact,
    queue,
    saved_sketches,
    streams,
    upkeep,
)
from tallyboard.session import build_session
from tallyboard.sources.filesystem import FileSystem
from tallyboard.sources.folders import (
    read_batch_files,
    read_ledger,
    read_queue,
    read_state_file,
)

QUERY_MODULES = (
    boards,
    queue,
    exact,
    approximate,
    accuracy,
    saved_sketches,
    upkeep,
    streams,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Any output is printed as JSON Lines."""
    options = _build_parser().parse_args(argv)
    options.command(build_session(), options)


def get_available_queries() -> Iterator[Callable[..., DataFrame]]:
    """Yield the functions exposed by the ``query`` command."""
    for module in QUERY_MODULES:
        for _, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__:
                yield function


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyboard", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    publish_parser = subparsers.add_parser(
        "publish", help="add one event per given id to the queue"
    )
    publish_parser.add_argument("event_ids", nargs="+", metavar="ID")
    publish_parser.add_argument(
        "--queue", required=True, help="the folder of JSON events"
    )
    publish_parser.add_argument("--event-type", default=DEFAULT_EVENT_TYPE)
    publish_parser.set_defaults(command=_publish)

    parents = [_build_path_options_parser()]
    count_parser = subparsers.add_parser(
        "count", parents=parents, help="count the new events exactly"
    )
    count_parser.set_defaults(command=_run_counter, exactly=True)
    sketch_parser = subparsers.add_parser(
        "sketch", parents=parents, help="add the new events to the sketch"
    )
    sketch_parser.set_defaults(command=_run_counter, exactly=False)

    board_parser = subparsers.add_parser(
        "board", parents=parents, help="print the top K"
    )
    board_parser.add_argument("--mode", choices=MODES, default=DEFAULT_MODE)
    board_parser.add_argument("-k", type=int, default=DEFAULT_K)
    board_parser.set_defaults(command=_board)

    export_parser = subparsers.add_parser(
        "export", parents=parents, help="write the state as JSON and text"
    )
    export_parser.add_argument(
        "--to", required=True, help="a folder apart from the earlier files"
    )
    export_parser.set_defaults(command=_export)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for query in get_available_queries():
        help_text = query.__doc__.splitlines()[0]
        _add_query_options(
            query_subparsers.add_parser(query.__name__, help=help_text), query
        )
    return parser


def _build_path_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--queue", required=True, help="the folder of JSON events")
    parser.add_argument(
        "--state", required=True, help="the folder where the counters save"
    )
    legacy_group = parser.add_argument_group(
        "files of an earlier installation, which are only read"
    )
    legacy_group.add_argument("--batch-files", help="a folder of batch_*.json outputs")
    legacy_group.add_argument(
        "--batch-ledger", help="a text file naming the events in those outputs"
    )
    legacy_group.add_argument(
        "--sketch-state", help="a JSON state file to continue from"
    )
    legacy_group.add_argument(
        "--sketch-ledger", help="a text file naming the events in that state"
    )
    return parser


def _add_query_options(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(query).parameters
    parser.description = query.__doc__
    parser.add_argument("--tables", required=True, help="the folder of input tables")
    parser.add_argument(
        "--result", required=True, help="a new folder for the result, as Parquet"
    )
    if "k" in parameters:
        parser.add_argument("-k", type=int, default=parameters["k"].default)
    if "output" in parameters:
        parser.add_argument(
            "--output", help="where the query saves, and continues from next time"
        )
    parser.set_defaults(command=_query, query=query)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    ids_df = spark.tvf.explode(F.lit(options.event_ids)).toDF("event_id")
    _print_json_rows(
        publish(
            ids_df.withColumn("event_type", F.lit(options.event_type)), options.queue
        )
    )


def _run_counter(spark: SparkSession, options: argparse.Namespace) -> None:
    if not FileSystem(spark, options.queue).exists(options.queue):
        raise FileNotFoundError(f"There is no queue folder at {options.queue}.")
    service = _create_service(spark, options)
    counter = service.batch_counter if options.exactly else service.sketch_counter
    result = counter.run(service.read_queue())
    print(json.dumps({"counted": result.accepted, "rejected": result.rejected}))


def _board(spark: SparkSession, options: argparse.Namespace) -> None:
    _print_json_rows(
        _create_service(spark, options).top(options.mode, options.k).orderBy("rank")
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    service = _create_service(spark, options)
    JsonMirror(spark, options.to).update(service.batch_counter, service.sketch_counter)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query_kwargs = {
        name: value for name, value in vars(options).items() if name in ("k", "output")
    }
    options.query(spark, options.tables, **query_kwargs).write.parquet(options.result)


def _create_service(spark: SparkSession, options: argparse.Namespace) -> BoardService:
    def read_optional(
        reader: Callable[..., DataFrame], path: str | None
    ) -> DataFrame | None:
        return reader(spark, path) if path else None

    return BoardService(
        lambda: read_queue(spark, options.queue, bulk=True),
        BatchCounter(
            spark,
            f"{options.state}/batch",
            read_optional(read_ledger, options.batch_ledger),
            read_optional(read_batch_files, options.batch_files),
        ),
        SketchCounter(
            spark,
            f"{options.state}/sketch",
            read_optional(read_ledger, options.sketch_ledger),
            read_optional(read_state_file, options.sketch_state),
        ),
    )


def _print_json_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict(), ensure_ascii=False))
