"""Export counter results as JSON files and text ledgers for downstream tools."""

import math
import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.file_names import parse_run_timestamp
from tallyboard.jobs.counters import BatchCounter, QueueCounter, SketchCounter
from tallyboard.operators.lookup import Lookup
from tallyboard.operators.sketch import Sketch
from tallyboard.sources.filesystem import FileSystem
from tallyboard.sources.folders import Folder, read_ledger, read_state_file
from tallyboard.sources.ledgers import distinct_logged_paths
from tallyboard.sources.parts import PartTable
from tallyboard.sources.sketch_files import export_state, load_state

# Each batch file is a single JSON value, so it must fit in one task's memory on read and write.
EXPORTED_FILE_BYTES = 8 << 20


class JsonMirror:
    """Mirrors the state of both counters to a folder, separately from their own tables.

    Updates are idempotent and safe to interrupt at any point. A file name is appended to a text
    ledger only after its event has been exported to the JSON files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.batch_files = f"{folder}/batches"
        self.batch_ledger = f"{folder}/batch_ledger.txt"
        self.sketch_state = f"{folder}/sketch_state.json"
        self.sketch_ledger = f"{folder}/sketch_ledger.txt"
        self._files = FileSystem(spark, folder)

    def update(
        self, batch_counter: BatchCounter, sketch_counter: SketchCounter
    ) -> None:
        """Export everything the counters have committed since the last update."""
        batch_counter.finish()
        if batch_counter.earlier_outputs is not None:
            Folder(self.spark, self.batch_files).add(batch_counter.earlier_outputs)
        export_runs(batch_counter.outputs, self.batch_files)
        self._log(batch_counter, self.batch_ledger)

        sketch_counter.finish()
        if (sketch := sketch_counter.sketch()) and not self._shows(sketch):
            export_state(sketch, self.sketch_state)
        self._log(sketch_counter, self.sketch_ledger)

    def _shows(self, sketch: Sketch) -> bool:
        if not self._files.exists(self.sketch_state):
            return False
        exported = load_state(
            read_state_file(self.spark, self.sketch_state), sketch.shape
        ).cells
        negated = Sketch(exported.withColumn("cnt", -F.col("cnt")), sketch.shape)
        return sketch.merge(negated).cells.isEmpty()

    def _log(self, counter: QueueCounter, ledger: str) -> None:
        paths = distinct_logged_paths(counter.consumed_names().toDF("line_text"))
        if self._files.exists(ledger):
            paths = paths.join(
                distinct_logged_paths(read_ledger(self.spark, ledger)),
                "file_path",
                "anti",
            )
        if (new_paths := Lookup(paths)).count:
            self._files.write_lines(new_paths.rows, ledger, append=True)


def export_runs(
    outputs: PartTable, path: str, file_bytes: int = EXPORTED_FILE_BYTES
) -> None:
    """Export new runs to a folder as ``batch_<epoch seconds>.json``, preserving existing files.

    A run larger than ``file_bytes`` is split into files with consecutive timestamps. File names
    are reserved up front, so an interrupted export resumes without writing duplicates.
    """
    spark = outputs.spark
    folder = Folder(outputs.spark, path)
    reservations = PartTable(
        spark, f"{path}/_reserved", "first_second bigint, files bigint"
    )
    entry = F.to_json(F.struct("event_id", F.col("cnt").alias("count"))).alias("entry")
    last_reserved_run = reservations.last_number()
    for run_id in (
        number for number in outputs.numbers() if number >= last_reserved_run
    ):
        entries = outputs.read(run_id).select(entry)
        if not reservations.has(run_id):
            total_bytes = entries.agg(F.sum(F.octet_length("entry"))).first()[0] or 0
            num_files = math.ceil(total_bytes / file_bytes)
            reservation = spark.range(1).select(
                F.lit(_find_free_timestamp_range(spark, path, num_files)),
                F.lit(num_files),
            )
            reservations.commit(run_id, reservation.toDF(*reservations.schema.names))
        start_ts, num_files = reservations.read(run_id).first()
        file_ts = start_ts + F.pmod(F.xxhash64("entry"), F.lit(num_files))
        file_name = F.format_string("batch_%d.json", file_ts).alias("file_name")
        file_text = F.concat(F.lit("["), F.listagg("entry", ",\n"), F.lit("]")).alias(
            "file_text"
        )
        folder.add(entries.groupBy(file_name).agg(file_text))


def _find_free_timestamp_range(spark: SparkSession, path: str, count: int) -> int:
    """Return the start of the next ``count`` consecutive epoch seconds not used in a file name."""
    start_ts = int(time.time())
    if FileSystem(spark, path).exists(path):
        existing = (
            Folder(spark, path)
            .listing()
            .select(parse_run_timestamp(F.col("file_path")).alias("second"))
        )
        for (file_ts,) in (
            existing.filter(F.col("second") >= start_ts)
            .orderBy("second")
            .toLocalIterator()
        ):
            if file_ts < start_ts + count:
                start_ts = file_ts + 1
    return start_ts
