"""Candidate ids for the approximate leaderboard, cached to avoid recomputation across queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyboard.operators.counting import distinct_ids
from tallyboard.operators.frames import union_all
from tallyboard.operators.lookup import Lookup
from tallyboard.operators.sketch import SketchShape, with_bucket_array
from tallyboard.sources.folders import Queue
from tallyboard.sources.parts import PartTable
from tallyboard.sources.queue import event_files, parse_events

# Cache key for a file's contents. A rewritten file is parsed again.
FILE_VERSION_COLUMNS = ["file_path", "modified_at"]


class CandidateCache:
    """Caches the ids of queued files missing from the ledger, and the hash buckets of every id."""

    def __init__(self, spark: SparkSession, folder: str, shape: SketchShape) -> None:
        self._shape = shape
        files_schema = "file_path string, modified_at timestamp, event_id string"
        self.files = PartTable(spark, f"{folder}/files", files_schema)
        buckets_schema = f"event_id string, {shape.buckets_column} array<bigint>"
        self.buckets = PartTable(
            spark, f"{folder}/{shape.buckets_column}", buckets_schema
        )

    def current(
        self, queue: Queue, ledger_df: DataFrame, *extra_dfs: DataFrame
    ) -> DataFrame:
        """Return the distinct ids in valid queued files and ``extra_dfs``, with their buckets."""
        versions_df = event_files(queue.files).select(FILE_VERSION_COLUMNS)

        def read_parsed_files() -> DataFrame:
            return union_all(
                ledger_df.select(*FILE_VERSION_COLUMNS, "event_id"),
                self.files.read_all(),
            )

        cache_misses = Lookup(
            versions_df.join(
                read_parsed_files().select(FILE_VERSION_COLUMNS).distinct(),
                FILE_VERSION_COLUMNS,
                "left_anti",
            )
        )
        if cache_misses.count:
            self.files.append(parse_events(queue.named(cache_misses)))
        queued_dfs = [
            event_files(read_parsed_files()).join(
                versions_df, FILE_VERSION_COLUMNS, "left_semi"
            )
        ]
        if queue.bulk is not None:
            bulk_paths = Lookup(queue.bulk.select("file_path"))
            queued_dfs.append(bulk_paths.join_hot_keys(ledger_df, ["file_path"]))
        return self._with_buckets(distinct_ids(union_all(*queued_dfs, *extra_dfs)))

    def _with_buckets(self, ids_df: DataFrame) -> DataFrame:
        if not self.buckets.numbers():
            return self.buckets.read(
                self.buckets.append(with_bucket_array(ids_df, self._shape))
            )
        id_lookup = Lookup(ids_df)
        new_ids_df = id_lookup.missing_from(self.buckets.read_all(), "event_id")
        self.buckets.append(with_bucket_array(new_ids_df, self._shape))
        return self.buckets.read_all().join(id_lookup.hinted(), "event_id", "left_semi")
