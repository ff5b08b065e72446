"""Append-only Parquet tables made of numbered, atomically committed partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyboard.operators.frames import empty_frame
from tallyboard.operators.lookup import Lookup
from tallyboard.sources.filesystem import FileSystem

PART = "part"
# Spark's readers would treat a path containing any of these as a glob and match nothing.
GLOB_CHARACTERS = "*?[]{}\\"


class PartTable:
    """A plain Parquet table partitioned by ``part``, the run or increment that wrote the rows.

    Each partition is written to a hidden staging directory, renamed into place and never rewritten.
    Partitions can be read as appends (``read_all``), snapshots (``read_latest``) or upserts
    (``read_current``). Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        split_by: Sequence[str] = (),
    ) -> None:
        if set(path) & set(GLOB_CHARACTERS):
            raise ValueError(
                f"The path of a table must hold none of {GLOB_CHARACTERS}: {path}"
            )
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._split_by = list(split_by)
        self._files = FileSystem(spark, path)

    def part_path(self, part_number: int) -> str:
        """Return the directory of a partition."""
        return f"{self.path}/{PART}={part_number}"

    def has(self, part_number: int) -> bool:
        """Return whether a partition has been committed."""
        return self._files.exists(self.part_path(part_number))

    def numbers(self) -> list[int]:
        """Return all partition numbers in ascending order."""
        dir_names = self._files.names(self.path, f"{PART}=")
        return sorted(int(name.removeprefix(f"{PART}=")) for name in dir_names)

    def last_number(self) -> int:
        """Return the highest partition number, or 0 for a new table."""
        return max(self.numbers(), default=0)

    def commit(self, part_number: int, df: DataFrame) -> None:
        """Write a partition unless it already exists, so that replaying a run is idempotent."""
        if not self.has(part_number):
            self._write(part_number, df)

    def append(self, df: DataFrame) -> int:
        """Write the next partition and return its number. Nothing is committed for empty input."""
        part_number = self.last_number() + 1
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        self._write(
            part_number, observed_df, is_wanted=lambda: observation.get["rows"] > 0
        )
        return part_number

    def read(self, part_number: int) -> DataFrame:
        """Read one partition, or return an empty DataFrame if it does not exist."""
        if not self.has(part_number):
            return empty_frame(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.part_path(part_number))
        return df.select(*self.schema.names) if self._split_by else df

    def read_numbered(self) -> DataFrame:
        """Read all committed partitions, including the ``part`` column."""
        schema = StructType([*self.schema, StructField(PART, LongType())])
        if not self._files.exists(self.path):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def read_all(self) -> DataFrame:
        """Read all committed partitions, without the ``part`` column."""
        return self.read_numbered().drop(PART)

    def read_latest(self) -> DataFrame:
        """Read the latest partition, or return an empty DataFrame if there is none."""
        return self.read(self.last_number())

    def read_current(self, key: str) -> DataFrame:
        """For each ``key`` value, return the rows from the latest partition that contains it."""
        if len(self.numbers()) < 2:
            return self.read_all()
        df = self.read_numbered()
        return get_latest_rows(df, df, key)

    def _write(
        self,
        part_number: int,
        df: DataFrame,
        is_wanted: Callable[[], bool] = lambda: True,
    ) -> None:
        """Write ``df`` to a staging path, then commit it as a partition if ``is_wanted()`` is true."""
        conformed_df = df.select(*self.schema.names).to(self.schema)
        with self._files.staging(self.path) as staging_path:
            conformed_df.write.partitionBy(*self._split_by).parquet(staging_path)
            if is_wanted():
                self._files.move(staging_path, self.part_path(part_number))


def get_latest_rows(df: DataFrame, index: DataFrame, key: str) -> DataFrame:
    """For each ``key`` value, return the rows from its latest partition listed in ``index``."""
    latest_parts = Lookup(index.groupBy(key).agg(F.max(PART).alias(PART)))
    return latest_parts.join_hot_keys(df, [key, PART]).select(*df.drop(PART).columns)
