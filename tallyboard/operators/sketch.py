"""Count-Min sketch (Cormode and Muthukrishnan, 2005), stored as a table of non-zero cells.

Each id hashes to one bucket in each of ``depth`` rows. Its count is added to all of them, and its
estimate is their minimum. For non-negative counts that sum to N, the sketch never underestimates,
and with probability 1 - e^-depth it overestimates by at most e * N / width.

Hashing is far more expensive than counting. Because sketches are linear, they are always built
from pre-aggregated counts per id rather than raw events.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.hashing import HASH_FAMILIES, MAX_WIDTH
from tallyboard.operators.frames import (
    empty_frame,
    materialize,
    repartition_if_small,
    union_all,
)
from tallyboard.operators.lookup import Lookup

CELL_SCHEMA = "depth_row int, bucket bigint, cnt bigint"
# Sketches up to this size can be stored as a dense array in a single row.
MAX_DENSE_CELLS = 1 << 16


@dataclass(frozen=True)
class SketchShape:
    """The dimensions and hash family of a sketch. The defaults match JSON state files."""

    width: int = 1000
    depth: int = 5
    hashing: str = "sha256"

    def __post_init__(self) -> None:
        if not 1 <= self.width <= MAX_WIDTH:
            raise ValueError(
                f"The width must lie from 1 to {MAX_WIDTH}, not {self.width}."
            )
        if self.depth < 1:
            raise ValueError(f"The depth must be at least 1, not {self.depth}.")
        if self.hashing not in HASH_FAMILIES:
            raise ValueError(f"The hashing must be one of {sorted(HASH_FAMILIES)}.")

    @classmethod
    def for_error(cls, error: float, confidence: float) -> "SketchShape":
        """Return a shape that overestimates by at most ``error`` times the total event count.

        The bound holds for each id with probability ``confidence``.
        """
        if not (0 < error < 1 and 0 < confidence < 1):
            raise ValueError(
                "The error and the confidence must lie strictly between 0 and 1."
            )
        return cls(
            math.ceil(math.e / error), math.ceil(-math.log1p(-confidence)), "xxhash64"
        )

    @property
    def buckets_column(self) -> str:
        """The bucket array column name, unique per shape so that other shapes cannot reuse it."""
        return f"buckets_{self.hashing}_{self.depth}x{self.width}"


DEFAULT_SHAPE = SketchShape()


def with_bucket_array(ids: DataFrame, shape: SketchShape = DEFAULT_SHAPE) -> DataFrame:
    """Add the bucket array for each ``event_id``, unless the column already exists."""
    if shape.buckets_column in ids.columns:
        return ids
    hash_fn = HASH_FAMILIES[shape.hashing]
    buckets = F.array(
        *[hash_fn("event_id", row, shape.width) for row in range(shape.depth)]
    )
    partitioned = repartition_if_small(ids) if shape.hashing == "sha256" else ids
    return partitioned.withColumn(shape.buckets_column, buckets)


def explode_buckets(ids: DataFrame, shape: SketchShape = DEFAULT_SHAPE) -> DataFrame:
    """Explode each input row into one row per ``depth_row``, with the id's ``bucket``."""
    positions = F.posexplode_outer(shape.buckets_column).alias("depth_row", "bucket")
    return (
        with_bucket_array(ids, shape).select("*", positions).drop(shape.buckets_column)
    )


@dataclass(frozen=True)
class Sketch:
    """A Count-Min sketch, or one sketch per group when ``per`` names columns of ``cells``."""

    cells: DataFrame
    shape: SketchShape = DEFAULT_SHAPE
    per: tuple[str, ...] = ()

    @classmethod
    def empty(cls, spark: SparkSession, shape: SketchShape = DEFAULT_SHAPE) -> "Sketch":
        """Create a sketch whose cells are all zero."""
        return cls(empty_frame(spark, CELL_SCHEMA), shape)

    @classmethod
    def of_counts(
        cls,
        counts: DataFrame,
        shape: SketchShape = DEFAULT_SHAPE,
        per: Sequence[str] = (),
    ) -> "Sketch":
        """Build a sketch from rows of ``event_id`` and ``cnt``."""
        return cls.of_cells(explode_buckets(counts, shape), shape, per)

    @classmethod
    def of_cells(
        cls,
        cells: DataFrame,
        shape: SketchShape = DEFAULT_SHAPE,
        per: Sequence[str] = (),
    ) -> "Sketch":
        """Build a sketch by summing ``cnt`` per ``depth_row`` and ``bucket``."""
        sums = cells.groupBy(*per, "depth_row", "bucket").agg(F.sum("cnt").alias("cnt"))
        return cls(sums.filter(F.col("cnt") != 0), shape, tuple(per))

    def merge(self, *others: "Sketch") -> "Sketch":
        """Merge this sketch with others of the same shape and grouping columns."""
        for other in others:
            if (other.shape, other.per) != (self.shape, self.per):
                raise ValueError(
                    f"Cannot merge {other.shape} per {other.per} into {self.shape} per {self.per}."
                )
        cells = union_all(self.cells, *[other.cells for other in others])
        return Sketch.of_cells(cells, self.shape, self.per)

    def add(self, counts: DataFrame) -> "Sketch":
        """Return a new sketch with the given rows of ``event_id`` and ``cnt`` added."""
        increments = explode_buckets(counts, self.shape).select(*self.cells.columns)
        return Sketch.of_cells(self.cells.unionByName(increments), self.shape, self.per)

    def probe(self, ids: DataFrame) -> DataFrame:
        """Add a ``cells`` array with the id's cell value in each row of its group's sketch.

        Joining once per sketch row avoids regrouping by id, and all joins reuse one broadcast.
        If the cells are too large to broadcast they are shuffled, and even a skewed group is
        spread over ``width`` join keys.
        """
        width = self.shape.width
        buckets_col = self.shape.buckets_column
        indexed = self.cells.select(
            *self.per, F.expr(f"depth_row * {width}L + bucket"), "cnt"
        )
        cells = Lookup(indexed).hinted()
        joined = with_bucket_array(ids, self.shape)
        depth_rows = range(self.shape.depth)
        for row in depth_rows:
            aliases = {name: f"_{name}_{row}" for name in self.per}
            same_group = [
                F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
            ]
            same_cell = F.expr(f"{buckets_col}[{row}] + {row * width} = _address_{row}")
            aliased_cells = cells.toDF(
                *aliases.values(), f"_address_{row}", f"_cell_{row}"
            )
            joined = joined.join(aliased_cells, [same_cell, *same_group], "left")
        values = F.array(*[F.zeroifnull(f"_cell_{row}") for row in depth_rows]).alias(
            "cells"
        )
        return joined.select(
            *[name for name in ids.columns if name != buckets_col], values
        )

    def estimate(self, ids: DataFrame) -> DataFrame:
        """Add an ``estimate`` for each id, including ids never added to the sketch."""
        return (
            self.probe(ids).withColumn("estimate", F.array_min("cells")).drop("cells")
        )

    def estimate_in_groups(self, ids: DataFrame) -> DataFrame:
        """Compute ``estimate`` for many small sketches, storing each as a dense array.

        Uses a single join regardless of the number of sketches, salting any skewed groups.
        """
        width = self.shape.width
        depth = self.shape.depth
        buckets_col = self.shape.buckets_column
        if not self.per or width * depth > MAX_DENSE_CELLS:
            return self.estimate(ids)
        cell = F.expr(f"struct(int(depth_row * {width} + bucket) as address, cnt)")
        sorted_cells = F.sort_array(F.collect_list(cell)).alias("cells")
        sparse = self.cells.groupBy(*self.per).agg(sorted_cells)
        gap = "cell.address - coalesce(get(cells, i - 1).address, -1) - 1"
        padded = f"transform(cells, (cell, i) -> array_append(array_repeat(0L, {gap}), cell.cnt))"
        dense = Lookup(
            sparse.select(*self.per, F.flatten(F.expr(padded)).alias("_cells"))
        )
        joined = dense.join_hot_keys(
            with_bucket_array(ids, self.shape), self.per, "left"
        )
        values = [
            F.expr(f"get(_cells, int({buckets_col}[{r}]) + {r * width})")
            for r in range(depth)
        ]
        estimate = F.array_min(F.array(*map(F.zeroifnull, values)))
        return joined.withColumn("estimate", estimate).drop("_cells", buckets_col)


def estimate_counts(
    counts: DataFrame, shape: SketchShape = DEFAULT_SHAPE, per: Sequence[str] = ()
) -> DataFrame:
    """Build a sketch of ``counts`` and add each id's ``estimate``, reading and hashing once."""
    hashed_counts = materialize(with_bucket_array(counts, shape))
    return Sketch.of_counts(hashed_counts, shape, per).estimate(hashed_counts)
