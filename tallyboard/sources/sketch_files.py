"""Read and write sketches as JSON state files: a top-level array of rows of integer cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.strict_json import evaluate_once
from tallyboard.operators.sketch import DEFAULT_SHAPE, Sketch, SketchShape
from tallyboard.sources.filesystem import FileSystem
from tallyboard.sources.screening import quarantine_invalid_rows

# Match only the structure of a matrix. This rejects other value types and trailing content;
# the JSON parser validates number syntax and range.
_SPACE = r"[ \t\r\n]*+"
_ROW = rf"{_SPACE}\[[-0-9, \t\r\n]*+\]{_SPACE}"
MATRIX_PATTERN = rf"\A{_SPACE}\[{_ROW}(?:,{_ROW})*+\]{_SPACE}\z"

CELLS_PER_LINE = 100_000


class InvalidSketchState(ValueError):
    """Raised when a saved state is not a sketch with the expected dimensions."""


def parse_matrices(files_df: DataFrame) -> DataFrame:
    """Replace ``file_text`` with matrix, depth and width columns, all null if it is invalid.

    A valid matrix has one or more non-empty, equal-length rows of 64-bit integers.
    """
    text, rows = F.col("file_text"), F.col("rows")
    parsed = F.when(
        text.rlike(MATRIX_PATTERN), F.from_json(text, "array<array<bigint>>")
    )
    width = F.size(F.get(rows, 0))
    is_matrix = (width > 0) & F.forall(rows, lambda row: F.size(row) == width)
    matrix_cols = {
        "matrix": F.when(is_matrix, rows),
        "depth": F.when(is_matrix, F.size(rows)),
        "width": F.when(is_matrix, width),
    }
    return (
        files_df.withColumn("rows", evaluate_once(parsed))
        .withColumns(matrix_cols)
        .drop("file_text", "rows")
    )


def matrix_cells(matrices_df: DataFrame) -> DataFrame:
    """Explode ``matrix`` into one row per cell; a null matrix yields one row of nulls."""
    rows_df = matrices_df.select(
        "*", F.posexplode_outer("matrix").alias("depth_row", "cells")
    )
    cells_df = rows_df.select("*", F.posexplode_outer("cells").alias("bucket", "cnt"))
    return cells_df.drop("matrix", "cells").withColumn(
        "bucket", F.col("bucket").cast("bigint")
    )


def validate_files(
    files_df: DataFrame, shape: SketchShape = DEFAULT_SHAPE
) -> DataFrame:
    """Assign each file a status: ``malformed``, ``wrong_size``, ``uneven_rows`` or ``ok``.

    Every update adds the same amount to each row, so differing row sums indicate corruption.
    ``total`` is the common row sum.
    """
    distinct_sums = F.array_distinct(F.transform("matrix", _overflow_safe_sum))
    sums_match = F.size("sums") == 1
    status = F.coalesce(
        _reject_reason(shape), F.when(sums_match, "ok").otherwise("uneven_rows")
    )
    total = F.when(sums_match, F.get("sums", 0).try_cast("bigint")).alias("total")
    sums_df = parse_matrices(files_df).withColumn("sums", evaluate_once(distinct_sums))
    return sums_df.select("file_path", status.alias("status"), "depth", "width", total)


def sum_sketch_files(
    files_df: DataFrame, shape: SketchShape = DEFAULT_SHAPE
) -> DataFrame:
    """Return non-zero cell sums for matrices matching ``shape``, and a ``reason`` per invalid file.

    Cells and rejects share one aggregation, so each file is parsed once and every task
    shuffles at most one sketch.
    """
    is_valid = F.col("reason").isNull()
    is_zero = F.col("cnt").eqNullSafe(0)
    validated_df = parse_matrices(files_df).withColumn("reason", _reject_reason(shape))
    matrix_or_reject_df = validated_df.select(
        F.when(is_valid, F.col("matrix")).alias("matrix"),
        F.when(~is_valid, F.col("file_path")).alias("file_path"),
        "reason",
    )
    return (
        matrix_cells(matrix_or_reject_df)
        .filter(~is_zero)
        .groupBy("depth_row", "bucket", "file_path", "reason")
        .agg(F.sum("cnt").alias("cnt"))
        .filter(~is_zero)
    )


def merge_files(files_df: DataFrame, shape: SketchShape = DEFAULT_SHAPE) -> Sketch:
    """Merge the files whose matrix matches ``shape`` into one sketch, and quarantine the rest."""
    return Sketch(
        quarantine_invalid_rows(sum_sketch_files(files_df, shape), "sketch files").drop(
            "file_path"
        ),
        shape,
    )


def load_state(
    state_df: DataFrame, shape: SketchShape = DEFAULT_SHAPE
) -> Sketch | None:
    """Load a sketch from a DataFrame of at most one state file, or return None if it is empty."""
    parsed_df = parse_matrices(state_df.select("file_text"))
    dimensions = [tuple(row) for row in parsed_df.select("depth", "width").take(2)]
    if not dimensions:
        return None
    if dimensions != [(shape.depth, shape.width)]:
        raise InvalidSketchState(
            f"The saved state must be one {shape.depth} by {shape.width} matrix of integers; "
            f"found (depth, width) = {dimensions}."
        )
    return Sketch(
        matrix_cells(parsed_df.select("matrix")).filter(F.col("cnt") != 0), shape
    )


def export_state(sketch: Sketch, path: str) -> None:
    """Write a sketch of any size to a single state file at ``path``, overwriting it if present."""
    spark = sketch.cells.sparkSession
    width = sketch.shape.width
    depth = sketch.shape.depth
    if sketch.per or sketch.shape.hashing != "sha256":
        raise ValueError("A state file holds one SHA-256 sketch.")
    cell_index = F.col("id")
    sparse_df = sketch.cells.select(
        F.expr(f"depth_row * {width}L + bucket").alias("id"), "cnt"
    )
    dense_df = spark.range(width * depth).join(sparse_df, "id", "left").fillna(0)
    prefix = (
        F.when(cell_index == 0, "[[")
        .when(cell_index % width == 0, "],[")
        .otherwise(",")
    )
    suffix = F.when(cell_index == width * depth - 1, "]]")
    cell_text = F.concat_ws("", prefix, F.col("cnt").cast("string"), suffix)
    cell = F.struct(cell_index, cell_text.alias("text"))
    text = F.array_join(F.sort_array(F.collect_list(cell))["text"], "")
    lines_df = dense_df.groupBy(F.floor(cell_index / CELLS_PER_LINE).alias("line")).agg(
        text.alias("text")
    )
    FileSystem(spark, path).write_lines(lines_df.orderBy("line").select("text"), path)


def _reject_reason(shape: SketchShape) -> Column:
    """Return the rejection reason for a parsed file, or null if it is a sketch of ``shape``."""
    matches_shape = (F.col("depth") == shape.depth) & (F.col("width") == shape.width)
    return F.when(F.col("depth").isNull(), "malformed").when(
        ~matches_shape, "wrong_size"
    )


def _overflow_safe_sum(cells: Column) -> Column:
    """Sum a row as bigint, falling back to slower decimal arithmetic only on overflow."""
    decimal_type = "decimal(38, 0)"
    return F.coalesce(
        F.aggregate(cells, F.lit(0).cast("bigint"), F.try_add).cast(decimal_type),
        F.aggregate(cells, F.lit(0).cast(decimal_type), lambda acc, cell: acc + cell),
    )
