"""Validate, import, merge, query and export JSON sketch files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.jobs.loading import load_sketch_cells
from tallyboard.jobs.service import rank_candidates
from tallyboard.operators.counting import distinct_ids
from tallyboard.operators.ranking import DEFAULT_K
from tallyboard.operators.sketch import Sketch
from tallyboard.plans.exact import exact_counts
from tallyboard.session import unique_work_dir
from tallyboard.sources.folders import read_state_file
from tallyboard.sources.sketch_files import (
    export_state,
    load_state,
    merge_files,
    parse_matrices,
    validate_files,
)
from tallyboard.sources.sketch_store import save_sketch
from tallyboard.sources.tables import read_table


def sketch_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Report each shard file's validation status, dimensions and total count before merging."""
    return validate_files(read_table(spark, folder, "shard_sketches"))


def sketch_state_import(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the shard files into a table of cells that includes each sketch's dimensions."""
    files_df = read_table(spark, folder, "shard_sketches")
    return load_sketch_cells(files_df, output or unique_work_dir(spark, "sketch-cells"))


def sketch_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the shard sketches, excluding any with mismatched dimensions, and save the result."""
    merged = merge_files(read_table(spark, folder, "shard_sketches"))
    return save_sketch(merged, output or unique_work_dir(spark, "merged-sketch")).cells


def merged_shard_board(
    spark: SparkSession, folder: str, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top K registered IDs from the merged shard sketches without reading events."""
    merged = merge_files(read_table(spark, folder, "shard_sketches"))
    return rank_candidates(merged, read_table(spark, folder, "item_registry"), k)


def sketch_point_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered ID's estimate from the saved sketch, or 0 if no sketch exists."""
    sketch = load_state(read_table(spark, folder, "sketch_state")) or Sketch.empty(
        spark
    )
    return sketch.estimate(distinct_ids(read_table(spark, folder, "item_registry")))


def sketch_state_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export a sketch of the topic to a single JSON state file and return its matrix rows."""
    path = output or f"{unique_work_dir(spark, 'export')}/state.json"
    export_state(Sketch.of_counts(exact_counts(spark, folder)), path)
    exported_df = parse_matrices(read_state_file(spark, path))
    return exported_df.select(F.posexplode("matrix").alias("depth_row", "cells"))
