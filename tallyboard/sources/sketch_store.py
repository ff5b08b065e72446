"""Store sketches as Parquet cell tables, along with their dimensions and hash family."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyboard.operators.sketch import CELL_SCHEMA, DEFAULT_SHAPE, Sketch, SketchShape
from tallyboard.sources.parts import PartTable

SHAPE_SCHEMA = "width int, depth int, hashing string"


class SketchStore:
    """Versioned storage for a single sketch, or for one sketch for each ``per`` group."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shape: SketchShape = DEFAULT_SHAPE,
        per: Sequence[StructField] = (),
    ) -> None:
        self.shape = shape
        self._per = tuple(field.name for field in per)
        schema = StructType(
            [*per, *StructType.fromDDL(f"{CELL_SCHEMA}, {SHAPE_SCHEMA}")]
        )
        self.versions = PartTable(spark, path, schema)

    def commit(self, version: int, sketch: Sketch) -> None:
        """Save a version unless it already exists."""
        if (sketch.shape, sketch.per) != (self.shape, self._per):
            raise ValueError(
                f"This store holds sketches of {self.shape} per {self._per}."
            )
        shape_cols = {name: F.lit(value) for name, value in asdict(self.shape).items()}
        self.versions.commit(version, sketch.cells.withColumns(shape_cols))

    def read(self, version: int) -> Sketch | None:
        """Return a saved version, or None. A shape mismatch raises when the cells are evaluated."""
        if not self.versions.has(version):
            return None
        shape_fields = asdict(self.shape)
        expected = F.struct(
            *[F.lit(value).alias(name) for name, value in shape_fields.items()]
        )
        error_message = F.lit(
            f"The sketch in {self.versions.path} is not of {self.shape}."
        )
        shape_check = F.assert_true(F.struct(*shape_fields) == expected, error_message)
        cells_df = (
            self.versions.read(version).filter(shape_check.isNull()).drop(*shape_fields)
        )
        return Sketch(cells_df, self.shape, self._per)

    def read_latest(self) -> Sketch | None:
        """Return the latest version, or None if nothing has been saved."""
        return self.read(self.versions.last_number())


def save_sketch(sketch: Sketch, path: str) -> Sketch:
    """Save a sketch as the latest version at ``path`` and return it read back from storage."""
    group_fields = [sketch.cells.schema[name] for name in sketch.per]
    store = SketchStore(sketch.cells.sparkSession, path, sketch.shape, group_fields)
    store.commit(store.versions.last_number() + 1, sketch)
    return store.read_latest()
