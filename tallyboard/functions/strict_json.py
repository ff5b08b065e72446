"""Strict JSON parsing on the JVM that preserves the JSON type of every value.

``from_json`` coerces any value to text when the schema specifies a string, so it cannot
distinguish the id ``"5.0"`` from the number ``5.0``. Variants preserve the distinction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.oversized_json import prune_json_to_chunks

ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
# Documents up to this many bytes cannot hit any of Spark's parser limits.
SAFE_JSON_LENGTH = 1000


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that it is evaluated only once per row.

    Spark would inline a plain projection into every downstream filter that references it, but it
    cannot inline the output of a generator.
    """
    return F.explode(F.array(value))


def parse_json_document(
    files_df: DataFrame, keys: Sequence[str], with_elements: bool = False
) -> DataFrame:
    """Parse ``file_text`` into ``document``, which is null unless it is exactly one JSON value.

    Spark stops parsing after the first value. To detect trailing content, the text is wrapped in
    an array with its checksum appended, and the second parsed element must match that checksum.

    Valid JSON that exceeds the parser's limits is first pruned to ``keys``. Pruning applies to the
    top-level object or, if ``with_elements`` is set, to each array element. A large array then
    produces multiple rows, each with its starting index in ``first_element``. The job fails if a
    retained value is itself too long to parse.

    For duplicate keys, the last value is used. Spark only supports this through a session config,
    which this function enables.
    """
    files_df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    wrapped_json = F.expr(
        "concat('[', try_validate_utf8(file_text), ',', xxhash64(file_text), ']')"
    )
    checksum_matches = F.expr(
        "try_variant_get(document, '$[1]', 'bigint') = xxhash64(file_text)"
    )
    parsed_df = files_df.withColumn("document", F.try_parse_json(wrapped_json))
    validated_df = parsed_df.withColumn(
        "document", evaluate_once(F.when(checksum_matches, F.col("document")))
    )

    needs_fallback = F.col("document").isNull() & (
        F.octet_length("file_text") > SAFE_JSON_LENGTH
    )
    fallback_text = F.when(needs_fallback, F.try_validate_utf8("file_text"))
    chunks_df = validated_df.select(
        "*", F.inline_outer(prune_json_to_chunks(fallback_text, keys, with_elements))
    )
    too_long_error = F.raise_error(
        "A valid JSON text holds an id or another field too long to read."
    )
    fallback_document = F.coalesce(
        F.expr("try_parse_json(concat('[', reduced_text, ']'))"), too_long_error
    )
    document = F.when(F.col("reduced_text").isNull(), F.col("document")).otherwise(
        fallback_document
    )
    return chunks_df.withColumn("document", evaluate_once(document)).drop(
        "reduced_text"
    )


def get_json_value(key: str | None = None, schema: str = "variant") -> Column:
    """Return the document or a top-level field cast to ``schema``, or null if the cast fails."""
    return F.try_variant_get(
        "document", "$[0]" if key is None else f"$[0].{key}", schema
    )


def is_missing_or_null(value: Column) -> Column:
    """Check whether a value is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Return the value if it is a 64-bit integer with no fraction or exponent, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def as_id(value: Column) -> Column:
    """Return a JSON string unchanged or an integer as a decimal string, otherwise null."""
    return F.when(
        F.schema_of_variant(value).isin("STRING", "BIGINT"), value.cast("string")
    )
