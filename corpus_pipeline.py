"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema. The first stage drops documents whose text
is null or contains no words, and empty input produces empty output. The third stage deduplicates
rows with the same doc_id and text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.decontamination import decontaminate
from tallyboard.llm.jaccard_join import drop_near_duplicates
from tallyboard.llm.language_id import LanguageIdentifier
from tallyboard.llm.quality_classifier import (
    QualityClassifier,
    filter_trusted_documents,
)
from tallyboard.llm.storage import store
from tallyboard.llm.tokenizer import Tokenizer
from tallyboard.session import unique_work_dir
from tallyboard.sources.tables import read_table


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fit on trusted ones scores as outliers for their language."""
    trusted_docs = filter_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    return QualityClassifier.fit(trusted_docs).filter(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be identified as one of the corpus's labeled languages."""
    return LanguageIdentifier.fit(docs).filter(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (0.8 Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a full benchmark item or ten consecutive words of one."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), min_words=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, ids, n_tokens, and a checksum of the decoded text."""
    return (
        Tokenizer(spark)
        .round_trip(docs)
        .select(
            "doc_id",
            "ids",
            F.size("ids").cast("bigint").alias("n_tokens"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_fluent),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet under ``output`` and read back by the next stage.
    ``output`` defaults to a new subdirectory of the shared work directory.
    """
    output = output or unique_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
