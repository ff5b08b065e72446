"""Built-in reports. Each applies an operator to a folder of tables, returning a row per document.

Reports that train on the corpus hold out some documents based on a checksum of their id, so the
model can be evaluated on the rows marked ``held_out``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.decontamination import find_contamination
from tallyboard.llm.jaccard_join import find_near_duplicate_groups
from tallyboard.llm.katz import KatzModel
from tallyboard.llm.language_id import LanguageIdentifier
from tallyboard.llm.lexicon_learning import learn_lexicon
from tallyboard.llm.quality_classifier import (
    QualityClassifier,
    filter_trusted_documents,
)
from tallyboard.llm.quality_rules import clean_lines
from tallyboard.llm.sharding import assign_shards, text_key, text_size
from tallyboard.llm.tokenizer import Tokenizer
from tallyboard.sources.tables import read_table


def token_digests(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return the SentencePiece token count and checksums of the token ids and decoded text."""
    encoded = Tokenizer(spark, model_path).round_trip(
        read_table(spark, folder, "documents")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return word statistics, line removal metrics and the ``kept`` flag for each document."""
    cleaned = clean_lines(read_table(spark, folder, "documents"))
    with_counts = cleaned.withColumn("n_removed_lines", F.size("removed_by"))
    return with_counts.drop("removed_by", "clean_text")


def katz_scores(spark: SparkSession, folder: str, order: int = 3) -> DataFrame:
    """Return each text's log10 probability under a Katz model trained on 6/7 of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    model = KatzModel.fit(docs.filter(~held_out), order, with_scores=True)
    scores = model.training_scores.unionByName(
        model.score(docs.filter(held_out), max_parts=1)
    )
    columns = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    return scores.select("doc_id", held_out.alias("held_out"), *columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text's toxicity with a lexicon learned from 4/5 of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    lexicon = learn_lexicon(docs, read_table(spark, folder, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return lexicon.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's main language and span count, training on 2/3 of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    n_spans = F.size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def perplexity_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's perplexity and ``kept`` flag from a model trained on trusted documents."""
    docs = read_table(spark, folder, "documents")
    trusted_docs = filter_trusted_documents(docs, read_table(spark, folder, "labels"))
    return QualityClassifier.fit(trusted_docs).classify(docs)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near duplicates by linking documents with a word-trigram Jaccard similarity >= 0.9."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), 3, threshold=0.9
    )


def balanced_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Build a manifest that assigns documents to shards of roughly equal size in bytes."""
    manifest = read_table(spark, folder, "documents").select(
        "doc_id",
        text_size().alias("size"),
        F.zeroifnull(F.crc32(F.col("text").cast("binary"))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        text_key().alias("key"),
    )
    assigned = assign_shards(manifest, shards, key=F.col("key"), size=F.col("size"))
    return assigned.drop("key").withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each text's verbatim overlap with the benchmark and summarize the matching items."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark, min_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
