"""Detect near-duplicates with MinHash LSH over word trigrams, so statistics count each group once.

Each text is compared with the first text in each of its LSH buckets, and is excluded only if their
Jaccard similarity is at least 0.5. A band collision alone is not enough, since a shared footer can
cause one. Recall is nearly 100% at a similarity of 0.7 and about 98% at 0.5; if a pair is missed,
both texts are counted. To remove documents, use the exact ``jaccard_join``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.arrays import distinct, extend_hash, concat_ranges, window_hashes
from tallyboard.llm.documents import Columns, map_batches, sanitized_text
from tallyboard.llm.storage import finish, store
from tallyboard.llm.words import LOWER_CASE, TokenizedTexts
from tallyboard.operators.lookup import Lookup
from tallyboard.session import get_parallelism
from tallyboard.sources.filesystem import scratch_folder

SHINGLE_WORDS = 3
BANDS, HASHES_PER_BAND = 32, 3
MIN_SIMILARITY = 0.5


def fingerprint() -> Column:
    """Return a hash column that is equal for rows with the same ``lang`` and ``text``."""
    return F.xxhash64("lang", sanitized_text()).alias("fingerprint")


def select_representatives(docs: DataFrame) -> DataFrame:
    """Return the lang and fingerprint of each text left after dropping near-duplicates.

    A text is dropped if it has no words, or has a near-duplicate with a lower fingerprint in the
    same ``lang``. It is compared with at most one such text per band, so large groups take linear
    time.
    """
    texts_df = docs.select(
        F.col("lang").cast("string"), fingerprint(), sanitized_text()
    )
    with scratch_folder(docs.sparkSession) as folder:
        bands_df = map_batches(
            texts_df,
            _compute_lsh_bands,
            "lang string, fingerprint bigint, bands array<bigint>",
        )
        signatures_df = store(bands_df, f"{folder}/signed")
        pairs_df = store(
            _find_candidate_pairs(signatures_df, f"{folder}/shared"), f"{folder}/pairs"
        )
        distinct_df = signatures_df.select("lang", "fingerprint").distinct()
        if pairs_df.isEmpty():
            return finish(distinct_df)
        duplicates_df = _verify_candidate_pairs(pairs_df, texts_df, f"{folder}/paired")
        deduplicated_df = distinct_df.join(
            duplicates_df.hint("merge"), "fingerprint", "left_anti"
        )
        return finish(deduplicated_df.select("lang", "fingerprint"))


def _find_candidate_pairs(signatures_df: DataFrame, path: str) -> DataFrame:
    """Pair the lowest fingerprint in each LSH bucket (``first``) with every other one in it."""
    members_df = signatures_df.select(
        "lang", "fingerprint", F.explode("bands").alias("band")
    )
    min_max_aggs = F.min("fingerprint").alias("first"), F.max("fingerprint").alias(
        "last"
    )
    buckets_df = members_df.groupBy("lang", "band").agg(*min_max_aggs)
    collisions_df = store(
        buckets_df.filter(F.col("first") < F.col("last")).drop("last"), path
    )
    pairs_df = (
        Lookup(collisions_df)
        .join_hot_keys(members_df, ["lang", "band"])
        .select("fingerprint", "first")
    )
    return pairs_df.filter(F.col("first") < F.col("fingerprint")).distinct()


def _verify_candidate_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, path: str
) -> DataFrame:
    """Return the ``fingerprint`` of each pair that meets the similarity threshold.

    The join is salted to reduce skew from texts that appear in many pairs.
    """
    spark = pairs_df.sparkSession
    fingerprints = Lookup(
        pairs_df.select(
            F.explode(F.array(*pairs_df.columns)).alias("fingerprint")
        ).distinct()
    )
    matched_df = texts_df.drop("lang").join(
        fingerprints.hinted(), "fingerprint", "left_semi"
    )
    pair_texts_df = store(matched_df.distinct(), path).hint("merge")
    salted_df = pairs_df.withColumn(
        "salt", F.pmod("fingerprint", F.lit(get_parallelism(spark)))
    )
    first_texts_df = (
        salted_df.select("first", "salt")
        .distinct()
        .join(pair_texts_df.toDF("first", "other"), "first")
    )
    joined_df = salted_df.join(pair_texts_df, "fingerprint").join(
        first_texts_df.hint("merge"), ["first", "salt"]
    )
    return map_batches(
        joined_df.select("fingerprint", "text", "other"),
        _filter_similar_pairs,
        "fingerprint bigint",
    )


def _filter_similar_pairs(batch: pa.RecordBatch) -> list[Columns]:
    def build_shingle_sets(column_name: str) -> list[np.ndarray]:
        shingles, offsets = _shingles(batch[column_name])
        return [
            distinct(text_shingles)
            for text_shingles in np.split(shingles, offsets[1:-1])
        ]

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return intersection_size >= MIN_SIMILARITY * (
            len(left) + len(right) - intersection_size
        )

    similar_mask = list(
        map(is_similar, build_shingle_sets("text"), build_shingle_sets("other"))
    )
    return [{"fingerprint": batch["fingerprint"].filter(similar_mask)}]


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram starting at each word, and each text's offset into them."""
    words = TokenizedTexts(texts, LOWER_CASE)
    starts = words.offsets[:-1]
    counts = words.counts()
    padding = SHINGLE_WORDS - 1
    padded = np.insert(
        words.hashes()[words.ids], np.repeat(words.offsets[1:], padding), 0
    )
    positions = concat_ranges(starts + padding * np.arange(len(starts)), counts)
    return window_hashes(padded, SHINGLE_WORDS)[positions], words.offsets


def _compute_lsh_bands(batch: pa.RecordBatch) -> list[Columns]:
    shingles, offsets = _shingles(batch["text"])
    starts = offsets[:-1]
    nonempty_rows = np.flatnonzero(np.diff(offsets))

    seeds = np.arange(1, BANDS * HASHES_PER_BAND + 1, dtype=np.uint64)
    bands = np.tile(seeds[:BANDS], (len(nonempty_rows), 1))
    for i, multiplier in enumerate(extend_hash(seeds, seeds) | 1):
        min_hashes = np.minimum.reduceat(shingles * multiplier, starts[nonempty_rows])
        bands[:, i % BANDS] = extend_hash(bands[:, i % BANDS], min_hashes)
    band_lists = pa.ListArray.from_arrays(
        np.arange(len(nonempty_rows) + 1) * BANDS, bands.view("i8").ravel()
    )
    key_columns = {
        name: batch[name].take(nonempty_rows) for name in ("lang", "fingerprint")
    }
    return [key_columns | {"bands": band_lists}]
