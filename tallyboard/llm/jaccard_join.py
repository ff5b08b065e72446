"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. Count shingles across the corpus and order each document's set by frequency.
2. Generate signatures from each set's prefix; see ``prefix_signatures``. Most sets have so many
   unique shingles that they get no signatures and are pruned.
3. Deduplicate identical sets into one *node*, identified by the smallest doc_id with that set.
4. Bucket nodes that share a signature under the smallest of them, the *host*. Near duplicates have
   the same host for most of their signatures, so each set is shuffled to only a few buckets.
5. Verify each bucket's candidates in bounded-size tiles, emitting only spanning edges. If a bucket
   has several tiles, each node is assigned to two, which connects a group of near duplicates in
   linear time. Only nodes outside that group are then compared with the rest of the bucket.

Shingles are compared by 64-bit hashes.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyboard.llm.arrays import distinct, lengths_to_offsets, window_hashes
from tallyboard.llm.blocks import (
    get_metadata_columns,
    lower_case_words,
    estimate_shard_count,
    store_blocks,
)
from tallyboard.llm.components import connected_components
from tallyboard.llm.documents import Columns, doc_id, sanitized_text, exclude_documents
from tallyboard.llm.packed import Record
from tallyboard.llm.prefix_signatures import PrefixScheme
from tallyboard.llm.sharded import join_frequencies
from tallyboard.llm.storage import finish, store
from tallyboard.llm.verification import find_similar_pairs, find_spanning_edges
from tallyboard.operators.lookup import Lookup
from tallyboard.sources.filesystem import scratch_folder

# Document frequencies above which shingles are indexed in pairs and in triples, respectively.
CLASS_BOUNDS = (32, 2048)
# Target shingles per tile. Each set weighs at least MIN_SET_WEIGHT, which also caps sets per tile.
TILE_SHINGLES = 200_000
MIN_SET_WEIGHT = 200

SIGNATURES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, "
    "shingles array<bigint>, signatures array<bigint>"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    class_bounds: tuple[int, ...] = CLASS_BOUNDS,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the smallest connected doc_id) per input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds the distinct
    shingles of its full text; a text shorter than ``shingle_words`` forms a single shingle. Two
    documents share an edge if their similarity is >= ``threshold``. There are no false negatives;
    ``class_bounds`` and ``tile_shingles`` only affect performance.

    A text that is null or has no words never matches, and a null doc_id gets a null
    ``component_id``. Rows sharing a doc_id are versions of one document, any of which can match.
    """
    scheme = PrefixScheme(Fraction(threshold).limit_denominator(), class_bounds)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        doc_signatures = _compute_signatures(
            docs, shingle_words, scheme, f"{scratch_dir}/signed"
        )
        nodes = store(_deduplicate_sets(doc_signatures), f"{scratch_dir}/nodes")
        components = _compute_components(
            nodes, scheme.threshold, tile_shingles, scratch_dir
        )
        group_ids = _with_component(
            nodes.select("fingerprint", "node"), components
        ).drop("node")
        return finish(_assign_group_ids(doc_signatures, group_ids, "component_id"))


def similarity_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return the similarity graph underlying ``find_near_duplicate_groups``.

    The first DataFrame maps each doc_id to its ``representative_id``, the smallest doc_id with the
    same set. The second has left_id, right_id and similarity for every edge between
    representatives. Unlike computing only the groups, this can be quadratic in group size.
    """
    scheme = PrefixScheme(Fraction(threshold).limit_denominator(), CLASS_BOUNDS)

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        return find_similar_pairs(tile, scheme.threshold)

    with scratch_folder(docs.sparkSession) as scratch_dir:
        doc_signatures = _compute_signatures(
            docs, shingle_words, scheme, f"{scratch_dir}/signed"
        )
        nodes = store(_deduplicate_sets(doc_signatures), f"{scratch_dir}/nodes")
        assignments, _ = _assign_nodes_to_buckets(
            nodes, tile_shingles, f"{scratch_dir}/visits"
        )
        tile_pair = F.array_sort(F.array(_hash_to_tile("tiles", 0), "copy"))
        tiles = _group_by_tile(
            nodes, _replicate_to_tiles(assignments, "tiles", tile_pair, probes=True)
        )
        edges = tiles.applyInArrow(
            find_tile_pairs, "left_id bigint, right_id bigint, similarity double"
        )
        members = _assign_group_ids(
            doc_signatures, nodes.select("fingerprint", "node"), "representative_id"
        )
        return finish(members.drop("n_shingles")), finish(edges.distinct())


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the smallest doc_id of each near-duplicate group, deduplicated on doc_id and text."""
    groups = find_near_duplicate_groups(docs, shingle_words, threshold).dropna()
    is_canonical = F.col("doc_id") == F.col("component_id")
    row_counts = groups.filter(is_canonical).groupBy("doc_id").count()
    duplicate_ids = Lookup(row_counts.filter(F.col("count") > 1).select(doc_id()))
    unique_docs = exclude_documents(
        docs, groups.filter(~is_canonical).select("doc_id").union(duplicate_ids.rows)
    )
    duplicate_docs = docs.join(duplicate_ids.hinted(), "doc_id", "left_semi")
    return unique_docs.unionByName(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def _compute_signatures(
    docs: DataFrame, width: int, scheme: PrefixScheme, path: str
) -> DataFrame:
    """Compute each document's set size, fingerprint and signatures; keep its set if it has any."""
    if width < 1 or not 0 < scheme.threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie in (0, 1]."
        )

    def compute_block_signatures(
        block: Record, frequencies: np.ndarray, row_indices: np.ndarray
    ) -> Columns:
        sets = _build_shingle_sets(width, block)
        sizes = [len(shingles) for shingles in sets]
        frequencies_by_set = np.split(
            frequencies[row_indices], lengths_to_offsets(sizes)[1:-1]
        )
        signatures = list(map(scheme.signatures, sets, frequencies_by_set))
        candidate_sets = [
            shingles if len(sigs) else shingles[:0]
            for shingles, sigs in zip(sets, signatures)
        ]
        return get_metadata_columns(block) | {
            "n_shingles": sizes,
            "fingerprint": [xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "shingles": _to_hash_list_array(candidate_sets),
            "signatures": _to_hash_list_array(signatures),
        }

    def extract_shingles(block: Record) -> np.ndarray:
        return np.concatenate(_build_shingle_sets(width, block))

    texts = docs.select(doc_id(), sanitized_text())
    with scratch_folder(docs.sparkSession) as scratch_dir:
        blocks = store_blocks(texts, lower_case_words, f"{scratch_dir}/blocks")
        doc_signatures = join_frequencies(
            blocks,
            estimate_shard_count(texts),
            extract_shingles,
            compute_block_signatures,
            SIGNATURES_SCHEMA,
        )
        return store(doc_signatures, path)


def _build_shingle_sets(width: int, block: Record) -> list[np.ndarray]:
    words = block["codes"][block["ids"]]
    shingle_hashes = window_hashes(words, width)
    return [
        (
            distinct(shingle_hashes[start : end - width + 1])
            if end - start >= width
            else window_hashes(words[start:end], max(end - start, 1))
        )
        for start, end in pairwise(block["offsets"].tolist())
    ]


def _to_hash_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(hashes) for hashes in arrays])
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def _deduplicate_sets(doc_signatures: DataFrame) -> DataFrame:
    candidates = doc_signatures.filter(
        (F.size("signatures") > 0) & F.col("doc_id").isNotNull()
    )
    first_values = [
        F.first(name).alias(name) for name in ("n_shingles", "shingles", "signatures")
    ]
    return candidates.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), *first_values
    )


def _assign_group_ids(
    doc_signatures: DataFrame, group_ids: DataFrame, output_col: str
) -> DataFrame:
    """Look up each document's group id by fingerprint, falling back to its own doc_id."""
    members = doc_signatures.select("doc_id", "n_shingles", "fingerprint")
    joined = Lookup(group_ids.toDF("fingerprint", output_col)).join_hot_keys(
        members, ["fingerprint"], "left"
    )
    group_id = F.when(F.col("doc_id").isNotNull(), F.coalesce(output_col, "doc_id"))
    return joined.select("doc_id", "n_shingles", group_id.alias(output_col))


def _assign_nodes_to_buckets(
    nodes: DataFrame, tile_shingles: int, path: str
) -> tuple[DataFrame, bool]:
    """Return the (host, node) bucket assignments and whether any bucket needs multiple tiles."""
    postings = nodes.select(
        "node", "n_shingles", F.explode("signatures").alias("signature")
    )
    host = F.min("node").alias("host")
    signature_hosts = postings.groupBy("signature").agg(host, F.count("*").alias("n"))
    with_hosts = Lookup(signature_hosts.filter(F.col("n") > 1).drop("n")).join_hot_keys(
        postings, ["signature"]
    )
    weight = F.greatest(F.max("n_shingles"), F.lit(MIN_SET_WEIGHT)).alias("weight")
    signatures = F.collect_list("signature").alias("signatures")
    assignments = store(
        with_hosts.groupBy("host", "node").agg(signatures, weight), path
    )

    tile_counts = assignments.groupBy("host").agg(
        F.ceil(F.sum("weight") / tile_shingles).alias("tiles")
    )
    large_buckets = Lookup(tile_counts.filter(F.col("tiles") > 1))
    return (
        large_buckets.join_hot_keys(assignments, ["host"], "left").fillna({"tiles": 1}),
        large_buckets.count > 0,
    )


def _compute_components(
    nodes: DataFrame, threshold: Fraction, tile_shingles: int, scratch_dir: str
) -> DataFrame:
    verify = partial(_verify_candidates, nodes, threshold)
    assignments, has_large_buckets = _assign_nodes_to_buckets(
        nodes, tile_shingles, f"{scratch_dir}/visits"
    )
    two_tiles = F.explode(
        F.array_distinct(F.array(_hash_to_tile("tiles", 0), _hash_to_tile("tiles", 1)))
    )
    candidates = assignments.withColumns(
        {"component": F.col("node"), "probes": F.lit(True)}
    )
    edges = verify(candidates.withColumn("tile", two_tiles))
    components = connected_components(edges, f"{scratch_dir}/within-tiles")
    if not has_large_buckets:
        return components

    large_bucket_nodes = store(
        _with_component(assignments.filter("tiles > 1"), components),
        f"{scratch_dir}/crowds",
    )
    multi_component_buckets = Lookup(_find_multi_component_buckets(large_bucket_nodes))
    if not multi_component_buckets.count:
        return components
    cross_edges = verify(
        _assign_cross_component_tiles(
            multi_component_buckets.join_hot_keys(large_bucket_nodes, ["host"])
        )
    )
    return connected_components(
        components.union(cross_edges), f"{scratch_dir}/across-tiles"
    )


def _find_multi_component_buckets(assignments: DataFrame) -> DataFrame:
    """Return each multi-component bucket's largest component and the tile count for the rest."""
    component_sizes = assignments.groupBy("host", "tiles", "component").count()
    outside_fraction = 1 - F.max("count") / F.sum("count")
    buckets = component_sizes.groupBy("host").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.ceil(F.max("tiles") * outside_fraction).alias("outside_tiles"),
    )
    return buckets.filter(F.col("outside_tiles") > 0)


def _assign_cross_component_tiles(seated: DataFrame) -> DataFrame:
    """Assign tiles so nodes outside a bucket's largest component are compared with all its nodes."""
    outside_nodes = seated.filter(F.col("component") != F.col("largest"))
    probe_side = _replicate_to_tiles(
        outside_nodes,
        "tiles",
        F.array(_hash_to_tile("outside_tiles", 2), "copy"),
        probes=True,
    )
    build_side = _replicate_to_tiles(
        seated,
        "outside_tiles",
        F.array("copy", _hash_to_tile("tiles", 2)),
        probes=False,
    )
    return probe_side.unionByName(build_side)


def _replicate_to_tiles(
    assignments: DataFrame, count_col: str, tile: Column, probes: bool
) -> DataFrame:
    replicated = assignments.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
    )
    return replicated.withColumns({"tile": tile, "probes": F.lit(probes)})


def _verify_candidates(
    nodes: DataFrame, threshold: Fraction, seated: DataFrame
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return find_spanning_edges(tile, threshold)

    return _group_by_tile(nodes, seated).applyInArrow(
        find_tile_edges, "node bigint, other bigint"
    )


def _group_by_tile(nodes: DataFrame, seated: DataFrame) -> GroupedData:
    sets = nodes.select("node", "shingles").hint("merge")
    return seated.join(sets, "node").groupBy("host", "tile")


def _hash_to_tile(count_col: str, salt: int) -> Column:
    return F.pmod(F.xxhash64("node", "host", F.lit(salt)), F.col(count_col))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))
