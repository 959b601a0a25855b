"""Cluster near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

1. Documents with identical shingle sets are linked, and only the first is processed further.
2. Each shared LSH bucket is keyed by its smallest document id, the anchor. Buckets with the same
   anchor form a neighbourhood, so a text is shuffled once per anchor rather than once per band.
3. A task verifies a neighbourhood against the full shingle sets. It skips pairs that are already
   connected and emits only a spanning forest instead of all matching pairs.
4. A neighbourhood too large for one task is verified in partitions, which connects true duplicates
   in linear time. Cross-partition edges are then found exactly by prefix filtering: two similar sets
   must share one of their rarest shingles, so the documents are re-bucketed by those shingles. This
   separates documents that only share boilerplate. Neighbourhoods that are still too large are
   compared one pair of partitions at a time, skipping pairs within their largest component.
5. Union-find within tasks and graph contraction across tasks turn edges into connected components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from ledgerlift.llm.blocks import REQUEST_SCHEMA, BlockLayout, hashes_to_keys
from ledgerlift.llm.ragged import RaggedArray, splitmix64
from ledgerlift.llm.superminhash import (
    BAND_ROWS,
    compute_band_keys,
    required_band_count,
    compute_shingle_sets,
)
from ledgerlift.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    select_id_and_text,
    map_cogroups,
    map_groups,
    map_rows,
    map_texts,
    estimate_partition_count,
)
from ledgerlift.operators.components import connected_components
from ledgerlift.operators.joins import join_summary
from ledgerlift.scratch import ScratchSpace
from ledgerlift.session import materialize

# Bounds memory use: a chunk needs one byte per shingle per signature slot.
_CHUNK_BYTES_TIMES_SLOTS = 2**27

# Tasks fetch texts by id. If any id has more rows than this, every text gets a surrogate id.
_FETCH_BATCH_ROWS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``.
    ``miss_probability`` is the LSH false negative rate for a pair exactly at the threshold; it is
    much lower for more similar pairs. The two ``part_`` sizes limit the work per task and do not
    affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-6
    part_documents: int = 400
    part_shingles: int = 500_000

    def links(
        self, intersection_sizes: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.percent * (
            total_sizes - intersection_sizes
        )


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster (doc_id, text) rows and return one (doc_id, n_shingles, component_id, kept) per id.

    ``component_id`` is the smallest id in the connected component, and only that document is marked
    as kept. A text that is null or has no words matches nothing. Rows that share an id are treated
    as one document, with the edges of all its texts and their maximum shingle count. Rows with a
    null id are dropped. Texts are never truncated, other columns are ignored, and empty input gives
    empty output.
    """
    if not 0 < similarity.percent <= 100:
        raise ValueError("the similarity must be above 0 and at most 100 percent")
    texts = select_id_and_text(documents).where("doc_id IS NOT NULL")
    skewed_ids = texts.groupBy("doc_id").count().where(col("count") > _FETCH_BATCH_ROWS)
    if skewed_ids.isEmpty():
        return _cluster_by_doc_id(texts, similarity)
    return _cluster_by_surrogate_id(texts, similarity)


def remove_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document with the smallest id in each cluster, with all its columns.

    Rows that share a retained id are deduplicated to the one whose text sorts last. All rows with a
    null id are retained.
    """
    retained_ids = (
        near_duplicate_groups(documents, similarity).where("kept").select("doc_id")
    )
    retained_rows = documents.select("doc_id", struct("*").alias("row")).join(
        retained_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    deduplicated = (
        retained_rows.withColumn("number", row_number)
        .where("number = 1")
        .select("row.*")
    )
    return deduplicated.union(documents.where("doc_id IS NULL"))


def find_spanning_edges(
    shingle_sets: RaggedArray, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    """Return a spanning forest of similar sets as row index pairs, verified on the full sets."""
    codes, unique_shingles = pd.factorize(shingle_sets.values)
    shared_shingles = shingle_sets.with_values(codes).where(
        np.bincount(codes)[codes] > 1
    )
    sizes = shingle_sets.lengths
    max_overlaps = shared_shingles.lengths
    eligible_rows = np.flatnonzero(
        (max_overlaps > 0) & similarity.links(max_overlaps, sizes + max_overlaps)
    )
    roots = np.arange(len(shingle_sets))
    in_current_set = np.zeros(len(unique_shingles), bool)
    edges = []
    for next_index, row in enumerate(eligible_rows[:-1], start=1):
        candidates = eligible_rows[next_index:][
            roots[eligible_rows[next_index:]] != roots[row]
        ]
        upper_bounds = np.minimum(max_overlaps[candidates], max_overlaps[row])
        candidates = candidates[
            similarity.links(upper_bounds, sizes[candidates] + sizes[row])
        ]
        if not len(candidates):
            continue
        candidate_sets = shared_shingles.take(candidates)
        in_current_set[shared_shingles[row]] = True
        overlaps = candidate_sets.with_values(
            in_current_set[candidate_sets.values]
        ).sums()
        in_current_set[shared_shingles[row]] = False
        for matched_row in candidates[
            similarity.links(overlaps, sizes[candidates] + sizes[row])
        ]:
            if roots[matched_row] != roots[row]:
                roots[roots == roots[matched_row]] = roots[row]
                edges.append((row, matched_row))
    return edges


def _cluster_by_doc_id(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with ScratchSpace(texts.sparkSession) as scratch:
        sketches = scratch.store("sketches", _compute_sketches(texts, similarity))
        exact_duplicates = scratch.store("copies", _find_exact_duplicates(sketches))
        distinct_sets = sketches.where("n_shingles > 0").join(
            exact_duplicates.selectExpr("b AS doc_id", "fingerprint"),
            ["doc_id", "fingerprint"],
            "left_anti",
        )
        buckets = distinct_sets.selectExpr(
            "doc_id", "doc_id AS label", "n_shingles", "explode(bands) AS bucket"
        )
        members = scratch.store("members", _build_neighbourhoods(buckets))
        partitioned_members = scratch.store(
            "parts", _assign_partitions(members, similarity)
        )
        edges = _find_verified_edges(
            _tiles_within_partitions(partitioned_members), texts, similarity
        )
        labels = _label_components(edges.unionByName(exact_duplicates.select("a", "b")))

        skewed_members = partitioned_members.where("parts > 1").select("doc_id")
        if not skewed_members.isEmpty():
            skewed_texts = scratch.store(
                "crowd", texts.join(skewed_members, "doc_id", "left_semi")
            )
            labels = _merge_labels_across_partitions(
                skewed_texts, labels, similarity, scratch
            )
        return materialize(_assign_duplicate_groups(sketches, labels))


def _cluster_by_surrogate_id(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster distinct rows by surrogate id, then merge the clusters that share an original id.

    Produces the same result as ``_cluster_by_doc_id``.
    """
    distinct_texts = texts.distinct().selectExpr(
        "doc_id AS owner", "monotonically_increasing_id() AS doc_id", "text"
    )
    with ScratchSpace(texts.sparkSession) as scratch:
        keyed_texts = scratch.store("numbered", distinct_texts)
        clusters = _cluster_by_doc_id(keyed_texts.drop("owner"), similarity).join(
            keyed_texts.drop("text"), "doc_id"
        )
        members = scratch.store(
            "owners",
            clusters.selectExpr("owner AS doc_id", "n_shingles", "component_id"),
        )
        min_ids = members.groupBy("component_id").agg(F.min("doc_id").alias("a"))
        edges = join_summary(members, min_ids, ["component_id"]).selectExpr(
            "a", "doc_id AS b"
        )
        return materialize(_assign_duplicate_groups(members, _label_components(edges)))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    n_bands = required_band_count(similarity.percent / 100, similarity.miss_probability)

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        fingerprint_halves = [
            shingle_sets.sums(),
            shingle_sets.with_values(splitmix64(shingle_sets.values)).sums(),
        ]
        offsets = np.arange(len(shingle_sets) + 1)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": shingle_sets.lengths,
            "fingerprint": RaggedArray(
                np.column_stack(fingerprint_halves), offsets
            ).to_binary(),
            "bands": pa.ListArray.from_arrays(
                offsets * n_bands, compute_band_keys(shingle_sets, n_bands).reshape(-1)
            ),
        }

    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, bands array<bigint>"
    chunk_bytes = min(
        _CHUNK_BYTES_TIMES_SLOTS // (n_bands * BAND_ROWS) + 1, CHUNK_BYTES
    )
    return map_texts(texts, sketch_batch, schema, chunk_bytes)


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return edges (a, b, fingerprint) from each shingle set's smallest doc id to its duplicates."""
    fingerprints = sketches.where("n_shingles > 0").select(
        "fingerprint", col("doc_id").alias("b")
    )
    id_ranges = fingerprints.groupBy("fingerprint").agg(
        F.min("b").alias("a"), F.max("b").alias("last")
    )
    duplicates = join_summary(
        fingerprints, id_ranges.where("a < last"), ["fingerprint"]
    )
    return duplicates.where("a < b").select("a", "b", "fingerprint")


def _build_neighbourhoods(buckets: DataFrame) -> DataFrame:
    """Return (anchor, doc_id, label, n_shingles) for members of buckets with multiple labels."""
    anchors = buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"),
        (F.min("label") < F.max("label")).alias("is_mixed"),
    )
    members = join_summary(buckets, anchors.where("is_mixed"), ["bucket"])
    return members.select("anchor", "doc_id", "label", "n_shingles").distinct()


def _required_partition_count(
    condition: Column, similarity: SimilarityConfig
) -> Column:
    """Build an aggregate for the number of size-bounded partitions the matching rows need."""
    n_documents = count_if(condition)
    n_shingles = F.sum(when(condition, col("n_shingles")))
    n_partitions = greatest(
        n_documents / similarity.part_documents, n_shingles / similarity.part_shingles
    )
    return least(ceil(n_partitions), n_documents)


def _assign_partitions(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    partition_counts = members.groupBy("anchor").agg(
        _required_partition_count(lit(True), similarity).alias("parts")
    )
    partition_id = pmod(xxhash64("anchor", "doc_id"), "parts")
    return join_summary(members, partition_counts, ["anchor"]).withColumn(
        "part", partition_id
    )


def _tiles_within_partitions(members: DataFrame) -> DataFrame:
    """Build one tile per partition, replicating the anchor to connect duplicates across tiles."""
    anchor_partitions = when(expr("doc_id = anchor"), expr("sequence(0, parts - 1)"))
    tiles = members.withColumn(
        "part", explode(anchor_partitions.otherwise(array("part")))
    )
    return tiles.selectExpr("doc_id", "anchor", "part AS low", "part AS high")


def _tiles_across_partitions(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build one tile per partition pair, except within the neighbourhood's largest component."""
    component_sizes = members.groupBy("anchor", "label").count()
    largest = component_sizes.groupBy("anchor").agg(
        F.max(struct("count", "label"))["label"].alias("core")
    )
    flagged_members = join_summary(members, largest, ["anchor"]).withColumn(
        "in_core", expr("label = core")
    )
    partition_counts = flagged_members.groupBy("anchor").agg(
        _required_partition_count(~col("in_core"), similarity).alias("loose_parts"),
        _required_partition_count(col("in_core"), similarity).alias("core_parts"),
    )
    partition_pairs = join_summary(
        flagged_members, partition_counts, ["anchor"]
    ).selectExpr(
        "doc_id",
        "anchor",
        "if(in_core, loose_parts, 0)"
        " + pmod(xxhash64(anchor, doc_id), if(in_core, core_parts, loose_parts)) AS part",
        "explode(sequence(0, loose_parts + if(in_core, 0, core_parts) - 1)) AS other",
    )
    return partition_pairs.selectExpr(
        "doc_id", "anchor", "least(part, other) AS low", "greatest(part, other) AS high"
    )


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> Columns:
        shingle_sets = compute_shingle_sets(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        edges = np.array(
            find_spanning_edges(shingle_sets, similarity), np.int64
        ).reshape(-1, 2)
        src_ids, dst_ids = tile["doc_id"].to_numpy()[edges].T
        return {"a": src_ids, "b": dst_ids}

    with_texts = tiles.hint("shuffle_hash").join(texts, "doc_id")
    return map_groups(
        with_texts, ["anchor", "low", "high"], verify_tile, "a bigint, b bigint"
    )


def _merge_labels_across_partitions(
    skewed_texts: DataFrame,
    labels: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Update component labels with the remaining edges in oversized neighbourhoods."""
    labelled = skewed_texts.join(labels, "doc_id", "left")
    labelled = labelled.withColumn("label", coalesce("label", "doc_id"))
    buckets = scratch.store(
        "rare_buckets", _prefix_filter_buckets(labelled, similarity, scratch)
    )
    members = scratch.store("rare_members", _build_neighbourhoods(buckets))
    if members.isEmpty():
        return labels
    edges = _find_verified_edges(
        _tiles_across_partitions(members, similarity), skewed_texts, similarity
    )
    return _label_components(
        edges.unionByName(labels.selectExpr("doc_id AS a", "label AS b"))
    )


def _prefix_filter_buckets(
    texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Bucket sets by their rarest shingles (prefix filtering), skipping shingles unique to one set.

    A set's prefix length is one more than the number of its shingles that a matching set may lack.
    All sets rank shingles in the same order, so the rarest shingle shared by two matching sets
    appears in both prefixes.
    """
    layout = BlockLayout(
        estimate_partition_count(texts, CHUNK_BYTES), {"holders": np.int64}
    )

    def pack_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        array_columns = {name: [batch[name].to_numpy()] for name in ("doc_id", "label")}
        return {
            **array_columns,
            "n_shingles": [shingle_sets.lengths],
            "keys": [hashes_to_keys(shingle_sets.values).tobytes()],
        }

    def count_shingles(row: pa.RecordBatch) -> Columns:
        keys = RaggedArray.from_binary(row["keys"], np.int64).values
        unique_keys, doc_frequencies = np.unique(keys, return_counts=True)
        return layout.request(
            row["asker"][0].as_py(), unique_keys, holders=doc_frequencies
        )

    def select_prefixes(row: pa.Table, responses: pa.Table) -> Columns:
        documents = {
            name: row[name][0].values for name in ("doc_id", "label", "n_shingles")
        }
        sizes = documents["n_shingles"].to_numpy()
        shingle_sets = RaggedArray.from_lengths(
            RaggedArray.from_binary(row["keys"], np.int64).values, sizes
        )
        doc_frequencies = layout.answers(responses)["holders"][
            np.unique(shingle_sets.values, return_inverse=True)[1]
        ]
        prefix_lengths = sizes * (100 - similarity.percent) // 100 + (sizes > 0)
        prefix_indices = np.lexsort((doc_frequencies, shingle_sets.owners))[
            RaggedArray.ranges(shingle_sets.bounds[:-1], prefix_lengths).values
        ]
        prefix_indices = prefix_indices[doc_frequencies[prefix_indices] > 1]
        doc_indices = shingle_sets.owners[prefix_indices]
        columns = {name: values.take(doc_indices) for name, values in documents.items()}
        return {**columns, "bucket": shingle_sets.values[prefix_indices]}

    batch_schema = "doc_id array<bigint>, label array<bigint>, n_shingles array<bigint>, keys binary"
    batches = map_texts(texts, pack_batch, batch_schema).withColumn(
        "asker", monotonically_increasing_id()
    )
    batches = scratch.store("bundles", batches)
    counts = map_rows(
        batches.select("asker", "keys"),
        count_shingles,
        f"{REQUEST_SCHEMA}, holders binary",
    )
    responses = layout.look_up(counts, counts.drop("holders"))
    schema = "doc_id bigint, label bigint, n_shingles bigint, bucket bigint"
    return map_cogroups(batches, responses, "asker", select_prefixes, schema)


def _label_components(edges: DataFrame) -> DataFrame:
    labels = connected_components(edges.withColumn("graph", lit("documents")))
    return labels.selectExpr("node AS doc_id", "label")


def _assign_duplicate_groups(sketches: DataFrame, labels: DataFrame) -> DataFrame:
    min_ids = labels.groupBy("label").agg(F.min("doc_id").alias("first"))
    shingle_counts = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    clustered = shingle_counts.join(
        join_summary(labels, min_ids, ["label"]), "doc_id", "left"
    )
    return clustered.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first, doc_id) AS component_id",
        "coalesce(first, doc_id) = doc_id AS kept",
    )
