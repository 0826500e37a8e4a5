"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

A single tree over the whole corpus would saturate its upper-level bitmaps and prune nothing. Instead, identical
sets are deduplicated, the rest are bucketed into cells so that every similar pair shares a cell, and trees are
built and traversed per cell. Trees also cannot prune within a large cluster of near-duplicates, so those
clusters are detected first and handled separately.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratehouse.llm.corpus import read_documents
from cratehouse.llm.frames import (
    FieldArrays,
    map_text_batches,
    pack_rows,
    unpack_rows,
    sanitize_text,
)
from cratehouse.llm.links import all_links, spanning_links
from cratehouse.llm.tiles import BLOCK_SHINGLES
from cratehouse.llm.words import distinct, split_words, window_hashes
from cratehouse.operators.components import label_connected_components
from cratehouse.operators.joins import NARROW_ROWS, lookup, sparse_lookup
from cratehouse.scratch import materialize

# Shingles that reach the threshold in the sample are hot keys. They affect only load balancing, never the join result.
_PROFILE_FRACTION = 0.01
_HOT_SHINGLE_SAMPLE_THRESHOLD = 10
_MAX_HOT_SHINGLES = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if the Jaccard similarity of their ``width``-word shingles is at least ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word or more, and the percentage must be from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing."""
        return [
            distinct(hashes)
            for hashes in window_hashes(split_words(pc.ascii_lower(texts)), self.width)
        ]

    def posted(self, shingles: np.ndarray) -> np.ndarray:
        """Return a set's lowest hashes to index: those up to a fixed cutoff, or the prefix length if that is more.

        Prefix filtering is valid under any global shingle ordering, so only these need to be ranked by frequency.
        """
        max_hash = np.uint64(
            (2**64 - 1) * min(3 * (100 - self.percent) // 2 + 10, 100) // 100
        )
        prefix_length = len(shingles) * (100 - self.percent) // 100 + 1
        return shingles[: max(shingles.searchsorted(max_hash, "right"), prefix_length)]


def link_similar(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``n_links`` and ``is_first`` to each document.

    ``component_id`` is the smallest ``doc_id`` in the document's connected component; ``n_links`` counts the other
    rows it links to; ``is_first`` flags one row per component, the one with that id. Every link is found without
    materializing the pairs. A cell larger than ``block_shingles`` is split into blocks, and each task processes
    two. Cost is linear for exact duplicates and for near-duplicates close to a cluster centre; more distant
    members of a cluster are compared with all the others, with the work distributed across all tasks.

    A text shorter than the shingle width yields one shingle. Null texts and texts without words have no links.
    The threshold is inclusive. Each row is treated as a separate document, even if the row or its id is duplicated,
    and ``component_id`` is null only if every id in the component is null. Empty input returns no rows.
    """
    labelled = _label_documents(documents, similarity, all_links, block_shingles)
    return unpack_rows(labelled, "n_shingles", "component_id", "n_links", "is_first")


def group_similar(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Compute exactly the same components as :func:`link_similar`, but without ``n_links``.

    Texts already known to be connected are not compared, so cost is roughly linear in the size of a near-duplicate
    cluster even if its members are not all pairwise linked. Prefer this function for deduplication.
    """
    labelled = _label_documents(documents, similarity, spanning_links, block_shingles)
    return unpack_rows(labelled, "n_shingles", "component_id", "is_first")


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents transitively, at 90% Jaccard similarity on three-word shingles."""
    linked = link_similar(
        read_documents(spark, data_dir).select("doc_id", "text"),
        SimilarityConfig(width=3, percent=90),
    )
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def _label_documents(
    documents: DataFrame,
    similarity: SimilarityConfig,
    find_links: Callable[..., DataFrame],
    block_shingles: int,
) -> DataFrame:
    """Return each document as a ``row`` struct, with its shingle count and component labels based on ``find_links``."""

    def summarize_sets(batch: pa.Array) -> FieldArrays:
        sets = similarity.sets(batch)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "n_posted": [len(similarity.posted(shingles)) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        }

    packed = pack_rows(
        documents,
        set=map_text_batches(
            summarize_sets, "n_shingles bigint, n_posted bigint, digest binary"
        ),
    )
    with_row_ids = packed.select(
        "row", "set.*", F.monotonically_increasing_id().alias("row_id")
    )
    rows = materialize(with_row_ids, "documents", compression="zstd")
    texts = rows.select("row_id", "row.text").select(
        "row_id", sanitize_text().alias("text")
    )

    sets = rows.where("n_shingles > 0").groupBy(
        F.col("digest").alias("set_digest"), "n_shingles", "n_posted"
    )
    first_row = F.expr(
        "min(struct(row.doc_id IS NULL AS unnamed, row.doc_id, row_id)) AS first"
    )
    sets = materialize(
        sets.agg(
            F.min("row_id").alias("set_id"), F.count("*").alias("copies"), first_row
        ),
        "sets",
    )

    members = _assign_cells(texts, sets, similarity)
    links = find_links(
        texts, members, similarity.sets, similarity.percent, block_shingles
    )
    return sparse_lookup(
        rows, _label_components(rows, sets, links), "row_id", "linked_row"
    ).selectExpr(
        "row",
        "n_shingles",
        "coalesce(component_id, row.doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(is_first, true) AS is_first",
    )


def _build_postings(
    texts: DataFrame, duplicates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build inverted index postings (``set_id``, ``shingle``) for all texts not in ``duplicates``."""

    def extract_shingles(batch: pa.Array) -> FieldArrays:
        return {
            "shingles": [
                similarity.posted(shingles).view(np.int64)
                for shingles in similarity.sets(batch)
            ]
        }

    posted = map_text_batches(extract_shingles, "shingles array<bigint>").alias(
        "posted"
    )
    deduplicated = sparse_lookup(texts, duplicates, "row_id", "repeat").where(
        "repeat IS NULL"
    )
    return deduplicated.select("row_id", posted).selectExpr(
        "row_id AS set_id", "explode(posted.shingles) AS shingle"
    )


def _find_hot_shingles(profile: DataFrame) -> DataFrame:
    """Return the most frequent sampled shingles, with estimated document frequency and a representative set id."""
    counts = profile.groupBy("shingle").agg(
        F.count("*").alias("seen"), F.min("set_id").alias("hot_leader")
    )
    hot_keys = materialize(
        counts.where(F.col("seen") >= _HOT_SHINGLE_SAMPLE_THRESHOLD), "hot"
    )
    if hot_keys.count() > _MAX_HOT_SHINGLES:
        hot_keys = materialize(
            hot_keys.orderBy(F.desc("seen"), "shingle").limit(_MAX_HOT_SHINGLES), "hot"
        )
    return hot_keys.select(
        "shingle",
        F.ceil(F.col("seen") / _PROFILE_FRACTION).alias("hot_holders"),
        "hot_leader",
    )


def _assign_cells(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per set and ``cell``, with ``set_id``, ``n_shingles``, ``copies`` and ``is_resident``.

    Uses prefix filtering: similar sets share one of their rarest shingles (Chaudhuri et al., ICDE 2006). A cell is
    keyed by the first set containing that shingle and a size class, so a cluster of duplicates lands in a few
    cells rather than one per shingle. A set with no shared shingle in its prefix is not assigned to any cell.
    """
    duplicates = texts.selectExpr("row_id AS repeat").join(
        sets, F.expr("repeat = set_id"), "left_anti"
    )
    duplicates = materialize(duplicates, "repeats")
    hot_keys = F.broadcast(
        _find_hot_shingles(
            _build_postings(
                texts.sample(_PROFILE_FRACTION, seed=0), duplicates, similarity
            )
        )
    )

    # Salt hot shingles to avoid skew; their frequency and leader come from the sample instead.
    postings = _build_postings(texts, duplicates, similarity).join(
        hot_keys, "shingle", "left"
    )
    postings = postings.selectExpr(
        "shingle", "set_id", "IF(hot_leader IS NULL, 0, set_id) AS salt"
    )
    by_shingle = Window.partitionBy("shingle", "salt")
    counts = postings.withColumns(
        {
            "holders": F.count("*").over(by_shingle),
            "leader": F.min("set_id").over(by_shingle),
        }
    )
    frequencies = counts.join(hot_keys, "shingle", "left").selectExpr(
        "set_id",
        "coalesce(hot_holders, holders) AS holders",
        "coalesce(hot_leader, leader) AS leader",
    )
    shared = (
        frequencies.where("holders > 1")
        .repartition("set_id")
        .groupBy(*frequencies.columns)
        .count()
    )

    by_frequency_desc = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), F.desc("leader")
    )
    in_prefix = (
        f"n_posted - as_common <= n_shingles * {100 - similarity.percent} DIV 100"
    )
    cumulative = shared.withColumn("as_common", F.sum("count").over(by_frequency_desc))
    prefixes = cumulative.join(sets, "set_id").where(in_prefix)

    # A pair is compared in the size class of its smaller set. The size class is the bit length of the set's size.
    size_class = "length(bin(n_shingles))"
    classes = f"sequence(length(bin(n_shingles * {similarity.percent} DIV 100)), {size_class})"
    cells = prefixes.withColumn("class", F.explode(F.expr(classes))).withColumn(
        "cell", F.xxhash64("leader", "class")
    )
    members = cells.selectExpr(
        "set_id", "n_shingles", "copies", "cell", f"class = {size_class} AS is_resident"
    )
    return materialize(members.distinct(), "cells")


def _label_components(rows: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``component_id``, ``n_links`` and ``is_first`` for each ``linked_row``."""
    degrees = links.groupBy(F.col("node").alias("set_id")).agg(
        F.sum("links").alias("links")
    )
    linked = sets.join(degrees, "set_id", "left").selectExpr(
        "set_id",
        "set_digest",
        "first AS own_first",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    components = label_connected_components(
        linked.where("n_links > 0"), "set_id", links.where("node <> parent")
    )
    linked = materialize(components, "components")
    first_rows = linked.groupBy(F.col("group_key").alias("component")).agg(
        F.min("own_first").alias("first")
    )

    members = lookup(
        rows.select("row_id", "digest"),
        linked,
        "digest",
        "set_digest",
        growth=NARROW_ROWS,
    )
    labels = lookup(
        members.where("n_links > 0"),
        first_rows,
        "group_key",
        "component",
        growth=NARROW_ROWS,
    ).selectExpr(
        "row_id AS linked_row",
        "first.doc_id AS component_id",
        "n_links",
        "first.row_id = row_id AS is_first",
    )
    return materialize(labels, "components")
