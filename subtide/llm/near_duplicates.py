"""Group documents whose sets of word shingles are nearly the same.

Equal texts become one node. The bands of its sketch put each node into buckets, and only nodes that share a
bucket are compared, on their full sets. No bucket is cut short, and none is expanded into its pairs:

1. Each member is compared with the bucket's first. That joins a group of near copies at linear cost.
2. Where a bucket still holds several components, members are ruled out that share too few shingles with all
   other components together. That removes documents which have only boilerplate in common.
3. The rest are compared in tiles of bounded size, by matrix products. Buckets with much the same members share
   their tiles, a bucket's largest component is not compared with itself, and a tile returns only as many links
   as it takes to join its components.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from subtide.functions.skew import salted_join
from subtide.llm.arrays import (
    list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    segment_ids,
)
from subtide.llm.bloom import bloom_semi_join
from subtide.llm.components import connected_components
from subtide.llm.sketching import band_keys, shingle_sets, similarity_sketches
from subtide.llm.tasks import (
    Columns,
    keeps_only_result,
    map_groups,
    map_slices,
    materialize,
    text_bytes,
    text_digest,
    unique_column_name,
)

Sizes = TypeVar("Sizes", Column, np.ndarray)

# In a tile, a text weighs as one member for every so many shingles.
_SHINGLES_PER_WEIGHT_UNIT = 2000
_SHINGLES_PER_MATMUL = 4096
_MEMBER_COLUMNS = ("node", "size", "component")


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are linked, and how such pairs are found.

    A pair of similarity s shares no bucket with a probability of about ``(1 - s ** bins_per_band) ** bands``. By
    default that is 5 in ten million at 0.8, and less than 1 in a billion at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    bins_per_band: int = 6
    members_per_block: int = 400

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.bins_per_band) < 1
        ):
            raise ValueError(
                f"the threshold must be above 0 and at most 1, and all sizes positive: {self}"
            )

    def is_reached(self, common: Sizes, union: Sizes) -> Sizes:
        """Whether an intersection is large enough for its union, in exact arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return common * ratio.denominator >= union * ratio.numerator


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch(batch: pa.RecordBatch) -> Columns:
        shingles, sizes = shingle_sets(batch["text"], similarity.shingle_words)
        sketches = similarity_sketches(
            shingles, sizes, similarity.bands * similarity.bins_per_band
        )
        buckets = matrix_to_list_array(band_keys(sketches, similarity.bands))
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "size": sizes,
            "buckets": buckets,
        }

    texts = docs.select(
        col("doc_id").cast("long"),
        text_digest().alias("digest"),
        text_bytes().alias("text"),
    )
    return map_slices(
        texts, sketch, "doc_id long, digest binary, size long, buckets array<long>"
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """The ``node`` and ``size`` of each member of a ``bucket``, other than its first, the ``pivot``."""
    entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(
        count("*").alias("rows"),
        F.min("node").alias("pivot"),
        bit_xor(xxhash64("node")).alias("members"),
    )
    # Similar texts meet in many bands; of the buckets with the same members, one is enough.
    buckets = (
        shared.filter("rows > 1")
        .groupBy("pivot", "rows", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    buckets = materialize(buckets.drop("members"), "buckets")
    entries = bloom_semi_join(entries, buckets, "bucket")
    members = salted_join(
        entries, buckets.drop("rows"), ["bucket"], left_id="node", left_sizes=buckets
    )
    return members.filter("node != pivot")


def _load_shingle_sets(
    docs: DataFrame, wanted: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The ``shingles`` of the wanted nodes. Reading their texts again costs less than keeping the sets of all."""

    def shingle(batch: pa.RecordBatch) -> Columns:
        shingles, sizes = shingle_sets(batch["text"], similarity.shingle_words)
        return {
            "node": batch["node"],
            "shingles": list_array(shingles.view(np.int64), lengths_to_offsets(sizes)),
        }

    texts = bloom_semi_join(
        docs.select(text_digest().alias("digest"), text_bytes().alias("text")),
        wanted,
        "digest",
    )
    texts = texts.groupBy("digest").agg(F.first("text").alias("text"))
    return map_slices(
        texts.join(wanted, "digest").select("node", "text"),
        shingle,
        "node long, shingles array<long>",
    )


def _links_to_pivots(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = members.select(col("node").alias("member"), "pivot").distinct()
    # Renamed alike, the sets of both sides come from one shuffle.
    pairs = salted_join(
        pairs, sets.toDF("pivot", "of_pivot"), ["pivot"], left_id="member"
    )
    pairs = pairs.join(sets.toDF("member", "of_member"), "member")
    common = F.size(array_intersect("of_member", "of_pivot")).cast("long")
    union = F.size("of_member") + F.size("of_pivot") - common
    return pairs.filter(similarity.is_reached(common, union)).select("member", "pivot")


def _with_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_mixed_buckets(members: DataFrame) -> DataFrame:
    """The buckets with several components, with the ``largest`` of those and the weight of all ``rows``."""
    weight = F.sum(ceil(col("size") / _SHINGLES_PER_WEIGHT_UNIT)).alias("weight")
    shares = members.groupBy("bucket", "component").agg(weight)
    buckets = shares.groupBy("bucket").agg(
        F.sum("weight").alias("rows"),
        F.max(struct("weight", "component")).alias("largest"),
    )
    return buckets.filter("rows > largest.weight")


def _join_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    return salted_join(
        members.select("bucket", *_MEMBER_COLUMNS),
        buckets,
        ["bucket"],
        left_id="node",
        left_sizes=buckets,
    )


def _filter_to_mixed_buckets(members: DataFrame) -> DataFrame:
    return _join_buckets(
        members, materialize(_find_mixed_buckets(members), "mixed-buckets")
    )


def _find_candidate_nodes(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The nodes that have enough ``shingles`` in other components for a link to one, with just those shingles."""
    nodes = (
        members.select(*_MEMBER_COLUMNS)
        .distinct()
        .join(bloom_semi_join(sets, members, "node"), "node")
    )
    nodes = materialize(nodes, "unsettled-shingles")
    holdings = nodes.select(*_MEMBER_COLUMNS, explode("shingles").alias("shingle"))
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    shared = (
        holdings.groupBy("shingle")
        .agg(count("*").alias("rows"), is_shared)
        .filter("is_shared")
    )
    shared = materialize(shared.drop("is_shared"), "shared-shingles")
    held = salted_join(
        holdings,
        shared.select("shingle"),
        ["shingle"],
        left_id="node",
        left_sizes=shared,
    )
    reduced = held.groupBy("node", "size").agg(
        collect_list("shingle").alias("shingles")
    )
    return reduced.filter(
        similarity.is_reached(F.size("shingles").cast("long"), col("size"))
    ).drop("size")


def _block_counts(similarity: SimilarityConfig) -> tuple[Column, Column]:
    """How many blocks a bucket's largest component fills, and how many its other members."""
    largest = col("largest.weight")
    size = similarity.members_per_block
    return ceil(largest / size), ceil((col("rows") - largest) / size)


def _merge_overlapping_buckets(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge overlapping buckets into one, wherever its tiles take fewer copies of the members than theirs would."""
    own_blocks, other_blocks = _block_counts(similarity)
    copies = (
        col("rows") * other_blocks + (col("rows") - col("largest.weight")) * own_blocks
    )
    described = struct("rows", "bucket", "largest")

    # A bucket's pool is named after the heaviest bucket that any of its members is in.
    named = members.withColumn(
        "heaviest", F.max(described).over(Window.partitionBy("node"))
    )
    buckets = named.groupBy("rows", "bucket", "largest").agg(
        xxhash64(F.max("heaviest")).alias("pool")
    )
    buckets = materialize(buckets, "pooled-buckets")
    pools = _find_mixed_buckets(
        _join_buckets(members, buckets)
        .select(col("pool").alias("bucket"), *_MEMBER_COLUMNS)
        .distinct()
    )
    apart = buckets.groupBy(col("pool").alias("bucket")).agg(
        F.sum(copies).alias("copies_apart")
    )
    cheaper = pools.join(apart, "bucket").filter(copies < col("copies_apart"))
    cheaper = materialize(
        cheaper.select(col("bucket").alias("pool"), described.alias("merged")), "pools"
    )

    chosen = materialize(
        salted_join(buckets, cheaper, ["pool"], "left", left_id="bucket"),
        "chosen-buckets",
    )
    merged = _join_buckets(members, chosen).withColumn(
        "merged", coalesce("merged", described)
    )
    return merged.select("merged.*", *_MEMBER_COLUMNS).distinct()


def _assign_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Deal a bucket's members into blocks, its largest component apart, and give each pair of blocks a ``tile``."""
    own_blocks, other_blocks = _block_counts(similarity)
    in_largest = col("component") == col("largest.component")
    draw = xxhash64("node")
    block = when(in_largest, other_blocks + pmod(draw, own_blocks)).otherwise(
        pmod(draw, other_blocks)
    )
    partners = when(in_largest, other_blocks).otherwise(other_blocks + own_blocks)
    met = members.withColumn("partner", explode(sequence(lit(0), partners - 1)))
    tile = struct(
        F.least(block, "partner").alias("low"), greatest(block, "partner").alias("high")
    )
    return met.select("bucket", tile.alias("tile"), "component", "size", "shingles")


def _intersection_sizes(sets: pa.Array) -> np.ndarray:
    owners = segment_ids(pc.list_value_length(sets).to_numpy())
    columns = sets.flatten().dictionary_encode().indices.to_numpy()
    stripes, columns = np.divmod(columns, _SHINGLES_PER_MATMUL)
    common = np.zeros((len(sets), len(sets)), np.int64)
    for held in np.split(
        np.argsort(stripes, kind="stable"), np.cumsum(np.bincount(stripes))[:-1]
    ):
        incidence = np.zeros((len(sets), columns[held].max() + 1), np.float32)
        incidence[owners[held], columns[held]] = 1
        common += (incidence @ incidence.T).astype(np.int64)
    return common


def _spanning_links(tile: pa.Table, similarity: SimilarityConfig) -> Columns:
    """Link each component in a tile to the least one that it is connected with there."""
    sizes = tile["size"].to_numpy()
    components = tile["component"].to_numpy()
    common = _intersection_sizes(tile["shingles"].combine_chunks())
    linked = similarity.is_reached(common, sizes[:, None] + sizes - common) | (
        components[:, None] == components
    )
    least = components
    while (
        lower := np.where(linked, least, least.max()).min(axis=1)
    ).tolist() != least.tolist():
        least = lower
    return {
        "node": components[least != components],
        "component": least[least != components],
    }


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = materialize(_bucket_members(nodes), "members")
    candidates = members.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    candidates = materialize(
        nodes.select("node", "digest").join(candidates, "node"), "candidates"
    )
    sets = materialize(_load_shingle_sets(docs, candidates, similarity), "shingles")
    components = connected_components(_links_to_pivots(members, sets, similarity))

    unsettled = materialize(
        _filter_to_mixed_buckets(_with_component_ids(members, components)), "unsettled"
    )
    if unsettled.isEmpty():
        return components
    contenders = materialize(
        _find_candidate_nodes(unsettled, sets, similarity), "contenders"
    )
    contested = materialize(
        _filter_to_mixed_buckets(unsettled.join(contenders, "node", "left_semi")),
        "contested",
    )
    if contested.isEmpty():
        return components
    tiles = _assign_tiles(
        _merge_overlapping_buckets(contested, similarity).join(contenders, "node"),
        similarity,
    )
    ddl = "node long, component long"
    links = map_groups(
        tiles, ["bucket", "tile"], lambda tile: _spanning_links(tile, similarity), ddl
    )
    return connected_components(components.union(links))


@keeps_only_result
def _grouped(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    rows = materialize(_compute_sketches(docs, similarity), "sketches")
    nodes = (
        rows.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            count("*").alias("rows"),
            F.min("doc_id").alias("doc_id"),
            F.first("buckets").alias("buckets"),
        )
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    labelled = _with_component_ids(
        nodes.select("node", "digest", "doc_id"),
        _find_components(docs, nodes, similarity),
    )

    first = F.min(
        struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", "digest")
    ).alias("first")
    groups = materialize(
        labelled.groupBy("component").agg(count("*").alias("rows"), first), "groups"
    )
    texts = salted_join(
        labelled, groups, ["component"], left_id="node", left_sizes=groups
    )
    rows = salted_join(
        rows,
        texts.select("digest", "first"),
        ["digest"],
        "left",
        left_id="doc_id",
        left_sizes=nodes,
    )
    is_first = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("digest") == col("first.digest")
    )
    return rows.select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        (col("first").isNull() | is_first).alias("kept"),
        "digest",
    )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """For each row: ``doc_id``, ``n_shingles``, ``component_id`` and whether the row is the one ``kept``.

    ``component_id`` is the smallest id that links lead to, and the row with that id is kept. Texts are shingled
    whole. One that is null or has no word is linked with nothing, and kept. Repeated rows each get the same result.
    A null id counts as the largest. Other columns are ignored, and no rows give no rows.
    """
    return _grouped(docs, similarity).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """The rows that ``group_near_duplicates`` keeps, with all their columns; a repeated row stays once."""
    key = unique_column_name(docs, "key")
    kept = (
        _grouped(docs, similarity)
        .filter("kept")
        .select(struct("doc_id", "digest").alias(key))
        .distinct()
    )
    keyed = docs.withColumn(
        key,
        struct(
            col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")
        ),
    )
    return keyed.dropDuplicates([key]).join(kept, key, "left_semi").drop(key)
