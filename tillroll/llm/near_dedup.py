"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are merged first. The rest are grouped into LSH *buckets* of
documents that match on a band of their HyperMinHash registers. Buckets are never expanded into
pairs. They are split into *tiles* of bounded size, within which a task estimates similarities from
the sketches, verifies candidate pairs on the full sets, and emits only the edges needed to connect
each component.

Initially each document is assigned to a single tile together with its *anchor*, the smallest id it
shares a bucket with. This connects most of any cluster, however large, in linear time. Buckets that
still contain multiple components are then searched exhaustively, so no candidate is missed.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillroll.llm import hyperminhash
from tillroll.llm.selection import BloomFilter, first_row_per_group, exclude_keys
from tillroll.llm.texts import map_texts, pack_binary, unpack_binary
from tillroll.operators.graph import find_connected_components
from tillroll.operators.joins import null_safe_join, join_lookup
from tillroll.workspace import stage

# A pair is a candidate if its estimate is at most this many standard errors below the threshold.
_STANDARD_ERRORS = 5

# Fixed per-document overhead, added to the shingle count when sizing tiles.
_ROW_WEIGHT = 512

_Sizes = TypeVar("_Sizes", Column, np.ndarray)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: a Jaccard index of at least ``similarity`` on shingles of ``words`` words.

    The band width is chosen so that a pair exactly at the threshold shares no band with probability
    of about ``miss_rate``; this drops steeply for more similar pairs. A tile holds up to two blocks
    of about ``block_shingles`` shingles, a setting that only affects performance.
    """

    words: int = 5
    similarity: float = 0.8
    miss_rate: float = 1e-5
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingles need a word, and similarity must be above 0 and at most 1"
            )

    def is_met(self, intersection: _Sizes, union: _Sizes) -> _Sizes:
        """Check whether these intersection and union sizes meet the threshold, without rounding."""
        threshold = Fraction(self.similarity).limit_denominator(1_000_000)
        return intersection * threshold.denominator >= union * threshold.numerator


def find_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component, and only that document is kept.
    Every edge is verified on the shingles of the full texts, compared as 64-bit hashes.

    A text that is null or has no words matches nothing. A row with a null id also matches nothing;
    it is kept and has a null component. Duplicate rows each produce an output row, and rows with
    the same id share their edges. Empty input returns no rows. Other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    schema = "n_shingles bigint, digest binary, bands array<bigint>"
    banded = stage(
        map_texts(texts, partial(_compute_band_keys, likeness), schema), "bands"
    )
    is_eligible = expr("n_shingles > 0 AND doc_id IS NOT NULL")
    eligible = banded.filter(is_eligible)

    duplicate_sets = eligible.groupBy("digest").agg(F.min("doc_id"), F.count("*"))
    duplicate_sets = stage(
        duplicate_sets.toDF("digest", "first_id", "rows").filter("rows > 1"), "equal"
    )
    duplicate_filter = BloomFilter(duplicate_sets.select("digest"))
    digest = col("digest")
    representatives = first_row_per_group(
        duplicate_filter.passed(eligible, digest), digest, [col("doc_id")]
    )
    distinct_sets = duplicate_filter.stopped(eligible, digest).union(representatives)
    # A set cannot match a different set if even one extra shingle puts it below the threshold.
    can_near_match = likeness.is_met(col("n_shingles"), col("n_shingles") + 1)
    roots = _find_connected_components(
        _find_bucket_members(distinct_sets.filter(can_near_match)), texts, likeness
    )

    rows = banded.select(
        "doc_id", "n_shingles", when(is_eligible, digest).alias("digest")
    )
    rows = null_safe_join(rows, duplicate_sets, "digest", "left")
    rows = rows.withColumn("item", coalesce("first_id", "doc_id"))
    component = coalesce("root", "item")
    return null_safe_join(rows, roots, "item", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns.

    Rows with the same id are kept or dropped together.
    """
    duplicate_ids = (
        find_near_duplicates(documents, likeness).filter("NOT kept").select("doc_id")
    )
    return exclude_keys(documents, documents["doc_id"].cast("bigint"), duplicate_ids)


def _compute_band_keys(
    likeness: SimilarityConfig, texts: pa.Array
) -> dict[str, pa.Array]:
    shingles, offsets = hyperminhash.hash_shingles(texts, likeness.words)
    width = hyperminhash.choose_band_width(likeness.similarity, likeness.miss_rate)
    keys = hyperminhash.compute_band_keys(hyperminhash.sketch(shingles, offsets), width)
    return {
        "n_shingles": np.diff(offsets),
        "digest": [
            hashlib.sha256(shingles[start:end]).digest()
            for start, end in pairwise(offsets.tolist())
        ],
        "bands": pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]),
    }


def _compute_sketches_and_shingles(
    likeness: SimilarityConfig, texts: pa.Array
) -> dict[str, pa.Array]:
    shingles, offsets = hyperminhash.hash_shingles(texts, likeness.words)
    return {
        "n_shingles": np.diff(offsets),
        "registers": [row.tobytes() for row in hyperminhash.sketch(shingles, offsets)],
        "shingles": pack_binary(shingles, offsets * shingles.itemsize),
    }


def _find_bucket_members(banded: DataFrame) -> DataFrame:
    """Return ``bucket``, ``anchor`` (its smallest id), ``doc_id`` and ``weight`` for shared buckets."""
    weight = (col("n_shingles") + _ROW_WEIGHT).alias("weight")
    members = banded.select(explode("bands").alias("bucket"), "doc_id", weight)
    buckets = members.groupBy("bucket").agg(F.min("doc_id"), F.count("*"))
    shared_buckets = stage(
        buckets.toDF("bucket", "anchor", "n").filter("n > 1").drop("n"), "buckets"
    )
    prefiltered = BloomFilter(shared_buckets.select("bucket")).passed(
        members, col("bucket")
    )
    return stage(null_safe_join(prefiltered, shared_buckets, "bucket"), "members")


def _find_connected_components(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``item`` and ``root`` for each bucket member that is connected to a smaller id."""
    anchored = stage(_assign_anchors(members), "anchors")
    candidates = BloomFilter(anchored.select("doc_id")).passed(texts, col("doc_id"))
    schema = "n_shingles bigint, registers binary, shingles binary"
    features = stage(
        map_texts(
            candidates.distinct(),
            partial(_compute_sketches_and_shingles, likeness),
            schema,
        ),
        "sets",
    )

    roots = anchored.select("doc_id", "anchor").limit(0)
    num_unresolved = math.inf
    for seed in count():
        edges = _find_edges(
            _build_anchor_tiles(anchored, likeness, seed), features, likeness
        )
        roots = find_connected_components(edges.union(roots))
        members = stage(_find_unresolved_buckets(members, roots, likeness), "contested")
        # Exhaustive search is quadratic in this count, so repeat the cheap pass while it halves it.
        prev_unresolved = num_unresolved
        num_unresolved = members.filter("NOT is_major AND minor_blocks > 1").count()
        if not 0 < 2 * num_unresolved < prev_unresolved:
            break
        anchored = stage(_assign_anchors(members), "anchors")
    return find_connected_components(
        _find_edges(_build_bucket_tiles(members), features, likeness).union(roots)
    )


def _assign_anchors(members: DataFrame) -> DataFrame:
    min_anchors = members.groupBy("doc_id").agg(F.min("anchor"), F.max("weight"))
    return min_anchors.toDF("doc_id", "anchor", "weight")


def _blocks(weight: Column, likeness: SimilarityConfig) -> Column:
    return ceil(weight / likeness.block_shingles)


def _build_anchor_tiles(
    anchored: DataFrame, likeness: SimilarityConfig, seed: int
) -> DataFrame:
    """Hash-partition each anchor's documents into tiles and replicate the anchor to each tile."""
    non_anchors = anchored.filter("doc_id != anchor")
    block_counts = non_anchors.groupBy("anchor").agg(
        _blocks(F.sum("weight"), likeness).alias("blocks")
    )
    tile = struct(
        "anchor", pmod(xxhash64(lit(seed), "doc_id"), "blocks").alias("block")
    )
    assignments = null_safe_join(non_anchors, block_counts, "anchor").select(
        tile.alias("tile"), explode(array("doc_id", "anchor")).alias("doc_id")
    )
    return assignments.distinct().withColumn("component", col("doc_id"))


def _find_unresolved_buckets(
    members: DataFrame, roots: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the members of buckets that span multiple components, with their ``component``.

    A bucket's major component is the one with the largest total weight. It occupies
    ``major_blocks`` blocks, and the other components together occupy ``minor_blocks``.
    """
    labelled = null_safe_join(
        members, roots.toDF("doc_id", "root"), "doc_id", "left"
    ).select(
        "bucket",
        "anchor",
        "doc_id",
        "weight",
        coalesce("root", "doc_id").alias("component"),
    )
    component_weights = labelled.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        max_by("component", "weight").alias("major"),
        _blocks(F.max("weight"), likeness).alias("major_blocks"),
        _blocks(F.sum("weight") - F.max("weight"), likeness).alias("minor_blocks"),
    )
    unresolved = join_lookup(labelled, buckets.filter("minor_blocks > 0"), "bucket")
    return unresolved.withColumn("is_major", expr("component = major")).drop("major")


def _build_bucket_tiles(unresolved: DataFrame) -> DataFrame:
    """Build tiles that pair each minor-component block with every other block in its bucket."""
    block_pairs = unresolved.selectExpr(
        "bucket",
        "doc_id",
        "component",
        """IF(is_major, minor_blocks + pmod(xxhash64(doc_id), major_blocks),
              pmod(xxhash64(doc_id), minor_blocks)) AS own""",
        "explode(sequence(0, minor_blocks - 1 + IF(is_major, 0, major_blocks))) AS other",
    )
    # Skip self-pairs, since a tile also compares documents within each of its two blocks.
    tile = struct("bucket", least("own", "other"), greatest("own", "other"))
    return block_pairs.filter("own != other").select(
        tile.alias("tile"), "doc_id", "component"
    )


def _find_edges(
    tiles: DataFrame, features: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges between the components found to be connected within each ``tile``.

    Shingles are shuffled to a tile only for documents that have a candidate match in it.
    """
    sketches = null_safe_join(tiles, features.drop("shingles"), "doc_id")
    schema = "doc_id bigint, component bigint, partners array<bigint>"
    candidates = _apply_per_tile(
        sketches, partial(_find_candidate_pairs, likeness), schema
    )
    shingle_sets = null_safe_join(
        candidates, features.select("doc_id", "shingles"), "doc_id"
    )
    return _apply_per_tile(
        shingle_sets,
        partial(_verify_candidate_pairs, likeness),
        "item bigint, other bigint",
    ).drop("tile")


def _apply_per_tile(
    df: DataFrame,
    kernel: Callable[[pa.StructArray], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` per tile and append ``tile``. Most tiles are tiny, so many share a batch."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [pa.record_batch(kernel(tile.values)) for tile in batch["rows"]]
            tile_indices = np.repeat(np.arange(len(results)), list(map(len, results)))
            yield pa.concat_batches(results).append_column(
                "tile", batch["tile"].take(tile_indices)
            )

    payload = struct(*(name for name in df.columns if name != "tile"))
    grouped = (
        df.repartition("tile").groupBy("tile").agg(collect_list(payload).alias("rows"))
    )
    return grouped.mapInArrow(
        process_batches, f"{schema}, tile {df.schema['tile'].dataType.simpleString()}"
    )


def _find_candidate_pairs(
    likeness: SimilarityConfig, tile: pa.StructArray
) -> dict[str, np.ndarray]:
    """Return the documents whose sketch is similar to a sketch in another component.

    Each candidate pair is listed in the ``partners`` of one of its two documents.
    """
    ids = tile.field("doc_id").to_numpy()
    components = tile.field("component").to_numpy()
    sizes = tile.field("n_shingles").to_numpy()
    registers = (
        unpack_binary(tile.field("registers"))[0].view(np.uint16).reshape(len(tile), -1)
    )
    variance = likeness.similarity * (1 - likeness.similarity)

    # Process small components first, so rows in the largest have nothing left to compare against.
    _, inverse, component_sizes = np.unique(
        components, return_inverse=True, return_counts=True
    )
    is_pending = sizes > 0
    is_candidate = np.zeros(len(tile), bool)
    partners = [ids[:0]] * len(tile)
    for row in np.argsort(component_sizes[inverse], kind="stable"):
        others = np.flatnonzero(is_pending & (components != components[row]))
        if is_pending[row] and len(others):
            estimates, num_buckets = hyperminhash.estimate_jaccard(
                registers[row], sizes[row], registers[others], sizes[others]
            )
            threshold = (
                likeness.similarity
                - _STANDARD_ERRORS * np.sqrt(variance / num_buckets)
                - 1 / num_buckets
            )
            matches = others[estimates >= threshold]
            partners[row], is_candidate[matches] = ids[matches], True
            is_candidate[row] |= len(matches) > 0
        is_pending[row] = False
    rows = np.flatnonzero(is_candidate)
    partner_lists = pa.array([partners[row] for row in rows], pa.list_(pa.int64()))
    return {
        "doc_id": ids[rows],
        "component": components[rows],
        "partners": partner_lists,
    }


def _verify_candidate_pairs(
    likeness: SimilarityConfig, tile: pa.StructArray
) -> dict[str, np.ndarray]:
    """Verify pairs on their full shingle sets and link merged components to their smallest id."""
    ids = tile.field("doc_id").to_numpy()
    components = tile.field("component").to_numpy()
    data, offsets = unpack_binary(tile.field("shingles"))
    encoded = pa.array(data.view(np.uint64)).dictionary_encode()
    shingle_sets = np.split(encoded.indices.to_numpy(), offsets[1:-1] // 8)
    sizes = np.diff(offsets) // 8

    roots = components.copy()
    in_current_set = np.zeros(len(encoded.dictionary), bool)
    for row, partners in enumerate(
        tile.field("partners").to_numpy(zero_copy_only=False)
    ):
        in_other_component = (roots != roots[row]) & (sizes > 0)
        if len(partners) and len(
            others := np.flatnonzero(in_other_component & np.isin(ids, partners))
        ):
            in_current_set[shingle_sets[row]] = True
            hits = in_current_set[
                np.concatenate([shingle_sets[other] for other in others])
            ]
            in_current_set[shingle_sets[row]] = False
            intersection = np.add.reduceat(
                hits, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64
            )
            union = sizes[row] + sizes[others] - intersection
            merged_roots = roots[[row, *others[likeness.is_met(intersection, union)]]]
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    relabelled, first_indices = np.unique(
        components[roots != components], return_index=True
    )
    return {"item": relabelled, "other": roots[roots != components][first_indices]}
