"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Hamming distances are computed from each distinct fingerprint to a set of reference fingerprints, the pivots. By the
triangle inequality, the largest difference between two fingerprints' pivot distances is a lower bound on their own
distance. This prunes nearly all pairs, and only the rest are compared (Micó, Oncina and Vidal, 1994).

To distribute the search, fingerprints are partitioned into cells. Two fingerprints within ``k`` bits match on at least
one of ``k + 1`` bit blocks and share that block's cell. Oversized cells are split recursively on their remaining bits
until all are small. No connectivity is lost, and a cell emits at most one edge per member.
"""

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.corpus import (
    DOCUMENT_KEY,
    semi_join_documents,
    select_with_document_key,
    stored,
    text_or_empty,
    anti_join_documents,
)
from pitwall.llm.expressions import bind_once
from pitwall.llm.tasks import flat_map, map_groups, iter_shingle_hashes
from pitwall.operators.components import connected_components
from pitwall.operators.joins import join_summary

FINGERPRINT_BITS = 64

# Fingerprints are uniformly distributed, so random pivots work best.
PIVOTS = np.random.PCG64(0).random_raw(32).view(np.int64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash, the bitwise majority of the shingle hashes, as a signed integer. Ignores ASCII case."""
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for hashes in iter_shingle_hashes(text.lower().split(), shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distances between fingerprints and pivots, with one row per pivot."""
    return np.bitwise_count((PIVOTS[:, None] ^ fingerprints).view(np.uint64)).view(
        np.int8
    )


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int, max_cell: int
) -> DataFrame:
    """Return edges ``one, other`` with the same connectivity as all ``fingerprint`` pairs within ``max_distance``."""
    pending_df = distinct_df.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    small_cell_dfs = []
    while True:
        assigned_df = stored(
            _assign_to_cells(pending_df, max_distance + 1), "simhash-cells"
        )
        splittable_df = assigned_df.filter(
            FINGERPRINT_BITS - F.bit_count("mask") > max_distance
        )
        oversized_df = stored(
            splittable_df.groupBy("cell").count().filter(F.col("count") > max_cell),
            "simhash-crowded",
        )
        if oversized_df.isEmpty():
            break
        small_cell_dfs.append(assigned_df.join(oversized_df, "cell", "left_anti"))
        pending_df = assigned_df.join(oversized_df, "cell", "left_semi")
    cells_df = reduce(DataFrame.unionByName, small_cell_dfs, assigned_df)
    # Compute each cell's distance table after the shuffle, because it is four times the size of the fingerprints.
    first_pivot_distance = F.bit_count(F.col("fingerprint").bitwiseXOR(int(PIVOTS[0])))
    search = partial(_search_cells, max_distance=max_distance)
    return map_groups(
        cells_df.drop("mask"),
        "cell",
        search,
        "one BIGINT, other BIGINT",
        order=[first_pivot_distance],
    )


def _assign_to_cells(fingerprints_df: DataFrame, n_blocks: int) -> DataFrame:
    """Split the bits outside each fingerprint's ``mask`` into blocks, and assign it to one cell per block."""
    mask = F.col("mask")

    def extend_mask(positions: Column, block: int) -> Column:
        block_bits = F.filter(positions, lambda _, i: i % n_blocks == block)
        return F.aggregate(
            block_bits,
            mask,
            lambda acc, bit: acc.bitwiseOR(
                F.call_function("shiftleft", F.expr("1L"), bit)
            ),
        )

    free_bits = F.filter(
        F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)),
        lambda bit: F.bit_get(mask, bit) == 0,
    )
    masks = bind_once(
        free_bits,
        lambda positions: F.array(
            *(extend_mask(positions, block) for block in range(n_blocks))
        ),
    )
    exploded_df = fingerprints_df.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded_df.withColumn(
        "cell", F.xxhash64(mask, mask.bitwiseAND(F.col("fingerprint")))
    )


def _search_cells(
    batch: pa.RecordBatch, cells: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link each cell member to its component's first member. Cells must be sorted by distance to the first pivot."""
    fingerprints = batch["fingerprint"].to_numpy()
    pivot_distances = compute_pivot_distances(fingerprints)
    sort_keys = cells * (2 * FINGERPRINT_BITS + 1) + pivot_distances[0]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")
    indices = active = np.arange(len(batch))
    roots = indices.copy()
    for offset in count(1):
        active = active[active + offset < window_ends[active]]
        if not len(active):
            break
        unmerged = active[roots[active] != roots[active + offset]]
        lower_bounds = np.abs(
            pivot_distances.take(unmerged, axis=1)
            - pivot_distances.take(unmerged + offset, axis=1)
        ).max(axis=0)
        candidates = unmerged[lower_bounds <= max_distance]
        distances = np.bitwise_count(
            (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
                np.uint64
            )
        )
        matched = candidates[distances <= max_distance]
        roots = _union_components(roots, matched, matched + offset)
    is_non_root = roots != indices
    return pa.record_batch(
        {"one": fingerprints[is_non_root], "other": fingerprints[roots[is_non_root]]}
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, max_cell: int = 1024
) -> DataFrame:
    """Return one row per input row with its ``fingerprint``, its group's ``component_id`` and an ``is_first`` flag.

    A group is a connected component of fingerprints at most ``max_distance`` bits apart, identified by its smallest
    ``doc_id``. Null IDs sort last, and ties are broken by text hash. ``max_cell`` bounds the work per task and does
    not affect the result.

    Null, empty and blank texts have fingerprint 0 and are grouped like any other; long texts are hashed in full.
    Duplicate rows get the same result. Other columns are ignored, and empty input produces empty output.
    """
    texts_df = select_with_document_key(
        docs, text_or_empty().cast("binary").alias("text")
    )
    fingerprints_df = flat_map(
        texts_df,
        lambda text: [(fingerprint(text, shingle_words),)],
        "text",
        "fingerprint BIGINT",
    )
    fingerprints_df = stored(fingerprints_df, "simhash-fingerprints")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "simhash-distinct",
    )

    edges_df = stored(
        link_fingerprints(distinct_df, max_distance, max_cell).distinct(),
        "simhash-links",
    )
    components_df = connected_components(edges_df, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    membership_df = distinct_df.join(components_df, "fingerprint", "left")
    membership_df = membership_df.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    representatives_df = membership_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    labeled_df = join_summary(
        membership_df.drop("first"), representatives_df, ["component"]
    )
    return fingerprints_df.join(labeled_df, "fingerprint").select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the first row of each group from :func:`near_duplicate_groups`, with all columns unchanged."""
    key_counts_df = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
    )
    duplicates_df = stored(
        key_counts_df.filter("NOT is_first OR count > 1"), "simhash-surplus"
    )
    unique_df = anti_join_documents(docs, duplicates_df)
    repeated_firsts_df = duplicates_df.filter("is_first")
    return (
        unique_df
        if repeated_firsts_df.isEmpty()
        else unique_df.union(
            _deduplicate_by_document_key(semi_join_documents(docs, repeated_firsts_df))
        )
    )


def _deduplicate_by_document_key(docs: DataFrame) -> DataFrame:
    # Spark also applies the window group limit before the shuffle, so a heavily duplicated key cannot cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(
            F.xxhash64(F.col("row").cast("string"))
        )
    )
    ranked_df = select_with_document_key(docs, F.struct("*").alias("row")).withColumn(
        "delivery", row_number
    )
    return ranked_df.filter("delivery = 1").select("row.*")
