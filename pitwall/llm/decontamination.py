"""Detect benchmark contamination in training documents with size-partitioned MinHash containment search.

Jaccard similarity cannot detect a 20-word item inside a 20,000-word document. As in LSH Ensemble (Zhu et al., 2016),
items are therefore partitioned by size, and each partition converts the containment threshold into its own Jaccard
threshold. Each document is split into windows the size of a partition's largest items, and each window is MinHashed.

If a document contains ``c`` of an item's ``s`` shingles, at any positions, the probability that one permutation gives
the item the same MinHash value as one of the windows is at least ``c / (s + window - 1)``. This bound determines the
number of permutations and how many must match. Candidates are then verified by exact shingle comparison.

An item with fewer words than the shingle length is treated as a single shorter shingle, and such items are partitioned
separately. In scripts written without spaces, each character is treated as a word.

Benchmark items are sent to the executors in size-limited blocks. A benchmark that fits in one block requires a single
scan of the corpus and no shuffle.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType
from xxhash import xxh3_64_intdigest

from pitwall.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    iter_item_blocks,
    unused_column_name,
    stored,
    text_or_empty,
    join_findings,
)
from pitwall.llm.tasks import SHINGLE_BATCH_SIZE, mix_hashes, iter_shingles

# Most characters are ASCII, for which a translation table is much faster than a regex.
ASCII_NORMALIZATION_TABLE = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)).lower())
NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")

# Scripts without spaces between words: Thai, Lao, Tibetan and Myanmar; Khmer; kana; Han; half-width kana; rare Han.
UNSPACED_SCRIPT_CHAR = re.compile(r"([฀-႟ក-៿々-ヿ㐀-鿿豈-﫿ｦ-ﾟ\U00020000-\U0003ffff])")


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection.

    A document matches an item if it contains at least the ``containment`` fraction of the item's distinct shingles.
    ``miss_chance`` bounds the false negative probability for a pair exactly at that threshold. ``block_bytes`` limits
    the total size of the items searched in one pass over the corpus; it does not affect the result.
    """

    shingle_words: int = 5
    containment: float = 0.8
    miss_chance: float = 1e-6
    block_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if not (
            0 < self.containment <= 1
            and 0 < self.miss_chance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "Containment and miss chance are shares above 0, and a shingle has at least one word."
            )

    def chance(self, num_shingles: int, window_size: int) -> float:
        """Return a lower bound on the per-permutation collision probability for a leaked item of the given size."""
        return max(1.0, self.containment * num_shingles) / (
            num_shingles + window_size - 1
        )

    def permutations(self, window_size: int) -> int:
        """Return 1.5 times the permutations a partition's smallest item needs, so multiple votes can be required."""
        collision_prob = self.chance(window_size // 2 + 1, window_size)
        return (
            1
            if collision_prob == 1
            else math.ceil(
                1.5 * math.log(self.miss_chance) / math.log1p(-collision_prob)
            )
        )

    def votes_needed(self, num_shingles: int, window_size: int) -> int:
        """Return the most matching permutations (votes) that can be required without exceeding ``miss_chance``."""
        trials = self.permutations(window_size)
        collision_prob = self.chance(num_shingles, window_size)
        miss_prob = 0.0
        for votes in range(trials):
            miss_prob += (
                math.comb(trials, votes)
                * collision_prob**votes
                * (1 - collision_prob) ** (trials - votes)
            )
            if miss_prob > self.miss_chance:
                return votes
        return trials


def split_normalized_words(text: bytes) -> list[bytes]:
    """Split text into case-folded words without punctuation, so that reformatting does not hide a leak."""
    normalized = text.translate(ASCII_NORMALIZATION_TABLE)
    if not normalized.isascii():
        casefolded = NON_ASCII_PUNCTUATION.sub(
            " ", normalized.decode(errors="replace").casefold()
        )
        normalized = " ".join(UNSPACED_SCRIPT_CHAR.split(casefolded)).encode()
    return normalized.split()


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _hash_shingles(word_hashes: np.ndarray, shingle_length: int) -> np.ndarray:
    """Hash every shingle of exactly ``shingle_length`` consecutive words."""
    hashes = word_hashes
    for offset in range(1, shingle_length):
        hashes = mix_hashes(hashes[:-1]) + word_hashes[offset:]
    return hashes


def _minhash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers that each permute the 64-bit hashes. Shorter results are prefixes of longer ones."""
    return np.random.PCG64(0).random_raw(count) | np.uint64(1)


def _window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the column minima of each tumbling window of ``window_size`` rows. The last window may be shorter."""
    num_full_windows = len(values) // window_size
    minima = (
        values[: num_full_windows * window_size]
        .reshape(num_full_windows, window_size, values.shape[1])
        .min(axis=1)
    )
    remainder = values[num_full_windows * window_size :]
    return (
        np.concatenate([minima, remainder.min(axis=0, keepdims=True)])
        if len(remainder)
        else minima
    )


class SizePartition:
    """MinHash index of the items whose shingle count is in ``(window_size / 2, window_size]``."""

    def __init__(
        self,
        window_size: int,
        num_permutations: int,
        hashes_by_item: dict[int, np.ndarray],
    ):
        self.window = window_size
        self.permutations = num_permutations
        multipliers = _minhash_multipliers(num_permutations)
        minima = np.concatenate(
            [
                (hashes[:, None] * multipliers).min(axis=0)
                for hashes in hashes_by_item.values()
            ]
        )
        order = np.argsort(minima)
        self.minima = minima[order]
        self.items = np.repeat(
            np.array(list(hashes_by_item), np.int32), num_permutations
        )[order]
        # A bitmap keyed on the low bits rejects most lookups without a binary search.
        self.low_bits = (4 << len(minima).bit_length()) - 1
        self.occupied = np.zeros(self.low_bits + 1, bool)
        self.occupied[minima.view(np.int64) & self.low_bits] = True

    def votes(self, window_minima: np.ndarray) -> list[np.ndarray]:
        """Return, for each permutation, the items whose MinHash value matches that of any window."""
        values = window_minima[:, : self.permutations].ravel()
        values = values[self.occupied[values.view(np.int64) & self.low_bits]]
        hits = values[
            self.minima.take(self.minima.searchsorted(values), mode="clip") == values
        ]
        return [
            self.items[
                self.minima.searchsorted(hit) : self.minima.searchsorted(hit, "right")
            ]
            for hit in set(hits)
        ]


class BenchmarkIndex:
    """Search index for one block of benchmark items, partitioned by shingle length and shingle count."""

    def __init__(
        self, items: Sequence[tuple[object, bytes]], config: ContaminationConfig
    ):
        self.items, self.search = items, config
        hashes_by_partition: dict[tuple[int, int], dict[int, np.ndarray]] = defaultdict(
            dict
        )
        self.votes_needed = np.zeros(len(items), np.int32)
        for item_idx, (_, text) in enumerate(items):
            if words := split_normalized_words(text):
                shingle_length = min(len(words), config.shingle_words)
                hashes = np.unique(_hash_shingles(_hash_words(words), shingle_length))
                window_size = 1 << (len(hashes) - 1).bit_length()
                hashes_by_partition[shingle_length, window_size][item_idx] = hashes
                self.votes_needed[item_idx] = config.votes_needed(
                    len(hashes), window_size
                )
        self.partitions: dict[int, list[SizePartition]] = defaultdict(list)
        for (shingle_length, window_size), hashes in sorted(
            hashes_by_partition.items()
        ):
            self.partitions[shingle_length].append(
                SizePartition(window_size, config.permutations(window_size), hashes)
            )
        self.multipliers = {
            shingle_length: _minhash_multipliers(
                max(partition.permutations for partition in partitions)
            )
            for shingle_length, partitions in self.partitions.items()
        }

    def candidates(self, words: list[bytes]) -> Sequence[int]:
        """Return the indices of the items that match on enough permutations."""
        word_hashes, votes = _hash_words(words), []
        for shingle_length, partitions in self.partitions.items():
            hashes = _hash_shingles(word_hashes, shingle_length)
            for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
                minima = (
                    hashes[start : start + SHINGLE_BATCH_SIZE, None]
                    * self.multipliers[shingle_length]
                )
                window_size = 1
                for partition in partitions:
                    minima = _window_minima(minima, partition.window // window_size)
                    window_size = partition.window
                    votes += partition.votes(minima)
        if not votes:
            return []
        item_indices, vote_counts = np.unique(np.concatenate(votes), return_counts=True)
        return item_indices[vote_counts >= self.votes_needed[item_indices]].tolist()

    def leaks(self, text: bytes) -> Iterator[tuple[object, float]]:
        """Yield the ID and exact containment of each item that the document matches."""
        words = split_normalized_words(text)
        doc_shingles_by_length = {}
        for item_id, item_text in map(self.items.__getitem__, self.candidates(words)):
            item_words = split_normalized_words(item_text)
            shingle_length = min(len(item_words), self.search.shingle_words)
            if shingle_length not in doc_shingles_by_length:
                doc_shingles_by_length[shingle_length] = set(
                    iter_shingles(words, shingle_length)
                )
            item_shingles = set(iter_shingles(item_words, shingle_length))
            if (
                containment := len(
                    item_shingles & doc_shingles_by_length[shingle_length]
                )
                / len(item_shingles)
            ) >= self.search.containment:
                yield item_id, containment


def _match_benchmark_items(index: BenchmarkIndex, id_type: DataType) -> Column:
    return_type = ArrayType(
        StructType().add("item_id", id_type).add("containment", "double")
    )
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([list(index.leaks(text.as_py())) for text in texts], arrow_type)

    # Marked nondeterministic only to stop Spark from copying the UDF into a filter and evaluating it twice.
    return search.asNondeterministic()(text_or_empty().cast("binary"))


def _with_leaked_items(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig, output_col: str
) -> DataFrame:
    """Add a column of the items that each row matches. Only blocks after the first need an extra corpus scan."""
    id_type = benchmark.schema["item_id"].dataType
    match_exprs = (
        _match_benchmark_items(BenchmarkIndex(items, config), id_type)
        for items in iter_item_blocks(benchmark, config.block_bytes)
    )
    first_expr = next(match_exprs)
    extra_match_dfs = [
        stored(
            select_with_document_key(docs, F.explode(expr).alias(output_col)), "leaks"
        )
        for expr in match_exprs
    ]
    if not extra_match_dfs:
        return docs.withColumn(output_col, first_expr)
    matches_df = (
        reduce(DataFrame.union, extra_match_dfs)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(output_col).alias(output_col))
    )
    return join_findings(docs, stored(matches_df, "leaks")).withColumn(
        output_col, F.concat(first_expr, F.coalesce(output_col, F.array()))
    )


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return a row with ``item_id`` and ``containment`` for each matching pair of ``docs`` row and benchmark item.

    An item shorter than one shingle matches any document that contains its words consecutively. Items and documents
    without words never match. Duplicate items count once, and null IDs are reported as null. An item larger than
    ``block_bytes`` raises ``ValueError``.
    """
    return select_with_document_key(
        _with_leaked_items(docs.select("doc_id", "text"), benchmark, config, "leaks"),
        F.inline("leaks"),
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids`` and their maximum ``containment`` (0 if none match).

    Null and empty texts are not flagged, long texts are searched in full, and the containment threshold is inclusive.
    Duplicate rows get the same result. Existing columns with these names are overwritten; all others pass through. An
    empty corpus returns an empty DataFrame, and an empty benchmark flags no documents.
    """
    leaks_col = unused_column_name(docs)
    output_columns = {
        "contaminated": F.size(leaks_col) > 0,
        "item_ids": F.sort_array(
            F.array_distinct(F.array_compact(F.col(leaks_col)["item_id"]))
        ),
        "containment": F.coalesce(
            F.array_max(F.col(leaks_col)["containment"]), F.lit(0.0)
        ),
    }
    return (
        _with_leaked_items(docs, benchmark, config, leaks_col)
        .withColumns(output_columns)
        .drop(leaks_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that :func:`with_contamination` would flag, leaving all columns unchanged."""
    leaks_col = unused_column_name(docs)
    return (
        _with_leaked_items(docs, benchmark, config, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )
