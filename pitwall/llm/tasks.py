"""Running Python and NumPy inside tasks on bounded pieces of a partition."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

BATCH_ROWS = 8192
SHINGLE_SEED = 42
SHINGLE_BATCH_SIZE = 4096
TEXT_BATCH_BYTES = 8 << 20

# 2**64 divided by the golden ratio, the usual multiplier for hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flat_map(
    rows: DataFrame,
    function: Callable[[bytes], Iterable[tuple]],
    argument: str,
    schema: str,
) -> DataFrame:
    """Replace the column ``argument`` of each row by every tuple that ``function`` makes of its value."""
    carried = rows.drop(argument).schema
    made = StructType.fromDDL(schema)
    made_types = to_arrow_schema(made).types
    names = [*carried.names, *made.names]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.drop_columns([argument])
            found = (
                (at, *item)
                for at, value in enumerate(batch[argument])
                for item in function(value.as_py())
            )
            while chunk := list(islice(found, BATCH_ROWS)):
                origins, *columns = zip(*chunk)
                yield pa.record_batch(
                    [
                        *others.take(list(origins)).columns,
                        *map(pa.array, columns, made_types),
                    ],
                    names,
                )

    return rows.mapInArrow(expand, StructType([*carried, *made]))


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    order: Sequence[Column] = (),
    at_once: int = BATCH_ROWS,
) -> DataFrame:
    """Call ``function`` on batches of about ``at_once`` rows that hold whole groups of an integer ``key``.

    Its second argument numbers the groups of the batch from 0. Unlike ``applyInArrow`` this does not pay for a
    call per group, of which there are billions. The caller must have bounded the size of a group.
    """

    def call(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = batch[key].to_numpy()
        return function(batch, np.r_[0, np.cumsum(keys[1:] != keys[:-1])])

    def regroup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), at_once):
                joined = pa.concat_batches([*unfinished, batch.slice(start, at_once)])
                keys = joined[key].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))
                unfinished = [joined.slice(whole)]
                if whole:
                    yield call(joined.slice(0, whole))
        yield from map(call, unfinished)

    return (
        rows.repartition(key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(regroup, schema)
    )


def chunk_texts(texts: pa.Array, at_once: int = TEXT_BATCH_BYTES) -> list[slice]:
    """Consecutive slices of whole texts. Apart from its first text, each holds less than ``at_once`` bytes."""
    filled = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // at_once
    return [
        slice(*ends)
        for ends in pairwise(
            [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
        )
    ]


class EncodedWords(NamedTuple):
    """The words of some texts in order: the number of each in ``vocabulary``, and the text that it stands in."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray


def encode_words(texts: pa.Array) -> EncodedWords:
    """Split texts that are not null at ASCII white space."""
    split = pc.ascii_split_whitespace(texts)
    encoded = split.flatten().dictionary_encode()
    # White space at either end of a text leaves an empty string there.
    is_word = pc.binary_length(split.flatten()).to_numpy() > 0
    owners = pc.list_parent_indices(split).to_numpy()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word].astype(np.int64),
        owners[is_word],
    )


def find_group_boundaries(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and where the last one ends."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True][: len(keys) + 1])


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hashes with their bits stirred, so that adding the next one depends on the order."""
    spread = hashes * HASH_MULTIPLIER
    return spread ^ spread >> 29


def iter_shingles(words: list[bytes], length: int) -> Iterator[bytes]:
    """Every run of ``length`` words, joined by spaces. Fewer words make one shingle, and no words none."""
    return map(
        b" ".join,
        zip(*(islice(words, skip, None) for skip in range(min(length, len(words))))),
    )


def iter_shingle_hashes(words: list[bytes], length: int) -> Iterator[np.ndarray]:
    """The XXH64 values of :func:`shingles`, a few thousand at a time."""
    hashes = map(xxh64_intdigest, iter_shingles(words, length), repeat(SHINGLE_SEED))
    while len(chunk := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        yield chunk
