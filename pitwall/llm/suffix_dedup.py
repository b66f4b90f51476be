"""Exact substring deduplication using suffix sorting with bucket-pointer refinement.

Suffixes start in buckets of equal q-grams. A bucket is refined by sorting its suffixes on the bucket pointers of the
suffixes at a fixed offset, and the refined pointers serve as the keys of the next refinement (Schürmann and Stoye,
2007). Once the sort depth reaches ``min_length`` bytes, each bucket with several suffixes is a repeated substring. The
order beyond that depth does not matter, so sorting stops there.

One row per suffix would be twenty times the corpus size, so suffixes are shuffled in groups. A *window* is the first
``min_length`` bytes of a suffix, and its *anchor* (minimizer) is the q-gram in it with the smallest hash. Consecutive
windows usually share their anchor and form a *segment*. Equal windows have the same anchor at the same offset, so:

1. Segments with a unique anchor contain no repeats, and their content is never extracted.
2. The rest are grouped into *cells* by anchor and deduplicated, with the occurrence count as their weight.
3. An oversized cell is split by the bytes around its anchor, down to single windows if necessary.
4. Each task sorts the suffixes of complete cells.

Anchor hashes only select the candidates to compare. Window equality is decided on the actual bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    stored,
    text_or_empty,
    join_findings,
    replace_text,
)
from pitwall.llm.expressions import merge_spans, remove_byte_spans
from pitwall.llm.tasks import HASH_MULTIPLIER, flat_map, map_groups, mix_hashes

# Length in bytes of the q-grams that define the initial buckets.
INITIAL_GRAM_LENGTH = 4

# Texts are scanned for anchors in chunks small enough for a position to fit in the low bits of a hash.
POSITION_BITS = 17
CHUNK_SIZE = 1 << POSITION_BITS - 1

# Number of anchor offset ranges that an oversized cell is split into.
FAN_OUT = 6


def _prefix_doubling_offsets(length: int, target_length: int) -> Iterator[int]:
    """Yield the offsets that grow a prefix from ``length`` to ``target_length``, combining two prefixes per step."""
    while length < target_length:
        yield (step := min(length, target_length - length))
        length += step


def compute_bucket_pointers(
    grams: np.ndarray, gram_length: int, depth: int
) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    ``grams`` holds a key for the first ``gram_length`` bytes of each suffix. Pointers are undefined for suffixes
    shorter than ``depth``.
    """
    pointers = np.empty(len(grams), np.int64)

    def refine(
        suffixes: np.ndarray,
        positions: np.ndarray,
        keys: np.ndarray,
        offsets: list[int],
    ) -> None:
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        pointers[suffixes] = np.maximum.accumulate(
            np.where(is_boundary[:-1], positions, 0)
        )
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        if offsets and is_tied.any():
            suffixes = suffixes[is_tied]
            positions = positions[is_tied]
            keys = pointers[suffixes] << 32 | pointers.take(
                suffixes + offsets[0], mode="clip"
            )
            refine(suffixes, positions, keys, offsets[1:])

    indices = np.arange(len(grams), dtype=np.int32)
    refine(indices, indices, grams, list(_prefix_doubling_offsets(gram_length, depth)))
    return pointers


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for finding repeats of at least ``min_length`` bytes.

    ``max_cell`` caps the segments per cell. It bounds the work per task and does not affect the result.
    """

    min_length: int = 200
    max_cell: int = 1024

    def __post_init__(self) -> None:
        if not (
            INITIAL_GRAM_LENGTH <= self.min_length <= CHUNK_SIZE and self.max_cell > 0
        ):
            raise ValueError(
                f"Repeats are {INITIAL_GRAM_LENGTH} to {CHUNK_SIZE} bytes long, and a cell holds a segment."
            )

    @property
    def anchor_length(self) -> int:
        return self.min_length // 4

    @property
    def anchor_offsets(self) -> int:
        return self.min_length - self.anchor_length + 1

    def segments(self, text: bytes) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``cell, start, windows, lead, weight`` per segment; ``lead`` is the anchor's offset in the segment.

        Consecutive identical segments, as in periodic text, are collapsed into one whose ``weight`` is their count.
        """
        for chunk_start in range(0, len(text) - self.min_length + 1, CHUNK_SIZE):
            chunk = text[chunk_start : chunk_start + CHUNK_SIZE + self.min_length - 1]
            hashes = np.frombuffer(chunk, np.uint8).astype(np.uint64)
            for step in _prefix_doubling_offsets(1, self.anchor_length):
                hashes = mix_hashes(hashes[:-step]) + hashes[step:]
            minimizers = (
                hashes * HASH_MULTIPLIER >> POSITION_BITS << POSITION_BITS
                | np.arange(len(hashes), dtype=np.uint64)
            )
            for step in _prefix_doubling_offsets(1, self.anchor_offsets):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            starts = [
                0,
                *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist(),
            ]
            anchors = minimizers[starts].view(np.int64) % (1 << POSITION_BITS)
            chunk_segments, previous_content = [], b""
            for cell, anchor, start, end in zip(
                hashes[anchors].view(np.int64).tolist(),
                anchors.tolist(),
                starts,
                [*starts[1:], len(minimizers)],
            ):
                if (
                    content := chunk[start : end + self.min_length - 1]
                ) == previous_content:
                    chunk_segments[-1][-1] += 1
                else:
                    chunk_segments.append(
                        [cell, chunk_start + start, end - start, anchor - start, 1]
                    )
                previous_content = content
            yield from chunk_segments

    def sort_cells(self, batch: pa.RecordBatch, cell_ids: np.ndarray) -> pa.RecordBatch:
        """Return the offsets of the ``first`` and ``last`` repeated window for each segment that has one."""
        contents = batch["content"].to_pylist()
        lengths = np.array(list(map(len, contents)))
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(
            b"".join([*contents, bytes(INITIAL_GRAM_LENGTH - 1)]), np.uint8
        )
        offsets = np.arange(lengths.sum()) - np.repeat(starts, lengths)

        # Windows can only match if they are in the same cell and at the same offset from the anchor.
        alignment_keys = (
            np.repeat(
                (3 * cell_ids + 1) * self.min_length - batch["lead"].to_numpy(), lengths
            )
            + offsets
        )
        grams = np.lib.stride_tricks.sliding_window_view(
            data, INITIAL_GRAM_LENGTH
        ).view(">u4")[:, 0]
        pointers = compute_bucket_pointers(
            alignment_keys << 32 | grams, INITIAL_GRAM_LENGTH, self.min_length
        )

        is_window = offsets <= np.repeat(lengths - self.min_length, lengths)
        bucket_counts = np.bincount(
            pointers, np.repeat(batch["weight"].to_numpy(), lengths) * is_window
        )
        is_repeated = is_window & (bucket_counts[pointers] > 1)
        first = np.minimum.reduceat(
            np.where(is_repeated, offsets, len(data)), starts
        ).astype(np.int32)
        last = np.maximum.reduceat(np.where(is_repeated, offsets, -1), starts).astype(
            np.int32
        )
        return pa.record_batch(
            {"digest": batch["digest"], "first": first, "last": last}
        ).filter(last >= 0)


def _find_repeated_windows(
    segments: DataFrame, search: RepeatSearchConfig, num_offsets: int
) -> DataFrame:
    """Return the segments that contain a repeated window, with the offsets of the ``first`` and ``last`` one.

    All windows of a segment overlap at its anchor, so these two determine the covered byte range. The windows of
    a cell have at most ``num_offsets`` distinct anchor offsets.
    """
    digest = F.unhex(F.sha2("content", 256))
    segments = stored(segments, "segments")
    distinct = segments.groupBy("cell", "lead", "content").agg(
        F.sum("weight").alias("weight")
    )
    distinct = stored(distinct.withColumn("digest", digest), "distinct-segments")
    oversized_cells = stored(
        distinct.groupBy("cell").count().filter(F.col("count") > search.max_cell),
        "crowded-cells",
    )
    should_split = num_offsets > 1 and not oversized_cells.isEmpty()
    unsplit_segments = (
        distinct.join(oversized_cells, "cell", "left_anti")
        if should_split
        else distinct
    )
    repeats = map_groups(
        unsplit_segments,
        "cell",
        search.sort_cells,
        "digest BINARY, first INT, last INT",
        at_once=512,
    )
    if should_split:
        range_size = -(-num_offsets // FAN_OUT)
        subsegments = _split_segments(
            distinct.join(oversized_cells, "cell", "left_semi"), search, range_size
        )
        parent_repeats = (
            _find_repeated_windows(subsegments, search, range_size)
            .groupBy(F.col("parent").alias("digest"))
            .agg(
                F.min(F.col("shift") + F.col("first")).alias("first"),
                F.max(F.col("shift") + F.col("last")).alias("last"),
            )
        )
        repeats = repeats.unionByName(parent_repeats)
    return (
        segments.withColumn("digest", digest)
        .drop("content")
        .join(stored(repeats, "repeated-windows"), "digest")
    )


def _split_segments(
    segments: DataFrame, search: RepeatSearchConfig, range_size: int
) -> DataFrame:
    """Split segments by anchor offset range, deriving each new cell key from the bytes all windows in a range share."""
    lead = F.col("lead")
    range_start = F.col("nearest")
    last_lead = lead - F.length("content") + search.min_length
    range_starts = F.explode(
        F.sequence(last_lead - last_lead % range_size, lead, F.lit(range_size))
    )
    max_lead = F.least(lead, range_start + range_size - 1)
    min_lead = F.greatest(last_lead, range_start)
    shared_bytes = _slice_bytes(
        F.col("content"), lead - range_start, F.lit(search.min_length - range_size + 1)
    )
    return segments.withColumn("nearest", range_starts).select(
        F.col("digest").alias("parent"),
        (lead - max_lead).alias("shift"),
        F.xxhash64("cell", range_start, shared_bytes).alias("cell"),
        max_lead.alias("lead"),
        _slice_bytes(
            F.col("content"), lead - max_lead, max_lead - min_lead + search.min_length
        ).alias("content"),
        "weight",
    )


def _slice_bytes(data: Column, start: Column, length: Column) -> Column:
    return F.substring(data, start + 1, length)


def find_repeated_ranges(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return one row per document that has repeats, with their merged byte ranges in ``removed``."""
    texts = select_with_document_key(docs, text_or_empty().cast("binary").alias("text"))
    fields = {
        "cell": "BIGINT",
        "start": "INT",
        "windows": "INT",
        "lead": "INT",
        "weight": "INT",
    }
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    anchors = stored(flat_map(texts, search.segments, "text", schema), "anchors")
    shared_anchors = stored(
        anchors.groupBy("cell")
        .agg(F.sum("weight").alias("n"))
        .filter("n > 1")
        .drop("n"),
        "shared-anchors",
    )
    candidates = anchors.join(shared_anchors, "cell", "left_semi").groupBy(
        *DOCUMENT_KEY
    )
    candidates = stored(
        candidates.agg(F.collect_set(F.struct(*fields)).alias("wanted")),
        "wanted-segments",
    )

    def with_content(segment: Column) -> Column:
        length = segment["windows"] + search.min_length - 1
        return segment.withField(
            "content", _slice_bytes(F.col("text"), segment["start"], length)
        )

    # Adjacent segments overlap, so storing them in order improves compression.
    sorted_segments = F.array_sort(
        "wanted", lambda left, right: left["start"] - right["start"]
    )
    segments = join_findings(texts, candidates, "inner").select(
        *DOCUMENT_KEY, F.inline(F.transform(sorted_segments, with_content))
    )
    last_copy_start = F.col("start") + (F.col("weight") - 1) * F.col("windows")
    byte_range = F.struct(
        (F.col("start") + F.col("first")).alias("start"),
        (last_copy_start + F.col("last") + search.min_length).alias("end"),
    )
    repeats = _find_repeated_windows(segments, search, search.anchor_offsets).groupBy(
        *DOCUMENT_KEY
    )
    return repeats.agg(F.collect_set(byte_range).alias("removed")).withColumn(
        "removed", merge_spans(F.col("removed"))
    )


def remove_repeated_bytes(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once, keeping all rows.

    All occurrences are removed, including overlapping ones and those in the same document. Substrings never span
    documents. ``removed`` lists the removed byte ranges and ``kept_bytes`` holds the remaining bytes. ``text`` is
    ``kept_bytes`` decoded, with U+FFFD replacing any character split by a range boundary.

    Null and empty texts are unchanged, and long texts are searched in full. Every row counts as an occurrence, so
    duplicate rows match each other regardless of their ids. ``n_chars`` is updated, and other columns pass through
    unless they have one of these names. Empty input returns an empty DataFrame.
    """
    removed = F.col("removed")
    annotated = join_findings(
        docs, stored(find_repeated_ranges(docs, search), "repeated-runs")
    )
    annotated = annotated.withColumn("removed", F.coalesce(removed, F.array()))
    deduplicated = annotated.withColumn(
        "kept_bytes", remove_byte_spans(text_or_empty(), removed)
    )
    return replace_text(
        deduplicated,
        F.size(removed) > 0,
        F.make_valid_utf8(F.col("kept_bytes").cast("string")),
    )
