"""Passage deduplication using a sliding window of sentences (Raffel et al., 2020).

Each span of consecutive sentences is hashed, the hashes are joined across the corpus, and every occurrence after the
first is removed. Only hashes and offsets are shuffled until the spans are removed from the texts.
"""

import re
import struct
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from pitwall.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    stored,
    text_or_empty,
    join_findings,
    replace_text,
)
from pitwall.llm.expressions import WORD_PATTERN, merge_spans, remove_byte_spans
from pitwall.llm.tasks import flat_map
from pitwall.operators.joins import join_summary

# A sentence ends at a newline, a full-width terminator, or ".!?" plus any closing quotes or brackets and whitespace.
# Each alternative starts with a literal character, so the regex engine can skip ahead to the next terminator.
SENTENCE_END_PATTERNS = [
    *(rf"""\{stop}["')\]]*\s+""" for stop in ".!?"),
    *(rf"{stop}\s*" for stop in "\n。！？"),
]
SENTENCE_END = re.compile("|".join(SENTENCE_END_PATTERNS).encode())
WORD_WITH_TRAILING_SPACE = re.compile(rf"({WORD_PATTERN})\s*".encode())


@dataclass(frozen=True)
class SpanDedupConfig:
    """Thresholds for which sentence spans are deduplicated. They apply to sentences of any length and script.

    A span needs at least ``sentences`` sentences and ``min_bytes`` bytes, because very short sentences repeat by chance.
    A span of ``enough_bytes`` qualifies regardless of sentence count. Each word counts as its UTF-8 length plus one.

    Unpunctuated text, such as a transcript, is a single sentence and can only match in full. For such corpora,
    ``pause_every=n`` adds content-defined sentence boundaries after one in ``n`` words, selected by word hash.
    """

    sentences: int = 3
    min_bytes: int = 90
    enough_bytes: int = 150
    pause_every: int | None = None

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_bytes, self.enough_bytes) < 1:
            raise ValueError("A span needs at least one sentence and one byte.")

    def runs(self, sentence_sizes: list[int]) -> list[tuple[int, int]]:
        """Return the shortest qualifying spans that start or end at each sentence. These cover all longer spans."""
        prefix_sums = [0, *accumulate(sentence_sizes)]
        min_ends = [
            min(
                max(
                    start + self.sentences,
                    bisect_left(prefix_sums, offset + self.min_bytes),
                ),
                bisect_left(prefix_sums, offset + self.enough_bytes),
            )
            for start, offset in enumerate(prefix_sums)
        ]
        # Each start also gives the shortest span for every end before the next start's minimum end.
        return [
            (start, end)
            for start, (min_end, next_min_end) in enumerate(pairwise(min_ends))
            if min_end < len(prefix_sums)
            for end in range(min_end, next_min_end) or [min_end]
        ]

    def edges(self, text: bytes) -> list[int]:
        """Return the start offset of each sentence, followed by the end offset of the last one."""
        first_start = len(text) - len(text.lstrip())
        ends = [match.end() for match in SENTENCE_END.finditer(text, first_start)]
        if interval := self.pause_every:
            ends += [
                word.end()
                for word in WORD_WITH_TRAILING_SPACE.finditer(text)
                if xxh3_64_intdigest(word[1]) % interval == 0
            ]
        return sorted({first_start, *ends, len(text)})

    def spans(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield the two 64-bit hash halves and the byte range of each span. Whitespace is normalized before hashing."""
        boundaries = self.edges(text)
        sentences = [
            b" ".join(text[start:end].split()) + b"\n"
            for start, end in pairwise(boundaries)
        ]
        for start, end in self.runs(list(map(len, sentences))):
            yield *struct.unpack(
                "<qq", xxh3_128_digest(b"".join(sentences[start:end]))
            ), boundaries[start], boundaries[end]


def find_repeated_spans(
    docs: DataFrame, rule: SpanDedupConfig = SpanDedupConfig()
) -> DataFrame:
    """Return each previously seen span with its document key, ``start`` and ``end`` in bytes, and ``first_doc_id``."""
    texts_df = select_with_document_key(
        docs, text_or_empty().cast("binary").alias("text")
    )
    spans_df = stored(
        flat_map(
            texts_df,
            rule.spans,
            "text",
            "hash BIGINT, check BIGINT, start INT, end INT",
        ),
        "spans",
    )
    # Nearly all spans are unique, and half of the hash is enough to filter those out.
    duplicate_hashes_df = stored(
        spans_df.groupBy("hash").count().filter("count > 1").select("hash"),
        "shared-spans",
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY, "start")
    candidates_df = stored(
        spans_df.join(duplicate_hashes_df, "hash", "left_semi"), "suspect-spans"
    )
    first_occurrences_df = candidates_df.groupBy("hash", "check").agg(
        F.min(sort_key).alias("first")
    )
    duplicates_df = join_summary(
        candidates_df, first_occurrences_df, ["hash", "check"]
    ).filter(sort_key != F.col("first"))
    return duplicates_df.select(
        *DOCUMENT_KEY, "start", "end", F.col("first.doc_id").alias("first_doc_id")
    )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanDedupConfig = SpanDedupConfig()
) -> DataFrame:
    """Remove the sentences in previously seen spans from each row, listing the deleted byte ranges in ``removed``.

    Occurrences are ordered by ``doc_id`` (nulls last), then text hash, then offset. A sentence is removed with its
    trailing whitespace, and a document that loses every sentence is kept with an empty text.

    Null, empty and short texts are unchanged, and long texts are searched in full. Duplicate rows count as one document
    and get the same edits. ``n_chars`` is updated, an existing ``removed`` column is overwritten, and other columns
    pass through. Empty input produces empty output.
    """
    by_document = find_repeated_spans(docs, rule).groupBy(*DOCUMENT_KEY)
    removals_df = by_document.agg(
        F.collect_set(F.struct("start", "end")).alias("removed")
    )
    removals_df = stored(
        removals_df.withColumn("removed", merge_spans(F.col("removed"))),
        "sentence-cuts",
    )
    removed = F.col("removed")
    deduped_df = replace_text(
        join_findings(docs, removals_df),
        removed.isNotNull(),
        remove_byte_spans(text_or_empty(), removed).cast("string"),
    )
    return deduped_df.withColumn("removed", F.coalesce(removed, F.array()))
