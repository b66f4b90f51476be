"""Exact BM25 search over a length-stratified inverted index, using integer arithmetic.

Document length affects the score only through a small integer, the length norm ``m``. Documents with the same ``m``
form a *stratum*, within which a term's postings are grouped by term frequency ``tf``. The term contributes the same
score to every document in such a posting list, so its impact is computed once per list rather than per document. A
term's highest ``tf`` gives an upper bound on its contribution. A search visits strata in descending order of upper
bound and terminates early at the first one that cannot improve the current top-k results.

A stratum may hold a third of the corpus, so it is sharded into *segments* of bounded size, each with its own upper
bounds. Each task searches its segments for a whole block of queries, and only its top-k hits are shuffled.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from pitwall.llm.corpus import (
    STEP_SPARK_CONF,
    iter_item_blocks,
    join_null_safe,
    stored,
    text_or_empty,
)
from pitwall.llm.tasks import find_group_boundaries, encode_words
from pitwall.session import new_scratch_path, temporary_defaults

# All non-alphanumeric ASCII characters are term separators.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
TERM_NORMALIZATION_TABLE = re.sub(
    f"[{SEPARATORS}]".encode(), b" ", bytes(range(256)).lower()
)
TERM_MASK_TABLE = re.sub(b"[^ ]", b"x", TERM_NORMALIZATION_TABLE)

# A posting list's ``members`` are indices into the segment's document list: the ``doc_ids`` of the empty-term row.
SEGMENT_KEY = ["m", "shard"]
POSTINGS_SCHEMA = (
    "m LONG, shard LONG, term BINARY, tf INT, members ARRAY<INT>, doc_ids ARRAY<LONG>"
)
DOC_LIST_TERM = b""

# Per-document overhead added to the text length when sizing segments.
BYTES_PER_DOCUMENT = 1024

# Hits sort by descending score, then by id with nulls last.
Hit = tuple[int, bool, int | None]


def split_terms(text: bytes) -> list[bytes]:
    """Tokenize a text into terms, lowercasing ASCII letters."""
    return text.translate(TERM_NORMALIZATION_TABLE).split()


def count_terms(texts: pa.Array) -> pa.Array:
    """Count the terms in each binary text. Counting term starts is much cheaper than tokenizing."""
    return pa.array(
        [
            (b" " + text.as_py()).translate(TERM_MASK_TABLE).count(b" x")
            for text in texts
        ],
        pa.int32(),
    )


def idf_weight(num_docs: int, doc_freq: int) -> int:
    """Return a term's inverse document frequency, in thousandths."""
    return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))


def impact_score(tf: np.ndarray, m: np.ndarray, k1_tenths: int) -> np.ndarray:
    """Return the BM25 term frequency factor for ``tf`` occurrences in stratum ``m``, in millionths."""
    return 10**9 * tf // (1000 * tf + k1_tenths * m)


def _assign_segments(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield slices of documents in order, each with the index of the ``max_bytes`` range its documents start in."""
    offset = 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + BYTES_PER_DOCUMENT
        )
        indices = (offset + np.cumsum(sizes) - sizes) // max_bytes
        yield from (
            (int(indices[start]), batch[start:end])
            for start, end in pairwise(find_group_boundaries(indices).tolist())
        )
        offset += sizes.sum()


def _build_postings(docs: pa.Table, shard: int) -> pa.Table:
    """Build the document list and posting lists for one segment, skipping documents with no terms."""
    docs = docs.sort_by("doc_id")
    normalized = pa.array(
        [text.translate(TERM_NORMALIZATION_TABLE) for text in docs["text"].to_pylist()],
        pa.binary(),
    )
    terms = encode_words(normalized.view(pa.string()))
    has_terms = np.bincount(terms.owners, minlength=len(docs)) > 0
    pairs, tfs = np.unique(
        terms.ids * len(docs) + (np.cumsum(has_terms) - 1)[terms.owners],
        return_counts=True,
    )
    term_ids, members = np.divmod(pairs, len(docs))
    keys = term_ids * (len(terms.ids) + 1) + tfs
    order = np.argsort(keys, kind="stable")
    boundaries = find_group_boundaries(keys[order])
    posting_lists = {
        "term": terms.vocabulary.view(pa.binary()).take(
            term_ids[order[boundaries[:-1]]]
        ),
        "tf": tfs[order[boundaries[:-1]]].astype(np.int32),
        "members": pa.ListArray.from_arrays(
            boundaries, members[order].astype(np.int32)
        ),
    }
    doc_list = {
        "term": [DOC_LIST_TERM],
        "doc_ids": pa.array(
            [docs["doc_id"].filter(has_terms).to_pylist()], pa.list_(pa.int64())
        ),
    }
    rows = pa.concat_tables(
        [pa.table(posting_lists), pa.table(doc_list)], promote_options="default"
    ).combine_chunks()
    key_columns = {
        "m": pa.repeat(docs["m"][0], len(rows)),
        "shard": pa.repeat(shard, len(rows)),
    }
    return pa.table(key_columns | dict(zip(rows.column_names, rows.columns)))


class Query(NamedTuple):
    """The ids of a query's distinct terms, and each term's IDF weight multiplied by its count in the query."""

    terms: np.ndarray
    weights: np.ndarray


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    return np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


class SegmentBatch:
    """A batch of segments, each with ``m``, ``doc_ids`` and the posting ``lists`` of the query terms."""

    def __init__(self, segments: pa.RecordBatch, k1_tenths: int):
        term, tf, members = segments["lists"].flatten().flatten()
        term = term.to_numpy()
        tf = tf.to_numpy().astype(np.int64)
        segment_indices = pc.list_parent_indices(segments["lists"]).to_numpy()
        order = np.lexsort((-tf, segment_indices, term))
        self.rosters = segments["doc_ids"]
        self.terms = term[order]
        self.owners = segment_indices[order]
        self.impacts = impact_score(
            tf[order], segments["m"].to_numpy()[self.owners], k1_tenths
        )
        self.has_top_tf = (
            np.diff(self.terms * len(segments) + self.owners, prepend=-1) > 0
        )
        offsets = members.offsets.to_numpy()
        self.members = members.values.to_numpy()
        self.starts = offsets[order]
        self.sizes = np.diff(offsets)[order]

    def improve(self, top_hits: list[Hit], query: Query, top: int) -> list[Hit]:
        """Merge this batch's matches into ``top_hits`` and return the best ``top`` hits."""
        first, last = (
            self.terms.searchsorted(query.terms, side) for side in ["left", "right"]
        )
        list_ids = _concat_ranges(first, last - first)
        order = np.argsort(self.owners[list_ids])
        list_ids, list_scores = (
            list_ids[order],
            (np.repeat(query.weights, last - first) * self.impacts[list_ids])[order],
        )
        boundaries = find_group_boundaries(self.owners[list_ids])
        upper_bounds = np.add.reduceat(
            list_scores * self.has_top_tf[list_ids], boundaries[:-1]
        )
        for i in np.argsort(-upper_bounds).tolist():
            min_score = -top_hits[-1][0] if len(top_hits) == top else 1
            if upper_bounds[i] < min_score:
                break
            segment = slice(boundaries[i], boundaries[i + 1])
            top_hits = sorted(
                [
                    *top_hits,
                    *self.hits(list_ids[segment], list_scores[segment], min_score, top),
                ]
            )[:top]
        return top_hits

    def hits(
        self, list_ids: np.ndarray, list_scores: np.ndarray, min_score: int, top: int
    ) -> list[Hit]:
        """Sum ``list_scores`` per document in one segment and return the top hits scoring at least ``min_score``."""
        doc_ids = self.rosters[self.owners[list_ids[0]]]
        sizes = self.sizes[list_ids]
        scores = np.zeros(len(doc_ids), np.int64)
        np.add.at(
            scores,
            self.members[_concat_ranges(self.starts[list_ids], sizes)],
            np.repeat(list_scores, sizes),
        )
        doc_indices = np.flatnonzero(scores >= min_score)
        doc_indices = doc_indices[
            np.argsort(-scores[doc_indices], kind="stable")[:top]
        ].tolist()
        return [
            (-int(scores[i]), not doc_ids[i].is_valid, doc_ids[i].as_py())
            for i in doc_indices
        ]


@dataclass(frozen=True)
class LexicalIndex:
    """An index written to ``folder`` by :func:`build_index`, reusable across searches."""

    spark: SparkSession
    folder: str

    def postings(self) -> DataFrame:
        """Read the postings: one row per segment, term and ``tf``, plus one document list row per segment."""
        return self.spark.read.schema(POSTINGS_SCHEMA).parquet(self.folder)

    def search(
        self,
        items: DataFrame,
        top: int = 10,
        k1_tenths: int = 8,
        block_bytes: int = 16 << 20,
    ) -> DataFrame:
        """Return the ``top`` documents with a positive score for each ``item_id, text`` row.

        The output columns are ``item_id, rank, doc_id, score``. Ties are broken by ascending ``doc_id``, nulls last.
        A term is weighted by its count in the item, and an item with null text or no indexed terms returns no hits.
        Items are deduplicated; items that share only their id, which may be null, are ranked separately. Other columns
        are ignored, and both ``items`` and the index may be empty.

        Items are processed in blocks of ``block_bytes``, which limits the broadcast size without affecting results.
        Each block requires one scan of the index. An item larger than a block raises ``ValueError``.
        """
        if top < 1:
            raise ValueError("A search returns at least one document.")
        id_type = items.schema["item_id"].dataType
        results = (
            self._search_block(block, id_type, top, k1_tenths)
            for block in iter_item_blocks(items, block_bytes)
        )
        return reduce(
            DataFrame.union, (stored(hits, "search-hits") for hits in results)
        )

    def _search_block(
        self,
        items: Sequence[tuple[object, bytes]],
        id_type: DataType,
        top: int,
        k1_tenths: int,
    ) -> DataFrame:
        matches, queries = self._look_up(
            [Counter(split_terms(text)) for _, text in items]
        )
        item_ids = [item_id for item_id, _ in items]
        schema = (
            StructType()
            .add("query", "long")
            .add("item_id", id_type)
            .add("doc_id", "long")
            .add("score", "long")
        )
        row_type = pa.struct(to_arrow_schema(schema))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_hits: list[list[Hit]] = [[] for _ in queries]
            for segment_batch in (
                SegmentBatch(segments, k1_tenths) for segments in batches
            ):
                top_hits = [
                    segment_batch.improve(hits, query, top)
                    for hits, query in zip(top_hits, queries)
                ]
            rows = [
                (i, item_ids[i], doc_id, -neg_score)
                for i, hits in enumerate(top_hits)
                for neg_score, _, doc_id in hits
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

        segments = matches.groupBy(*SEGMENT_KEY).agg(
            F.flatten(F.collect_list("doc_ids")).alias("doc_ids"),
            F.collect_list(
                F.when(F.isnotnull("tf"), F.struct("number", "tf", "members"))
            ).alias("lists"),
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
        )
        ranked = (
            segments.mapInArrow(search_partition, schema)
            .withColumn("rank", rank)
            .filter(F.col("rank") <= top)
        )
        return ranked.select("item_id", "rank", "doc_id", "score")

    def _look_up(self, term_counts: Sequence[Counter]) -> tuple[DataFrame, list[Query]]:
        """Return the document lists and matching posting lists, keyed by term ``number``, and one query per counter."""
        term_ids = {
            term: term_id
            for term_id, term in enumerate(sorted({DOC_LIST_TERM}.union(*term_counts)))
        }
        query_terms = self.spark.createDataFrame(
            pa.table({"term": list(term_ids), "number": list(term_ids.values())})
        )
        matches = stored(
            self.postings().join(F.broadcast(query_terms), "term").drop("term"),
            "search-postings",
        )
        size = F.coalesce(F.array_size("members"), F.array_size("doc_ids"))
        doc_freqs = Counter(dict(matches.groupBy("number").agg(F.sum(size)).collect()))
        weights = np.array(
            [
                idf_weight(doc_freqs[term_ids[DOC_LIST_TERM]], doc_freqs[term_id])
                for term_id in term_ids.values()
            ]
        )

        def build_query(counts: Counter) -> Query:
            terms = np.array([term_ids[term] for term in counts], np.int64)
            return Query(
                terms, weights[terms] * np.array(list(counts.values()), np.int64)
            )

        return matches, list(map(build_query, term_counts))


def build_index(
    docs: DataFrame,
    folder: str | None = None,
    b_percent: int = 75,
    segment_bytes: int = 4 << 20,
) -> LexicalIndex:
    """Build a full-text index of all terms in a new ``folder``, or in a scratch directory by default.

    Given ``n`` terms in a document, ``L`` terms in the corpus and ``N`` documents with at least one term, the
    document's stratum is ``m = 100 - b_percent + (b_percent * n * N) div L``. A segment holds about ``segment_bytes``
    of text, and at most twice that plus one text, even with heavily duplicated rows. Segment size does not affect
    results.

    Null texts and texts without terms never match. Every row is indexed as a document, including duplicates and rows
    with a null id. Other columns are ignored, and empty input produces an empty index.
    """

    def index_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for overflow_index, group in groupby(
            _assign_segments(batches, 2 * segment_bytes), itemgetter(0)
        ):
            segment = pa.Table.from_batches(batch for _, batch in group)
            shard, num_shards = (
                segment[name][0].as_py() for name in ["shard", "shards"]
            )
            yield from _build_postings(
                segment, shard + overflow_index * num_shards
            ).to_batches()

    spark = docs.sparkSession
    text = text_or_empty().cast("binary")
    term_count = F.arrow_udf(count_terms, "int")(text)
    sized_docs = docs.select(
        F.col("doc_id").cast("long"), text.alias("text"), term_count.alias("n")
    )
    size = F.sum(F.length("text") + BYTES_PER_DOCUMENT).alias("bytes")
    length_stats = stored(
        sized_docs.groupBy("n").agg(F.count("*").alias("documents"), size),
        "search-lengths",
    )
    n, doc_count = F.col("n"), F.col("documents")
    total_docs, total_terms = (
        length_stats.filter(n > 0).agg(F.sum(doc_count), F.sum(n * doc_count)).first()
    )

    scaled_length = n.cast("decimal(10)") * (b_percent * (total_docs or 0))
    m = (
        100 - b_percent + F.call_function("div", scaled_length, F.lit(total_terms or 1))
    ).alias("m")
    strata = stored(
        length_stats.groupBy(m).agg(
            F.ceil(F.sum("bytes") / segment_bytes).alias("shards")
        ),
        "search-strata",
    )
    # Salt with the partition id to spread duplicate rows. Unlike row position, it is stable across task retries.
    shard_hash = F.xxhash64("doc_id", "text", F.spark_partition_id()).alias("lot")
    stratified = join_null_safe(
        sized_docs.select("doc_id", "text", m, shard_hash), strata, ["m"]
    )
    sharded = stratified.select(
        "doc_id", "text", "m", "shards", F.pmod("lot", "shards").alias("shard")
    )
    index = LexicalIndex(spark, folder or new_scratch_path(spark, "search-index"))
    with temporary_defaults(spark, STEP_SPARK_CONF):
        sharded.groupBy(*SEGMENT_KEY).applyInArrow(
            index_shard, POSTINGS_SCHEMA
        ).write.parquet(index.folder)
    return index
