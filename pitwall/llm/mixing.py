"""Mix sources to target weights using hash thresholds, without sorting the corpus.

Each document gets a deterministic sampling hash (``ticket``). If a source's target is 1.4 times its size, each document
is included once, and a second time if its hash is below a threshold. To find the threshold, word counts are aggregated
by source and hash bucket, and only the bucket where the budget runs out is refined, until it holds a single document.
Hashes do not depend on the budget, so the thresholds of different budgets are nested: a smaller mix is a subset of
every larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.corpus import join_null_safe, stored, text_hash, text_or_empty
from pitwall.llm.expressions import array_or_empty, words
from pitwall.operators.ordered import sum_before, with_running_aggregates

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. Each entry in ``budgets`` is the size of one mix, as a multiple of the corpus word count.

    ``weights`` maps sources to weights, and unlisted sources get zero. A plain sequence is assigned round-robin to the
    sources in code point order, nulls last. No document is sampled more than ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budgets: Sequence[float] = (1.0,)
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or not self.budgets
            or min(*weights, *self.budgets, self.max_epochs - 1) < 0
        ):
            raise ValueError(
                "A recipe needs weights and budgets that are not negative, and at least one epoch."
            )

    def with_weights(self, sources: DataFrame) -> DataFrame:
        """Add a ``weight`` column to a DataFrame with one row per source."""
        if isinstance(self.weights, Mapping):
            cases = [
                F.when(F.col("source").eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            ]
            return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
        round_robin_weight = F.lit(list(map(float, self.weights)))[
            F.col("turn") % len(self.weights)
        ]
        return _with_source_index(sources).select(
            *sources.columns, round_robin_weight.alias("weight")
        )

    def ticket(self) -> Column:
        """Return the hash that determines a document's sampling order within its source."""
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", text_hash()), 64 - SAMPLING_HASH_BITS
        )


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add a zero-based source index. Uses range partitioning, since there may be as many sources as web hosts."""
    sort_cols = ["unnamed", "source"]
    partitioned = sources.withColumn("unnamed", F.isnull("source")).repartitionByRange(
        *sort_cols
    )
    # Range boundaries are sampled, so materialize the result to give counting and numbering the same partitions.
    partitioned = stored(
        partitioned.withColumn("range", F.spark_partition_id()), "mix-source-ranges"
    )
    return with_running_aggregates(
        partitioned, [], sort_cols, F.col("range"), turn=sum_before(F.lit(1))
    )


def compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate each budget by weight, redistributing the shortfall of exhausted sources.

    The output columns are ``source, source_size, budget, target``.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(config.with_weights(source_sizes), "mix-sources")
    weight = F.col("weight")
    capacity = (config.max_epochs * F.col("source_size")).cast("double")

    def solve_words_per_weight(budget: float) -> float:
        rate = 0.0
        while True:
            is_exhausted = weight * rate > capacity
            remaining = budget * F.sum("source_size") - F.sum(
                F.when(is_exhausted, capacity).otherwise(0)
            )
            next_rate = sources.agg(
                F.try_divide(remaining, F.sum(F.when(~is_exhausted, weight)))
            ).first()[0]
            if next_rate is None or next_rate <= rate:
                return rate
            rate = next_rate

    allocations = [
        F.struct(
            F.lit(budget).alias("budget"),
            F.least(capacity, weight * solve_words_per_weight(budget)).alias("target"),
        )
        for budget in sorted(set(map(float, config.budgets)))
    ]
    return sources.select("source", "source_size", F.inline(F.array(*allocations)))


def mix_thresholds(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return the targets with their number of full ``epochs`` and the hash ``threshold`` for sampling an extra copy.

    The boundary document is included if that brings the total closer to the target, so the error is at most half a
    document. The threshold is 0 when the full epochs meet the target exactly.
    """
    mix_keys = ["source", "budget"]
    remaining = F.col("left")
    size = F.col("size")
    target_words = F.round("target").cast("long")
    divisor = F.greatest("source_size", F.lit(1))
    targets = compute_source_targets(doc_sizes, config).withColumn(
        "epochs", F.call_function("div", target_words, divisor)
    )
    remainders = targets.select(
        *mix_keys, (target_words % divisor).alias("left")
    ).filter(remaining > 0)
    candidates = join_null_safe(doc_sizes.filter(size > 0), remainders, ["source"])
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucketed = candidates.select(
            *mix_keys,
            "left",
            "ticket",
            size,
            F.shiftright("ticket", shift).alias("bucket")
        )
        histogram = bucketed.groupBy(*mix_keys, "left", "bucket").agg(
            F.sum(size).alias("size"),
            F.min("ticket").alias("lowest"),
            F.max("ticket").alias("highest"),
        )
        preceding_size = (
            F.sum(size).over(Window.partitionBy(*mix_keys).orderBy("bucket")) - size
        )
        boundary = stored(
            histogram.withColumn("left", remaining - preceding_size).filter(
                (remaining >= 0) & (remaining < size)
            ),
            "boundary",
        )
        if boundary.filter("lowest < highest").isEmpty():
            break
        boundary_docs = join_null_safe(
            bucketed.drop("left"),
            boundary.select(*mix_keys, "bucket", "left"),
            [*mix_keys, "bucket"],
        )
        candidates = stored(boundary_docs, "mix-undecided")
    thresholds = boundary.select(
        *mix_keys,
        (F.col("lowest") + (2 * remaining > size).cast("long")).alias("threshold")
    )
    return stored(
        join_null_safe(targets, thresholds, mix_keys, "left").fillna({"threshold": 0}),
        "mix-thresholds",
    )


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = F.size(words(text_or_empty())).cast("long")
    return stored(
        docs.select(
            "doc_id", "source", config.ticket().alias("ticket"), size.alias("size")
        ),
        "mix-sizes",
    )


def _num_copies() -> Column:
    return (F.col("epochs") + (F.col("ticket") < F.col("threshold")).cast("int")).cast(
        "int"
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per input row and ``budget``, with ``size`` in words, ``source_size``, ``target`` and ``copies``.

    Null and empty texts have size 0 and are sampled by hash like any other; long texts are never truncated. A null
    source is treated as its own source. Duplicate rows all count and share a hash, so they are included or excluded
    together. Other columns are ignored, empty input produces empty output, and results are deterministic regardless of
    partitioning.
    """
    doc_sizes = _compute_document_sizes(docs, config)
    with_thresholds = join_null_safe(
        doc_sizes, mix_thresholds(doc_sizes, config), ["source"]
    )
    return with_thresholds.select(
        "doc_id",
        "source",
        "budget",
        "size",
        "source_size",
        "target",
        _num_copies().alias("copies"),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mixes described by :func:`plan_mix`, emitting each row once per ``budget`` and ``epoch`` it is in.

    Existing ``budget`` and ``epoch`` columns are overwritten, and all other columns are unchanged.
    """
    rows = docs.select(
        "source", config.ticket().alias("ticket"), F.struct("*").alias("row")
    )
    with_thresholds = join_null_safe(
        rows, mix_thresholds(_compute_document_sizes(docs, config), config), ["source"]
    )
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in docs.drop("budget", "epoch").columns
    ]
    epochs = array_or_empty(_num_copies() > 0, F.sequence(F.lit(0), _num_copies() - 1))
    return with_thresholds.select(
        *passthrough_cols, "budget", F.explode(epochs).alias("epoch")
    )
