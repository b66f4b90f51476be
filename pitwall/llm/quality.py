"""Quality filters with adaptive thresholds per language and source.

Typical word lengths and symbol ratios differ between German and English, and between a code forum and a
newspaper, so no fixed threshold fits all of them. A quantile sketch of each signal is built per language and source,
and a document is rejected if it falls far outside its group's quartiles. Unlike a percentile cutoff, this rejects
nothing from a clean group. It tolerates up to 25% low-quality documents in each tail of a signal.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import sketches
from pitwall.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    join_null_safe,
    stored,
    text_or_empty,
    anti_join_documents,
)
from pitwall.llm.expressions import WORD_PATTERN, bind_once, words

GROUP_KEY = ["lang", "source"]
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5
NGRAM_PATTERN = rf"\G(?=({' '.join(['[^ ]++'] * REPEAT_NGRAM_SIZE)}))[^ ]++ "
QUARTILES = {"low": 0.25, "median": 0.5, "high": 0.75}


@dataclass(frozen=True)
class QualitySignal:
    """The ratio of two document statistics, ``count / per``. Each measured occurrence adds ``unit`` to ``count``."""

    name: str
    count: str
    per: str
    unit: int = 1
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, self.per)

    def is_outlier(self, group_quartiles: Column, tolerance: float) -> Column:
        """Return whether the value is more than ``tolerance`` interquartile ranges outside its group's quartiles.

        When the quartiles nearly coincide, the IQR is floored at the effect of one occurrence in a document of the
        group's median size. Ratios with a smaller denominator are noisier, so their bounds are widened.
        """
        q1 = group_quartiles[self.name]["low"]
        q3 = group_quartiles[self.name]["high"]
        median_size = group_quartiles[self.per]["median"]
        iqr = F.greatest(q3 - q1, F.try_divide(F.lit(self.unit), median_size))
        noise_factor = F.sqrt(
            F.greatest(F.lit(1.0), F.try_divide(median_size, self.per))
        )
        deviation = (
            F.greatest(self.value - q3, q1 - self.value)
            if self.two_sided
            else self.value - q3
        )
        return deviation > tolerance * noise_factor * iqr


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two global base rules and parameters for the adaptive rules.

    The default ``tolerance`` gives Tukey's outer fences. A group with fewer than ``min_documents`` falls back to the
    merged sketches of its language, then to those of the whole corpus.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    tolerance: float = 3.0
    min_documents: int = 100
    signals: tuple[QualitySignal, ...] = (
        QualitySignal("word_length", "word_chars", "n_words", two_sided=True),
        QualitySignal("symbols", "n_symbols", "n_words"),
        QualitySignal("capitals", "n_capitals", "word_chars"),
        QualitySignal("duplicate_lines", "n_dup_lines", "n_lines"),
        QualitySignal(
            "repeated_words", "n_repeat_words", "n_words", unit=2 * REPEAT_NGRAM_SIZE
        ),
    )


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Return the document key, group key and text statistics for each row.

    ``word_chars`` counts the code points in words. ``n_lines`` counts lines containing a word, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a repeated 5-gram.
    """
    text = text_or_empty()

    def build_stats(tokenized: Column) -> Column:
        stats = {
            "n_words": F.size(tokenized["words"]),
            "word_chars": F.length(F.concat_ws("", tokenized["words"])),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(tokenized["lines"]),
            "n_dup_lines": F.size(tokenized["lines"])
            - F.size(F.array_distinct(tokenized["lines"])),
            "n_repeat_words": _count_repeated_words(tokenized["words"]),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = F.struct(words(text).alias("words"), lines.alias("lines"))
    return select_with_document_key(
        docs, *GROUP_KEY, F.inline(F.transform(F.array(tokenized), build_stats))
    )


def _count_repeated_words(tokens: Column) -> Column:
    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def filter_duplicates(ngrams: Column) -> Column:
            return F.filter(
                sorted_ngrams,
                lambda _, i: ngrams[i].isin(F.get(ngrams, i - 1), F.get(ngrams, i + 1)),
            )

        duplicates = bind_once(
            F.transform(
                sorted_ngrams,
                lambda item: F.substring_index(item, " ", REPEAT_NGRAM_SIZE),
            ),
            filter_duplicates,
        )
        return F.sort_array(
            F.transform(
                duplicates, lambda item: F.substring_index(item, " ", -1).cast("int")
            )
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(REPEAT_NGRAM_SIZE), start - F.get(starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        # Append each n-gram's start index as an extra word, because strings sort much faster than structs.
        indexed_ngrams = F.transform(
            ngrams, lambda ngram, i: F.concat_ws(" ", ngram, i)
        )
        # Skip the sort when no n-gram repeats, which is the case for most texts.
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats,
            bind_once(
                bind_once(F.sort_array(indexed_ngrams), find_repeat_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    ngrams = F.regexp_extract_all(F.concat_ws(" ", tokens), F.lit(NGRAM_PATTERN), 1)
    return F.when(
        F.size(tokens) > REPEAT_NGRAM_SIZE, bind_once(ngrams, count_from_ngrams)
    ).otherwise(0)


def build_signal_sketches(
    stats_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch of each signal and its denominator per language and source, skipping wordless texts."""
    values = {signal.name: signal.value for signal in rules.signals}
    values |= {signal.per: F.col(signal.per).cast("double") for signal in rules.signals}
    wide_df = stats_df.filter("n_words > 0").select(
        *GROUP_KEY, *(value.alias(name) for name, value in values.items())
    )
    return sketches.build_sketches(
        wide_df.unpivot(GROUP_KEY, list(values), "signal", "value"),
        [*GROUP_KEY, "signal"],
        "value",
    )


def compute_group_quartiles(
    sketches_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each signal's quartiles as ``lang, source, norms``. Accepts sketches from any number of batches."""

    def estimate_quartiles(keys: list[str], name: str) -> DataFrame:
        quantiles_df = sketches.estimate_quantiles(sketches_df, keys, QUARTILES)
        return quantiles_df.select(*keys, F.struct("count", *QUARTILES).alias(name))

    levels_df = estimate_quartiles([*GROUP_KEY, "signal"], "own")
    for keys, name in [(["lang", "signal"], "language"), (["signal"], "corpus")]:
        levels_df = join_null_safe(levels_df, estimate_quartiles(keys, name), keys)
    eligible_levels = [
        F.when(F.col(name)["count"] >= rules.min_documents, F.col(name))
        for name in ["own", "language"]
    ]
    entry = F.struct("signal", F.coalesce(*eligible_levels, "corpus"))
    return levels_df.groupBy(*GROUP_KEY).agg(
        F.map_from_entries(F.collect_list(entry)).alias("norms")
    )


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one row per input row with its statistics, ``base_failed``, its ``outlier`` signals and ``kept``.

    Null and empty texts have no words and fail the base rules; long texts are not truncated. A null language or
    source forms its own group. Duplicate rows are each counted and get the same result. A value exactly on a
    threshold is kept. Other columns are ignored, and empty input produces empty output.
    """
    stats_df = stored(compute_document_stats(docs), "quality-counts")
    sketches_df = stored(build_signal_sketches(stats_df, rules), "quality-sketches")
    quartiles_df = stored(compute_group_quartiles(sketches_df, rules), "quality-norms")

    n_words = F.col("n_words")
    outliers = (
        F.when(signal.is_outlier(F.col("norms"), rules.tolerance), signal.name)
        for signal in rules.signals
    )
    check_columns = {
        "base_failed": (n_words < rules.min_words)
        | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words),
        "outlier": F.array_compact(F.array(*outliers)),
    }
    checked_df = (
        join_null_safe(stats_df, quartiles_df, GROUP_KEY, "left")
        .withColumns(check_columns)
        .drop("norms")
    )
    return checked_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outlier") == 0)
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, with all columns unchanged."""
    rejected_keys_df = (
        judge_quality(docs, rules).filter("NOT kept").select(*DOCUMENT_KEY).distinct()
    )
    return anti_join_documents(docs, stored(rejected_keys_df, "quality-rejects"))
