"""Map-side Bloom filtering to identify rows that cannot have a join match in another table.

The other table's keys are inserted into a blocked Bloom filter, where each key sets a few bits in one 64-bit word.
The filter is a DataFrame of those words, so Spark builds it map-side and applies it with a broadcast join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 4

# This many keys per word gives a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4

# Cap the filter at 32 MB. At the maximum key count, it still rules out half of the non-matching rows.
MAX_WORDS = 1 << 22
MAX_KEYS = 28 * MAX_WORDS


def split_by_bloom_filter(
    df: DataFrame, key: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches and rows whose 64-bit hash column ``key`` is definitely not in ``keys_df``.

    ``keys_df`` is read twice, and no other column name may have ``key`` as a prefix. If ``keys_df`` has more than
    ``MAX_KEYS`` rows, nothing is broadcast and every row is a candidate.
    """
    n_keys = keys_df.count()
    if n_keys > MAX_KEYS:
        return df, df.limit(0)
    n_words = min(MAX_WORDS, 1 << (n_keys // KEYS_PER_WORD).bit_length())
    index_col = f"{key}_word_no"
    bits_col = f"{key}_bits"
    word_index = F.col(key).bitwiseAND(n_words - 1)
    bit_mask = _bloom_bit_mask(key)
    bloom_df = keys_df.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col(index_col), "left")
    is_candidate = F.coalesce(bits_col, F.lit(0)).bitwiseAND(bit_mask) == bit_mask
    return probed_df.filter(is_candidate).drop(index_col, bits_col), probed_df.filter(
        ~is_candidate
    ).drop(index_col, bits_col)


def _bloom_bit_mask(key: str) -> Column:
    """Derive a key's bit mask from its upper 32 bits. A shift uses only the low six bits of the shift amount."""
    shifts = (F.shiftright(key, 32 + 6 * i).cast("int") for i in range(BITS_PER_KEY))
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
