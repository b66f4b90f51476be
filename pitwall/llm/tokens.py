"""Count byte-pair encoding (BPE) tokens without materializing them.

A word starts as a linked list of symbols. The lowest-ranked adjacent pair is popped from a heap and merged until no
pair is in the vocabulary. Every merge removes one symbol, so the token count is the initial symbol count minus the
number of merges, and no tokens or token ids are built. Counting needs one scan and no shuffle.
"""

import os
import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pitwall.llm.corpus import text_or_empty

# The character that represents a space in a SentencePiece vocabulary.
SPACE_MARK = "▁"

# No piece contains a space after a non-space character, so merges never cross these word boundaries.
WORD_WITH_LEADING_SPACE = re.compile(" *[^ ]+| +")

# Each task caches the token counts of up to this many short words (about 100 MB).
REMEMBERED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 40


def load_merge_ranks(model_file: str, model_dir: str | None = None) -> dict[str, float]:
    """Load the merge rank of every piece in a SentencePiece BPE model with byte fallback.

    A relative ``model_file`` is resolved against ``model_dir``, which defaults to ``$TOKENIZER_DIR``. The file is only
    read on the machine that submits the job. Models that normalize their input or have multi-word pieces are rejected.
    """
    path = os.path.join(
        os.environ.get("TOKENIZER_DIR", "") if model_dir is None else model_dir,
        model_file,
    )
    model = SentencePieceProcessor(model_file=path)
    piece_ids = range(model.get_piece_size())
    ranks = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): -model.get_score(piece_id)
        for piece_id in piece_ids
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    probe = "A  \ufb01\t"
    preserves_text = model.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
    if not (
        preserves_text
        and any(map(model.is_byte, piece_ids))
        and all(map(WORD_WITH_LEADING_SPACE.fullmatch, ranks))
    ):
        raise ValueError(
            f"{path} is not a word-by-word model with byte fallback and without normalisation."
        )
    return ranks


def count_merges(word: str, ranks: Mapping[str, float]) -> int:
    """Count the BPE merges applied to ``word``. Rank ties go to the leftmost pair."""
    size, get_rank = len(word), ranks.get
    # Symbols are identified by their start offset. A symbol merged into its predecessor has no next pointer.
    next_start: list[int | None] = [*range(1, size + 1), None]
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_start[left]
        if right is None or next_start[right] != end:
            continue
        next_start[left], next_start[right], prev_start[end] = end, None, left
        num_merges += 1
        if left and (rank := get_rank(word[prev_start[left] : end])) is not None:
            heappush(heap, (rank, prev_start[left], end))
        if end < size and (rank := get_rank(word[left : next_start[end]])) is not None:
            heappush(heap, (rank, left, next_start[end]))
    return num_merges


class TokenCountCache(dict):
    """Cache of token counts per word, computed on first lookup."""

    def __init__(self, ranks: Mapping[str, float]):
        self.ranks = ranks
        self.alphabet = {piece for piece in ranks if len(piece) == 1}
        self.neighbours = {
            piece[i : i + 2] for piece in ranks for i in range(len(piece) - 1)
        }

    def __missing__(self, word: str) -> int:
        # Split at bigrams that occur in no piece: they are never merged, and the parts are often already cached.
        split_points = [
            i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.neighbours
        ]
        if split_points:
            count = sum(
                self[word[start:end]]
                for start, end in zip([0, *split_points], [*split_points, len(word)])
            )
        elif len(word) == 1:
            count = 1 if word in self.alphabet else len(word.encode())
        else:
            count = len(word) - count_merges(word, self.ranks)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count

    def of_text(self, text: str) -> int:
        """Count the tokens in ``text``, prepending a space unless it is empty."""
        return (
            sum(
                map(
                    self.__getitem__,
                    WORD_WITH_LEADING_SPACE.findall(
                        f" {text}".replace(SPACE_MARK, " ")
                    ),
                )
            )
            if text
            else 0
        )


def token_count(text: Column, ranks: Mapping[str, float]) -> Column:
    """Return the token count of a non-null text column."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = TokenCountCache(ranks)
        for texts in batches:
            yield pa.array(
                [
                    cache.of_text(text.as_py().decode(errors="replace"))
                    for text in texts
                ],
                pa.int64(),
            )

    return count(text.cast("binary"))


def with_token_counts(
    docs: DataFrame, model_file: str, model_dir: str | None = None
) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of the text, excluding BOS and EOS tokens.

    Null and empty texts count as 0, and long texts are not truncated. Strings such as ``</s>`` are treated as plain
    text. Rows are counted independently, so duplicate rows, null ids and empty input need no special handling. Other
    columns pass through, except that an existing ``n_tokens`` is replaced.
    """
    return docs.withColumn(
        "n_tokens",
        token_count(text_or_empty(), load_merge_ranks(model_file, model_dir)),
    )
