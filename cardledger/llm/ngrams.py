"""Columnar n-grams of word codes, and the shard layout for n-grams of a given order.

The last column of an n-gram is the predicted word, and the others are its history.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cardledger.llm import batches
from cardledger.llm.keys import KeyIndex, factorize

# Codes for start-of-text padding and the end-of-text token. Word hashes are negative.
START, END = 0, 1

Ngrams = Sequence[np.ndarray]

_SIGN_BIT = np.uint64(1 << 63)
_CHUNK_BYTES = 1 << 22


def tokenize_chunks(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield ``(chunk, tokens, offsets)``, tokenizing each ``text`` as word hashes plus END."""
    for batch in record_batches:
        for chunk in (
            batch[part] for part in batches.text_slices(batch["text"], _CHUNK_BYTES)
        ):
            hashes, offsets = batches.hash_words(chunk["text"])
            tokens = np.insert((hashes | _SIGN_BIT).view(np.int64), offsets[1:], END)
            yield chunk, tokens, offsets + np.arange(len(offsets))
    pa.default_memory_pool().release_unused()


class Codebook:
    """Dictionary-encodes START, END and the most frequent words to shrink shuffle messages.

    All other words use their hash as their code, so encoding never merges two words.
    """

    def __init__(self, common_words: np.ndarray) -> None:
        self._index = KeyIndex(np.concatenate([[START, END], common_words]))

    def encode(self, tokens: np.ndarray) -> np.ndarray:
        """Return the code for each token."""
        indices = self._index.find(tokens)
        return np.where(indices < 0, tokens, indices)


def extract_ngrams(tokens: np.ndarray, offsets: np.ndarray, order: int) -> Ngrams:
    """Return the n-gram ending at each token."""
    columns = [tokens]
    for _ in range(order - 1):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][offsets[:-1]] = START
    return columns


def compute_ngram_keys(ngrams: Ngrams) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit history and n-gram keys. An n-gram keeps its key when used as a history."""
    history_keys = np.zeros(len(ngrams[-1]), np.uint64)
    for column in ngrams[:-1]:
        history_keys = batches.extend_hash(history_keys, column)
    return history_keys, batches.extend_hash(history_keys, ngrams[-1])


def distinct(ngrams: Ngrams) -> tuple[Ngrams, np.ndarray]:
    """Return the distinct n-grams and the inverse indices that map each input to them."""
    inverse, first_indices = factorize(compute_ngram_keys(ngrams)[1])
    return [column.take(first_indices) for column in ngrams], inverse


def sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` for each group in ``group_ids``."""
    totals = np.zeros(group_ids.max(initial=-1) + 1, values.dtype)
    np.add.at(totals, group_ids, values)
    return totals


def sum_by_key(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Sum the last column, grouping by all other columns."""
    keys, group_ids = distinct(columns[:-1])
    return [*keys, sum_by_group(group_ids, columns[-1])]


def look_up(
    index: KeyIndex, keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Look up ``keys`` in columns aligned with ``index``, returning 0 for missing keys."""
    if not len(index):
        return [np.zeros(len(keys), column.dtype) for column in columns]
    indices = index.find(keys)
    return [np.where(indices < 0, 0, column.take(indices)) for column in columns]


@dataclass(frozen=True)
class ShardLayout:
    """Partitions n-grams by history. Histories in ``split`` are salted across several shards."""

    n_shards: int
    split: KeyIndex
    spans: np.ndarray

    def shard_of(self, history_keys: np.ndarray, ngram_keys: np.ndarray) -> np.ndarray:
        """Return the shard of each n-gram, given the keys from ``compute_ngram_keys``."""
        indices = self.split.find(history_keys)
        shards = ((history_keys >> 32) * self.n_shards >> 32).view(np.int64)
        split_rows = np.flatnonzero(indices >= 0)
        salts = (ngram_keys[split_rows] >> 32).view(np.int64) % self.spans[
            indices[split_rows]
        ]
        shards[split_rows] = (shards[split_rows] + salts) % self.n_shards
        return shards


def good_turing_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Compute the Katz discount for each count r from the counts of counts for 0 to k + 1.

    Counts above k are not discounted, nor are counts whose estimate is not a valid discount.
    """
    n, k = counts_of_counts, len(counts_of_counts) - 2
    discounts = np.ones(k + 2)
    cutoff_ratio = (k + 1) * n[k + 1] / n[1] if n[1] else math.inf
    for r in range(1, k + 1):
        if n[r] and cutoff_ratio < 1:
            discount = ((r + 1) * n[r + 1] / (r * n[r]) - cutoff_ratio) / (
                1 - cutoff_ratio
            )
            discounts[r] = discount if 0 < discount < 1 else 1
    return discounts
