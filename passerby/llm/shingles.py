"""Vectorized 64-bit hashing of word shingles for a batch of texts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passerby.llm.arrays import (
    sliding_uint64,
    enumerate_runs,
    flatten_bytes,
    lengths_to_offsets,
    run_starts,
    mix64,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``words_per_shingle`` words
    produces a single shingle of all its words. A null text or one without words produces no shingles.
    """
    word_hashes, offsets = _word_hashes(texts)
    # ngram_hashes[k][i] is the hash of the k + 1 words starting at word i.
    ngram_hashes = [word_hashes]
    for k in range(1, words_per_shingle):
        ngram_hashes.append(
            mix64(ngram_hashes[-1][:-1] * _HASH_MULTIPLIER + word_hashes[k:])
        )
    for start, end in pairwise(offsets.tolist()):
        k = max(min(words_per_shingle, end - start) - 1, 0)
        hashes = np.sort(ngram_hashes[k][start : end - k].view(np.int64))
        yield hashes[run_starts(hashes)]


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word from its eight-byte chunks and length. Return the hashes and each text's offsets into them."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = (is_word_byte & ~continues_word[:-1]).nonzero()[0]
    lengths = (is_word_byte & ~continues_word[1:]).nonzero()[0] + 1 - starts

    chunk_counts = (lengths + 7) >> 3
    word_idx, chunk_idx = enumerate_runs(chunk_counts)
    remaining = lengths[word_idx] - 8 * chunk_idx
    chunks = sliding_uint64(data)[
        starts[word_idx] + 8 * chunk_idx
    ] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            mix64(mix64(chunks) + remaining.view(np.uint64)).cumsum(),
        ]
    )
    return np.diff(prefix_sums[lengths_to_offsets(chunk_counts)]), np.searchsorted(
        starts, offsets
    )
