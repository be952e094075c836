"""Suffix array and permuted longest common prefix (PLCP) array construction for a single shard.

The suffix array is built with SA-IS induced sorting (Nong, Zhang and Chan, 2009), and the PLCP array from irreducible
LCP values (Kärkkäinen, Manzini and Puglisi, 2009). The text ends in a virtual sentinel that sorts first.
"""

import numpy as np

from passerby.llm.arrays import sliding_uint64, enumerate_runs, run_starts

_PENDING = -1
# Bounds on the number of slots scanned per block. Below the minimum, a plain loop is faster than numpy.
_LEAST_BLOCK, _BLOCK_BITS = 96, 15


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of ``text``, an array of small non-negative integers."""
    if len(text) < 2:
        return np.arange(len(text))
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = is_lms.nonzero()[0]
    buckets = _Buckets(text, is_s_type)
    if len(lms_positions) < 2:
        return buckets.induce(lms_positions)

    approx_sa = buckets.induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[approx_sa[is_lms[approx_sa]]]
    names = _name_lms_substrings(text, lms_positions, lms_order)
    if names[lms_order[-1]] + 1 < len(names):
        lms_order = suffix_array(names)
    return buckets.induce(lms_positions[lms_order])


def permuted_lcp_array(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix of a byte text with its predecessor in ``sa``, in text order.

    If both suffixes are preceded by the same byte, the value is reducible: it is the previous position's minus one.
    Only irreducible values are computed by direct comparison.
    """
    size = len(text)
    if size == 0:
        return np.zeros(0, np.int32)
    phi = np.empty(size, np.int32)
    phi[sa[1:]], phi[sa[0]] = sa[:-1], size
    is_irreducible = np.ones(size, bool)
    is_irreducible[1:] = (phi[1:] != phi[:-1] + 1) | (text[:-1] != text[phi[1:] - 1])
    positions = is_irreducible.nonzero()[0]
    match_ends = np.zeros(size, np.int32)
    match_ends[positions] = positions + _match_lengths(text, positions, phi[positions])
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols has the type of its last."""
    starts = run_starts(text)
    symbols = text[starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], False), np.diff(starts, append=len(text))
    )


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Assign a dense rank to each leftmost S-type (LMS) substring, given their sorted order in ``lms_order``."""
    starts = lms_positions[lms_order]
    lengths = np.append(np.diff(lms_positions) + 1, 0)[lms_order]
    differs = lengths[1:] != lengths[:-1]
    same_length_pairs = (~differs).nonzero()[0]
    for pairs in np.array_split(
        same_length_pairs, 1 + (len(same_length_pairs) >> _BLOCK_BITS)
    ):
        pair_idx, offsets = enumerate_runs(lengths[pairs])
        is_mismatch = (
            text[starts[pairs][pair_idx] + offsets]
            != text[starts[pairs + 1][pair_idx] + offsets]
        )
        differs[pairs[pair_idx[is_mismatch]]] = True
    names = np.zeros(len(lms_positions), np.int32)
    names[lms_order[1:]] = np.cumsum(differs)
    return names


class _Buckets:
    """Bucket layout of a suffix array: one bucket per first symbol, with L-type suffixes before S-type ones."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self.text = text
        self.sizes = np.bincount(text)
        self.ends = np.cumsum(self.sizes)
        s_counts = np.bincount(text[is_s_type], minlength=len(self.sizes))
        sub_bucket_sizes = np.column_stack([self.sizes - s_counts, s_counts]).ravel()
        self.small_slots = np.repeat(
            np.tile([False, True], len(s_counts)), sub_bucket_sizes
        )
        self.follows_larger = np.concatenate([[False], ~is_s_type[:-1]])
        self.follows_smaller = np.concatenate([[False], is_s_type[:-1]])

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the sorted LMS suffixes with one forward and one backward scan."""
        text = self.text
        sa = np.where(self.small_slots, 0, _PENDING)
        symbols = text[sorted_lms]
        offsets = self.ends - np.cumsum(np.bincount(symbols, minlength=len(self.ends)))
        sa[offsets[symbols] + np.arange(len(sorted_lms))] = sorted_lms

        heads = self.ends - self.sizes
        sa[heads[text[-1]]] = len(text) - 1
        heads[text[-1]] += 1
        self._scan(sa, heads, self.follows_larger)
        reversed_sa = np.where(self.small_slots[::-1], _PENDING, sa[::-1])
        self._scan(reversed_sa, len(text) - self.ends, self.follows_smaller)
        return reversed_sa[::-1]

    def _scan(self, sa: np.ndarray, heads: np.ndarray, induce_mask: np.ndarray) -> None:
        """Scan ``sa``, inserting the predecessor of each suffix in ``induce_mask`` at the head of its bucket.

        Slots before the first pending one are final, so they can be processed as one vectorised block.
        """
        start, lookahead = 0, _LEAST_BLOCK
        while start < len(sa):
            block = sa[start : start + lookahead]
            min_idx = block.argmin()
            block_size = int(min_idx) if block[min_idx] == _PENDING else len(block)
            if block_size < _LEAST_BLOCK:
                block_size = _LEAST_BLOCK
                self._place_in_turn(
                    sa,
                    heads,
                    induce_mask,
                    range(start, min(start + block_size, len(sa))),
                )
            else:
                block = block[:block_size]
                self._place_together(
                    sa, heads, block.compress(induce_mask.take(block)) - 1
                )
            start = start + block_size
            lookahead = min(8 * block_size, 1 << _BLOCK_BITS)

    def _place_together(
        self, sa: np.ndarray, heads: np.ndarray, suffixes: np.ndarray
    ) -> None:
        indices = np.arange(len(suffixes))
        keys = self.text.take(suffixes).astype(np.int64) << _BLOCK_BITS | indices
        keys.sort()
        symbols = keys >> _BLOCK_BITS
        group_starts = run_starts(symbols)
        unique_symbols = symbols.take(group_starts)
        heads[unique_symbols] -= group_starts
        slots = heads.take(symbols) + indices
        sa[slots] = suffixes.take(keys & (1 << _BLOCK_BITS) - 1)
        heads[unique_symbols[:-1]] += group_starts[1:]
        heads[unique_symbols[-1:]] += len(suffixes)

    def _place_in_turn(
        self, sa: np.ndarray, heads: np.ndarray, induce_mask: np.ndarray, slots: range
    ) -> None:
        sa = sa.data
        heads = heads.data
        induce_mask = induce_mask.data
        text = self.text.data
        for slot in slots:
            suffix = sa[slot]
            if induce_mask[suffix]:
                symbol = text[suffix - 1]
                sa[heads[symbol]] = suffix - 1
                heads[symbol] += 1


def _match_lengths(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions. The stride grows as fewer pairs remain."""
    words, size = sliding_uint64(text), len(text)
    max_lengths = size - np.maximum(left, right)
    lengths = _count_trailing_zero_bytes(words[left] ^ words[right]).astype(np.int64)
    active = ((lengths == 8) & (max_lengths > 8)).nonzero()[0]
    stride = 1
    while len(active):
        stride = max(1, min(2 * stride, (1 << 18) // len(active)))
        offsets = lengths[active, None] + 8 * np.arange(stride)
        left_words, right_words = (
            words[np.minimum(starts[active, None] + offsets, size)]
            for starts in (left, right)
        )
        diffs = left_words ^ right_words
        word_idx = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(len(active)), word_idx]
        lengths[active] += np.where(
            first_diff == 0,
            8 * stride,
            8 * word_idx + _count_trailing_zero_bytes(first_diff),
        )
        active = active[(first_diff == 0) & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def _count_trailing_zero_bytes(words: np.ndarray) -> np.ndarray:
    """Count the low-order zero bytes of each 64-bit word."""
    return np.bitwise_count(~words & (words - np.uint64(1))) >> 3
