"""Recompression of word sequences (Jeż, "Recompression: a simple and powerful technique", 2013).

Rounds alternate between replacing runs of one symbol, and pairs of a "left" and a "right" symbol, with
new symbols. A symbol's name is a hash of what it replaces, so names are consistent across tasks without
a shared dictionary. Identical passages parse identically except near their boundaries, where the parse
depends on context. Each symbol therefore records its *support*: the span of words that determined it.
A symbol is *interior* to a window that contains its support, and then appears in every identical window.
"""

from typing import NamedTuple

import numpy as np

from histmart.llm.arrays import combine_hashes, find_run_offsets

# Sequences are parsed in overlapping blocks of this many windows. This does not affect interior symbols.
_BLOCK_SIZE = 1 << 16
MAX_WINDOW = 1 << 11


class Symbols(NamedTuple):
    """Symbols that represent the words ``start:end`` and are determined by the words ``support_start:support_end``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    support_start: np.ndarray
    support_end: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))


def find_window_anchors(
    words: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start of each window's *anchor*: a high-level interior symbol, hashed with its support.

    Identical windows have the same anchor at the same offset, regardless of context.
    """
    n_windows = max(len(words) - window + 1, 0)
    hashes = np.empty(n_windows, np.uint64)
    starts = np.empty(n_windows, np.int64)
    for offset in range(0, n_windows, _BLOCK_SIZE):
        block = words[offset : offset + _BLOCK_SIZE + window - 1]
        symbols = _build_symbols(block, window)
        anchors = symbols.take(
            _select_anchors(symbols, len(block) - window + 1, window)
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(block))
        hashes[offset : offset + _BLOCK_SIZE] = combine_hashes(
            anchors.name,
            prefix_sums[anchors.support_end] - prefix_sums[anchors.support_start],
        )
        starts[offset : offset + _BLOCK_SIZE] = anchors.start + np.int64(offset)
    return hashes, starts


def compute_window_fingerprints(words: np.ndarray, window: int) -> np.ndarray:
    """Compute a 64-bit hash of all words in each window by prefix doubling."""
    hashes, span = words, 1
    while span < window:
        step = min(span, window - span)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _build_symbols(words: np.ndarray, window: int) -> Symbols:
    """Return the symbols from all rounds whose support fits in a window, including the input words."""
    positions = np.arange(len(words), dtype=np.int32)
    level = Symbols(words, positions, positions + 1, positions, positions + 1)
    symbol_batches = [level]
    # Each round leaves about 3/4 as many symbols, so after this many rounds the average symbol spans a window.
    for round_no in range(int(np.log(window) / np.log(4 / 3)) + 1):
        level, runs = _compress_runs(level, words)
        level, pairs = _compress_pairs(level, words, round_no)
        symbol_batches += [
            batch.take(
                np.flatnonzero(batch.support_end - batch.support_start <= window)
            )
            for batch in (runs, pairs)
        ]
    return Symbols(*map(np.concatenate, zip(*symbol_batches)))


def _compress_runs(level: Symbols, words: np.ndarray) -> tuple[Symbols, Symbols]:
    """Collapse each run of a repeated symbol. Return the next level and its new symbols."""
    offsets = find_run_offsets(level.name)
    first, last = offsets[:-1], offsets[1:] - 1
    name = level.name[first]
    start = level.start[first]
    end = level.end[last]
    runs = np.flatnonzero(last > first)
    name[runs] = combine_hashes(name[runs], (last[runs] - first[runs]).view(np.uint64))

    # One adjacent word usually proves that the neighbouring symbol differs. Otherwise, include its full support.
    support_start = np.minimum(level.support_start[first], start - 1)
    ambiguous = np.flatnonzero(words[start[1:] - 1] == words[end[1:] - 1]) + 1
    support_start[ambiguous] = np.minimum(
        support_start[ambiguous], level.support_start[first[ambiguous] - 1]
    )
    support_end = np.maximum(level.support_end[last], end + 1)
    ambiguous = np.flatnonzero(words[end[:-1]] == words[start[:-1]])
    support_end[ambiguous] = np.maximum(
        support_end[ambiguous], level.support_end[last[ambiguous] + 1]
    )

    level = Symbols(name, start, end, support_start, support_end)
    return level, level.take(runs)


def _compress_pairs(
    level: Symbols, words: np.ndarray, round_no: int
) -> tuple[Symbols, Symbols]:
    """Merge each adjacent left-right symbol pair. Return the next level and its new symbols."""
    # A symbol's first word determines its side, so one word of lookahead shows whether the next symbol merges.
    is_right = (words[level.start] & np.uint64(1 << round_no)) != 0
    merges_with_prev = np.append(False, is_right[1:] > is_right[:-1])
    first = np.flatnonzero(~merges_with_prev)
    last = np.append(first[1:], len(merges_with_prev)) - 1
    name, end = level.name[first], level.end[last]
    pairs = np.flatnonzero(last > first)
    name[pairs] = combine_hashes(name[pairs], level.name[last[pairs]])

    # Whether a right symbol stays unpaired depends on the previous symbol, so include that symbol's support.
    support_start = np.append(np.int32(-1), level.support_start)[
        first + 1 - is_right[first]
    ]
    level = Symbols(
        name,
        level.start[first],
        end,
        support_start,
        np.maximum(level.support_end[last], end + 1),
    )
    return level, level.take(pairs)


def _select_anchors(symbols: Symbols, n_windows: int, window: int) -> np.ndarray:
    """Return the index in ``symbols`` of each window's anchor.

    Narrow supports often match by chance, while wide ones fit few windows and so produce many anchors.
    Prefer the narrowest support that spans at least 2/5 of a window, falling back to the widest. Break
    ties by longest symbol, then by earliest start.
    """
    first_window = np.maximum(symbols.support_end - window, 0)
    last_window = np.minimum(symbols.support_start, n_windows - 1)
    indices = np.flatnonzero(first_window <= last_window)
    first_window = first_window[indices]
    last_window = last_window[indices]
    candidates = symbols.take(indices)
    width = candidates.support_end - candidates.support_start
    width_score = np.where(5 * width >= 2 * window, 2 * window - width, width)
    n_positions = n_windows + window
    n_symbols = len(symbols.name)
    criteria = (
        width_score,
        candidates.end - candidates.start,
        n_positions - 1 - candidates.start,
        indices,
    )
    priority = np.ravel_multi_index(
        criteria, (2 * window, window + 1, n_positions, n_symbols)
    )

    # Reverse sparse table: cover each candidate's range with two spans of 2**scale windows, then push the maxima down.
    scale = np.frexp(last_window - first_window + 1)[1].astype(np.int64) - 1
    table = np.zeros((window.bit_length(), n_windows), np.int64)
    np.maximum.at(table.ravel(), scale * n_windows + first_window, priority)
    np.maximum.at(
        table.ravel(), scale * n_windows + last_window + 1 - (1 << scale), priority
    )
    for level in reversed(range(len(table) - 1)):
        half = 1 << level
        np.maximum(table[level], table[level + 1], out=table[level])
        np.maximum(
            table[level, half:], table[level + 1, :-half], out=table[level, half:]
        )
    return table[0] % n_symbols
