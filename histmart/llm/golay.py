"""Fuzzy keys for 64-bit fingerprints: any two within Hamming distance 4 share a key.

Each fingerprint is split into three segments, and each segment into two halves. Treated as a word of the
perfect (23, 12) Golay code, a segment is within distance 4 of either one or six codewords, whose 12-bit
indices are its keys. Two segments that differ in at most two bits share a key, because a word between
them decodes to a codeword within distance 4 of both.

By the pigeonhole principle, four bit errors leave some segment with at most two errors while two halves
of the other segments have none. There is therefore one key table per segment and pair of other halves.
This yields about 97 keys of 33 bits per fingerprint, and one in twenty million unrelated pairs collides.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# The degree-11 generator polynomial of the Golay code.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS = 23, 11
# The start bit of each of the six halves, followed by the end of the last.
_HALF_BOUNDS = (0, 11, 22, 33, 43, 54, 64)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word, treated as a polynomial, modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, padded to six entries with -1."""
    bit_combinations = (
        bits for weight in range(5) for bits in combinations(range(_WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])
    errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
    syndromes = _compute_syndromes(errors)
    table = np.full((1 << _CHECK_BITS, 6), -1, np.int32)
    table[syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)] = (
        errors
    )
    return table


_ERROR_PATTERNS = _build_error_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row and codeword indices for codewords within distance 4 of each 23-bit word."""
    errors = _ERROR_PATTERNS[_compute_syndromes(words)]
    rows, cols = np.nonzero(errors >= 0)
    return rows, (words[rows] ^ errors[rows, cols]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and fuzzy keys for the signed ``fingerprints``."""

    def extract_bits(first_half: int, num_halves: int) -> np.ndarray:
        start = _HALF_BOUNDS[first_half]
        end = _HALF_BOUNDS[first_half + num_halves]
        return fingerprints >> start & (1 << end - start) - 1

    row_indices, keys = [], []
    for segment in range(3):
        rows, codeword_indices = find_nearby_codewords(extract_bits(2 * segment, 2))
        other_halves = [
            extract_bits(half, 1)[rows] for half in range(6) if half // 2 != segment
        ]
        for half_a, half_b in combinations(other_halves, 2):
            row_indices.append(rows)
            keys.append(
                len(keys) << 34 | codeword_indices << 22 | half_a << 11 | half_b
            )
    return np.concatenate(row_indices), np.concatenate(keys)
