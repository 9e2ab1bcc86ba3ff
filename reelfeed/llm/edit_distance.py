"""Bit-parallel edit distance between a pattern and its best-matching substring of a text.

The scalar and vectorised implementations follow Myers, "A fast bit-vector algorithm for approximate
string matching based on dynamic programming" (JACM 1999). Each column of the DP matrix is encoded
as two bit vectors that mark the rows with a positive and a negative vertical delta.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

WORD_BITS = 64


def find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance and the end offset of the first match at that distance."""
    char_masks = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    row_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos, v_neg = row_mask, 0
    distance = min_distance = len(pattern)
    best_end = 0
    for end, char in enumerate(text, 1):
        v_pos, v_neg, h_pos, h_neg = _next_column(
            v_pos & row_mask, v_neg, char_masks[char]
        )
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        if distance < min_distance:
            min_distance, best_end = distance, end
            if min_distance == 0:
                break
    return min_distance, best_end


def closest_span(pattern: str, text: str) -> tuple[int, int, int]:
    """Return the best match's distance, start and end, preferring the first, then the shortest."""
    distance, end = find_best_match_end(pattern, text)
    search_window = text[max(end - len(pattern) - distance, 0) : end]
    _, length = find_best_match_end(pattern[::-1], search_window[::-1])
    return distance, end - length, end


def compute_min_distances(
    match_masks: Iterable[np.ndarray], lengths: np.ndarray
) -> np.ndarray:
    """Compute the minimum edit distance for each (pattern, text) pair in a batch.

    Patterns can have up to ``WORD_BITS`` characters. ``match_masks[j][i]`` is the bitmask of the
    positions in pattern ``i`` that match the ``j``-th character of its text.
    """
    last_row = (lengths - 1).astype(np.uint64)
    v_neg = np.zeros(len(lengths), np.uint64)
    v_pos = ~v_neg
    distance = lengths.astype(np.uint64)
    min_distance = distance.copy()
    for match_mask in match_masks:
        v_pos, v_neg, h_pos, h_neg = _next_column(v_pos, v_neg, match_mask)
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        np.minimum(min_distance, distance, out=min_distance)
    return min_distance


def _next_column(v_pos, v_neg, match_mask):
    """Return the next DP column's vertical and horizontal deltas. Accepts integers or arrays."""
    diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    h_pos = v_neg | ~(diag_zero | v_pos)
    h_neg = v_pos & diag_zero
    x_v = match_mask | v_neg
    h_pos_shifted = h_pos << 1
    return h_neg << 1 | ~(x_v | h_pos_shifted), h_pos_shifted & x_v, h_pos, h_neg
