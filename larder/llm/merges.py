"""Check which byte-pair encoding (BPE) tokens can be adjacent in an encoded text."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import cache, lru_cache
from itertools import pairwise

PAIR_CACHE_SIZE = 2**18


def build_pair_validator(scores: Mapping[str, float]) -> Callable[[str, str], bool]:
    """Build a predicate that checks whether two concatenated tokens encode back to the same pair.

    Among adjacent symbols that form a token, the highest-scoring pair merges first, with ties
    going to the leftmost. An empty left token represents the start of a text.
    """

    @cache
    def trace_merges(token: str) -> list[tuple[str, str, float]]:
        """Encode `token` alone; return (first symbol, last symbol, next merge score) per step."""
        symbols, states = list(token) or [""], []
        while True:
            pair_scores = [
                scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
            ]
            best_score = max(pair_scores, default=-math.inf)
            states.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return states
            index = pair_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    @lru_cache(PAIR_CACHE_SIZE)
    def is_valid_pair(left: str, right: str) -> bool:
        left_states = iter(trace_merges(left))
        right_states = iter(trace_merges(right))
        _, left_symbol, left_score = next(left_states)
        right_symbol, _, right_score = next(right_states)
        while True:
            boundary_score = scores.get(left_symbol + right_symbol, -math.inf)
            if left and boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return right_symbol == right
            if left_score >= right_score:
                _, left_symbol, left_score = next(left_states)
            else:
                right_symbol, _, right_score = next(right_states)

    return is_valid_pair
