"""Which inverted lists a vector has to look into."""

from __future__ import annotations

import numpy as np

from travelpanel.llm.embedding_dedup import lists_in_reach


def grouped_vectors(count: int, groups: int, width: int) -> np.ndarray:
    draw = np.random.default_rng(5)
    points = draw.normal(size=(groups, width))[draw.integers(0, groups, count)] + draw.normal(scale=0.15, size=(count, width))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_no_list_with_a_vector_in_reach_is_skipped():
    units = grouped_vectors(1500, 40, 16)
    coarse, reach = np.r_[units[:60], units[:2]], 0.3  # two centres stand twice
    own, near = lists_in_reach(units, coarse, reach)
    a, b = np.nonzero(np.linalg.norm(units[:, None] - units[None], axis=2) <= reach)
    assert near[a, own[b]].all()
    assert len(a) > 3 * len(units)


def test_most_lists_are_skipped():
    units = grouped_vectors(3000, 64, 32)
    _, near = lists_in_reach(units, grouped_vectors(3000, 64, 32)[:64], 0.2)
    assert near.mean() < 0.5
