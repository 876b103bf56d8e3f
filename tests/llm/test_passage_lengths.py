"""Passages of neighbouring lengths don't hide each other."""

from __future__ import annotations

import pytest

from travelpanel.llm.decontamination import Benchmark


@pytest.mark.parametrize("length", [10, 15, 25])
def test_longer_passage_with_spread_edits_beside_a_shorter_one(length):
    words = [f"w{k}" for k in range(length)]
    shorter = " ".join(f"v{k}" for k in range(length - 1))
    for k in range(length // 5):
        words[2 + 5 * k if length > 10 else 2 + 4 * k] = "other"
    index = Benchmark([(1, shorter), (2, " ".join(f"w{k}" for k in range(length)))], 0.2, 0.99, 1)
    assert [(f["item_id"], f["edits"]) for f in index.find([f"before {' '.join(words)} after"])[0]] == [(2, length // 5)]
