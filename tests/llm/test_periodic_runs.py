"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import random

import numpy as np

from travelpanel.llm import periodic_runs


def plain_runs(words: list, least: int = 24, times: int = 3) -> list[list[int]]:
    """For every period, the longest stretches that have it and no smaller one."""
    found = []
    for q in range(1, len(words) // times + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            own = words[start : start + length]
            if end > start and length >= max(least, times * q) and all(own[p:] != own[:-p] for p in range(1, q)):
                found.append([start, length, q])
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[list[int]]) -> str:
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def random_words(rng: random.Random) -> list[str]:
    """Words of a small alphabet, and stretches of them again and again, some with a change."""
    words: list[str] = []
    for _ in range(rng.randrange(6)):
        part = [rng.choice("abc") for _ in range(rng.randrange(1, 14))]
        words += (part * rng.randrange(1, 12))[: rng.randrange(1, 90)]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "x"
    return words


def test_numbers_against_plain_search():
    rng = random.Random(7)
    for _ in range(600):
        words = [ord(w) for w in random_words(rng)]
        assert periodic_runs.find_runs(np.array(words, np.int64)).tolist() == plain_runs(words), words
        assert periodic_runs.find_runs(np.array(words, np.int64), least=3).tolist() == plain_runs(words, least=3), words


def test_texts_against_plain_search(spark):
    rng = random.Random(11)
    texts = [random_words(rng) for _ in range(150)]
    data = [(k % 140, "\t ".join(words), "x") for k, words in enumerate(texts)] + [(500, None, None), (501, " \n", ""), (None, "a " * 400_000, "long")]
    found = periodic_runs.collapse_runs(spark.createDataFrame(data, "doc_id long, text string, runs string")).collect()
    assert len(found) == len(data)
    for row, (key, text, _) in zip(found, data, strict=True):
        words = (text or "").split()
        runs = [[0, 400_000, 1]] if key is None else plain_runs(words)
        assert (row["doc_id"], [list(r) for r in row["runs"]]) == (key, runs)
        assert row["collapsed"] == ("a" if key is None else collapsed(words, runs))


def test_empty_table(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
