"""Stretches of a text that repeat the same words over and over.

A dictionary of basic factors gives every sequence of 1, 2, 4, 8 ... words in a document a
name, equal ones the same; a pair of names makes a name of twice the length. If a stretch has
period ``q``, and a factor is at least ``q`` and less than ``2 q`` words long, then in all of the
stretch where it fits, the next occurrence of each factor starts exactly ``q`` words later.
So neighbouring places with the same distance to their next occurrence are such a stretch, as
long as it can be, and each is found for one length of factors only. Factors that occur once
leave the dictionary, which soon empties it for normal texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from travelpanel.llm.tasks import map_batches

RUNS = "array<struct<start: long, length: long, period: long>>"


def find_runs(names: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """Start, length and period of each longest stretch, in order of start, then period.

    It has at least ``least`` items and ``times`` periods, 3 or more; its period is the smallest it has.
    ``names`` may hold several documents in a row if none shares a number with another.
    """
    at, size, found = np.arange(len(names)), 1, []
    while len(at):
        order = np.argsort(names, kind="stable")
        same = names[order][1:] == names[order][:-1]
        distance = np.zeros(len(at), np.int64)
        distance[order[:-1]] = np.where(same, np.diff(at[order]), 0)
        near = (distance > size // 2) & (distance <= size)
        start, period = at[near], distance[near]
        new = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (np.diff(period) != 0))[: len(start)])
        start, period, places = start[new], period[new], np.diff(np.append(new, len(start)))
        found.append(np.stack([start, places - 1 + period + size, period], axis=1))

        repeated = np.zeros(len(at), bool)
        repeated[order[1:]] |= same
        repeated[order[:-1]] |= same
        at, names = at[repeated], names[repeated]
        next_half = np.searchsorted(at, at + size)
        whole = next_half < len(at)
        whole[whole] = at[next_half[whole]] == at[whole] + size
        first, second = names[whole], names[next_half[whole]]
        at, size = at[whole], 2 * size
        names = first * (int(names.max(initial=0)) + 1) + second
        names = np.unique(names, return_inverse=True)[1]
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = runs[runs[:, 1] >= np.maximum(least, times * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


class _Names(dict):
    """Numbers its keys from ``first`` on, in the order in which they are first asked for."""

    def __init__(self, first: int):
        super().__init__()
        self.first = first

    def __missing__(self, key):
        self[key] = number = self.first + len(self)
        return number


def _groups(texts: list[str | None], characters: int = 2_000_000) -> Iterator[list[list[bytes]]]:
    """The words of the texts, some texts at a time so that long ones don't add up."""
    own, total = [], 0
    for text in texts:
        own.append((text or "").encode().split())
        total += len(text or "")
        if total >= characters:
            yield own
            own, total = [], 0
    if own:
        yield own


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed``, the text without what its runs repeat.

    Words are parted by ASCII white space and numbered from 0. A run is a stretch of at least
    ``least`` words and ``times`` periods that neither neighbour continues. ``collapsed`` joins the
    words by one space; of each run it keeps the first period, unless another run drops it. A
    null text has no words. Every row gives one row. A task holds the words of a few texts at a time.
    """

    def start():
        def run(keys, texts):
            runs, collapsed = [], []
            for group in _groups(texts):
                names, first = [], 0
                for words in group:
                    own = _Names(first)
                    names.append(np.fromiter(map(own.__getitem__, words), np.int64, len(words)))
                    first += len(own)
                found = find_runs(np.concatenate(names), least, times)
                ends = np.cumsum([len(words) for words in group])
                cuts = np.searchsorted(found[:, 0], np.append(0, ends))
                for k, words in enumerate(group):
                    own = found[cuts[k] : cuts[k + 1]] - [ends[k] - len(words), 0, 0]
                    if len(own):
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, own[:, 0] + own[:, 2], 1)
                        np.add.at(change, own[:, 0] + own[:, 1], -1)
                        words = compress(words, (np.cumsum(change)[:-1] == 0).tolist())
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in own.tolist()])
                    collapsed.append(b" ".join(words).decode())
            return {"doc_id": keys, "runs": runs, "collapsed": collapsed}

        return run

    return map_batches(docs.selectExpr("cast(doc_id as long)", "text"), start, f"doc_id long, runs {RUNS}, collapsed string")
