"""Documents that hold a benchmark passage, exactly or with a few words edited.

Windows of a document as long as a passage are embedded so that edit distance
becomes Hamming distance: a random walk copies the current word and moves on or
stays by a coin that depends on the word and the step (the CGK embedding). Hash
tables over sampled positions of the embeddings find candidate pairs; an exact
alignment then decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelpanel.llm.tasks import filter_batches, map_batches

MARKS = re.compile(r"[^\w ]|_")
#: Stand-ins for a token that no passage has, and for one without letters and digits.
OTHER, NOTHING = -1, -2
#: Two neighbouring words a, b of passages are numbered a * PAIR + b.
PAIR = 1 << 31
NO_PAIR = -(1 << 62)


def plain(tokens: list[str]) -> list[str]:
    """Tokens in lower case without punctuation."""
    return MARKS.sub("", " ".join(tokens).lower()).split(" ") if tokens else []


def edits_allowed(words: int, share: float) -> int:
    return int(share * words)


def best_alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some stretch of ``text``, and that stretch's end."""
    steps = np.arange(len(text) + 1, dtype=np.int32)
    row, new, differs = np.zeros_like(steps), np.empty_like(steps), np.empty(len(text), bool)
    for k, word in enumerate(item.tolist(), 1):
        np.not_equal(text, word, out=differs)
        new[0] = k
        np.add(row[:-1], differs, out=new[1:])
        row += 1
        np.minimum(new[1:], row[1:], out=new[1:])
        new -= steps
        np.minimum.accumulate(new, out=row)
        row += steps
    return int(row.min()), int(row.argmin())


class Table:
    """Hash tables over the passages of one length."""

    def __init__(self, length: int, numbers: list[int], items: np.ndarray, edits: int, recall: float, sampled: int):
        self.length, self.numbers, self.items, self.edits = length, numbers, items, edits
        # Each edit spoils two pairs of neighbouring words at most.
        self.least_pairs = length - 1 - 2 * edits
        self.pairs = np.unique(np.r_[NO_PAIR, (items[:, :-1] * PAIR + items[:, 1:]).ravel()])
        self.coins, self.sampled = np.zeros((0, length), np.int64), np.zeros((0, length), bool)
        draw = np.random.default_rng(length)
        trials, of = self._edited(draw)
        missed, kept = np.ones(len(trials), bool), []
        # Tables are added until enough of the passages edited as much as allowed share a bucket.
        while not kept or missed.mean() > 1 - recall:
            coins = draw.integers(1, 1 << 62, (1, length)) | 1
            places = np.zeros((1, length), bool)
            places[0, draw.choice(length, min(sampled, length), replace=False)] = True
            keys = self._keys(items, coins, places)[0]
            missed &= self._keys(trials, coins, places)[0] != keys[of]
            kept.append(keys)
            self.coins, self.sampled = np.r_[self.coins, coins], np.r_[self.sampled, places]
        # One sorted list holds all tables: a key is told apart by its table's number.
        keys = self._numbered(np.array(kept)).ravel()
        order = np.argsort(keys, kind="stable")
        self.keys, self.rows = keys[order], order % len(items)

    def _edited(self, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Passages with the most edits allowed, cut or padded to length, for measuring recall."""
        made, of = [], []
        for k in np.tile(np.arange(len(self.items)), -(-200 // len(self.items))):
            words = self.items[k].tolist()
            for _ in range(self.edits):
                at, kind = int(draw.integers(len(words))), int(draw.integers(3))
                words[at : at + (kind < 2)] = [OTHER] * (kind != 1)
                words = words or [OTHER]
            made.append((words + [OTHER] * self.length)[: self.length])
            of.append(k)
        return np.array(made), np.array(of)

    def _keys(self, windows: np.ndarray, coins: np.ndarray, sampled: np.ndarray) -> np.ndarray:
        """For each table and window, a hash of the sampled steps of the window's walk."""
        walks, rows = np.arange(len(coins))[:, None], np.arange(len(windows))[None]
        at = np.zeros((len(coins), len(windows)), np.int64)
        keys = np.zeros_like(at)
        with np.errstate(over="ignore"):
            for step in range(self.length):
                word = windows[rows, at]
                use = np.flatnonzero(sampled[:, step])
                if len(use):
                    mixed = (keys[use] ^ (word[use] + 7)) * np.int64(0x5851F42D4C957F2D)
                    keys[use] = mixed ^ (mixed >> 29)
                at += (word + 3) * coins[walks, step] >> 40 & 1
        return keys

    @staticmethod
    def _numbered(keys: np.ndarray) -> np.ndarray:
        return (keys & ~0xFFF) | np.arange(len(keys))[:, None]

    def candidates(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Distinct pairs of a position in ``starts`` and a passage's row that share a bucket."""
        found = [np.zeros((0, 2), np.int64)]
        for at in range(0, len(starts), 1_000):
            windows = words[starts[at : at + 1_000, None] + np.arange(self.length)]
            own = self._numbered(self._keys(windows, self.coins, self.sampled))
            first, last = np.searchsorted(self.keys, own), np.searchsorted(self.keys, own, "right")
            for step in range(int((last - first).max())):
                hit = np.nonzero(first + step < last)
                found.append(np.c_[hit[1] + at, self.rows[first[hit] + step]])
        return np.unique(np.concatenate(found), axis=0)


class Benchmark:
    """An index of passages; ``find`` tells which of them a text holds."""

    def __init__(self, items: list[tuple[int, str]], share: float, recall: float, sampled: int):
        self.vocabulary: dict[str, int] = {}
        by_length = defaultdict(list)
        for number, text in items:
            words = [w for w in plain((text or "").split()) if w]
            if words:
                ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
                by_length[len(ids)].append((number, ids))
        self.tables = [
            Table(n, [k for k, _ in own], np.array([x for _, x in own]), edits_allowed(n, share), recall, sampled)
            for n, own in sorted(by_length.items())
        ]
        # Passages of like length are ruled out together.
        self.classes = [list(g) for _, g in groupby(self.tables, key=lambda x: int(np.log(x.length) / np.log(1.3)))]
        self.pairs = np.unique(np.concatenate([[NO_PAIR], *(x.pairs for x in self.tables)]))
        self.padding = np.full(max((x.length for x in self.tables), default=0) + 1, OTHER)
        self.seen: dict[str, int] = {}

    def find(self, texts: list[str | None], limit: int = 300_000) -> list[list[dict]]:
        """The passages in each text: item, edits, and the words from first to last.

        Numbers of up to ``limit`` recent tokens are kept from call to call.
        """
        split = [(text or "").split() for text in texts]
        words = set().union(*split)
        new = list(words.difference(self.seen))
        if len(self.seen) + len(new) > limit:
            self.seen, new = {}, list(words)
        self.seen.update((t, self.vocabulary.get(w, OTHER) if w else NOTHING) for t, w in zip(new, plain(new), strict=True))
        return [self._one(tokens) for tokens in split]

    def _one(self, tokens: list[str]) -> list[dict]:
        words = np.fromiter(map(self.seen.__getitem__, tokens), np.int64, len(tokens))
        places = np.flatnonzero(words != NOTHING)
        # A passage may end the text with words missing, hence the padding.
        words = np.concatenate([words[places], self.padding])
        pairs = words[:-1] * PAIR + words[1:]
        shared = self._counts(pairs, self.pairs)
        found = []
        for tables in self.classes:
            # A longer passage may need fewer pairs, as it may be allowed one more edit.
            if not self._starts(shared, tables[-1].length, min(t.least_pairs for t in tables)).size:
                continue
            for table in tables:
                starts = self._starts(self._counts(pairs, table.pairs), table.length, table.least_pairs)
                if starts.size:
                    found += self._verified(table, words, starts, places)
        return found

    @staticmethod
    def _counts(pairs: np.ndarray, known: np.ndarray) -> np.ndarray:
        """How many of the first 0, 1, 2... pairs are known."""
        counts = np.zeros(len(pairs) + 1, np.int64)
        at = known.searchsorted(pairs)
        at[at == len(known)] = 0
        np.cumsum(known[at] == pairs, out=counts[1:])
        return counts

    @staticmethod
    def _starts(shared: np.ndarray, length: int, least: int) -> np.ndarray:
        """Starts of the windows with at least ``least`` pairs of neighbouring words from the benchmark."""
        return np.flatnonzero(shared[length - 1 :] - shared[: len(shared) - length + 1] >= least)

    @staticmethod
    def _verified(table: Table, words: np.ndarray, starts: np.ndarray, places: np.ndarray) -> list[dict]:
        """Passages held within reach of windows that share a bucket with them."""
        size, slack, found = table.length, table.edits, []
        reached = table.candidates(words, starts)
        for k in np.unique(reached[:, 1]):
            own = np.unique(starts[reached[reached[:, 1] == k, 0]])
            # Overlapping windows are aligned in one go.
            for group in np.split(own, np.flatnonzero(np.diff(own) > size) + 1):
                low, high = max(0, int(group[0]) - slack), min(len(places), int(group[-1]) + size + slack)
                edits, end = best_alignment(table.items[k], words[low:high])
                if edits <= slack:
                    last = low + end - 1
                    first = max(low, last - size + 1)
                    found.append(
                        {"item_id": table.numbers[k], "edits": edits, "first_word": int(places[first]), "last_word": int(places[last])}
                    )
                    break
        return found


def read_blocks(items: DataFrame, block: int) -> list[list[tuple[int, str]]]:
    """The distinct passages in blocks of at most ``block``, each small enough to send to every task."""
    rows = [(r["item_id"], r["text"]) for r in items.select("item_id", "text").distinct().toLocalIterator()]
    rows.sort(key=lambda r: (r[0] is None, r[0], r[1] or ""))
    return [rows[k : k + block] for k in range(0, len(rows), block)]


def find_passages(
    docs: DataFrame, items: DataFrame, share: float = 0.2, recall: float = 0.99, sampled: int = 1, block: int = 20_000
) -> DataFrame:
    """One row for each document and benchmark passage that it holds.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A
    passage counts as held if at most ``share`` of its words must be edited to turn
    it into a stretch of the document; case and punctuation don't count. Tables are
    added until ``recall`` of passages edited that much are found; each table
    compares ``sampled`` positions. Items are taken in blocks of ``block``, so a
    large benchmark costs more passes, not more memory. Null and empty texts hold
    nothing, and passages without a word are held by none. ``first_word`` and
    ``last_word`` count the document's words from 0.
    """
    schema = "doc_id long, item_id long, edits int, first_word int, last_word int"
    out = None
    for part in read_blocks(items, block) or [[]]:

        index = Benchmark(part, share, recall, sampled)

        def start(index=index):
            def run(ids, texts):
                rows = [{"doc_id": i} | f for i, found in zip(ids, index.find(texts), strict=True) for f in found]
                return {c: [r[c] for r in rows] for c in ("doc_id", "item_id", "edits", "first_word", "last_word")}

            return run

        found = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start, schema)
        out = found if out is None else out.union(found)
    return out


def drop_contaminated(
    docs: DataFrame, items: DataFrame, share: float = 0.2, recall: float = 0.99, sampled: int = 1, block: int = 20_000
) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of ``items``, judged as in ``find_passages``."""
    for part in read_blocks(items, block):

        index = Benchmark(part, share, recall, sampled)

        def start(index=index):
            return lambda texts: [not found for found in index.find(texts)]

        docs = filter_batches(docs, "text", start)
    return docs
