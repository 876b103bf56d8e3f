"""Byte-level BPE encoding and decoding with a lexicon of frequent words.

The corpus's most frequent words, as they stand between spaces, are encoded once
and compiled into a minimal acyclic automaton that shares prefixes and suffixes.
Counting the words passed over on the way through it numbers each word, and the
number leads to the word's token ids. Workers memory-map the automaton; words that
it lacks are split and merged by the tokenizer's own rules.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelpanel.llm.tasks import map_batches, shared_folder
from travelpanel.session import materialize

#: The split pattern of byte-level BPE vocabularies of this kind.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Ids, and the ranks of merge rules, are packed into one number above and below this many bits.
WIDTH = 24
NO_RULE = 1 << 62
#: Pieces of more than one of these many bytes, up to the next, are merged together; longer ones singly.
LENGTHS = (0, 4, 6, 8, 10, 13, 17, 25, 40)
#: White space that a space follows belongs to both neighbours of that space.
RUN = regex.compile(r"\s ")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files, and the byte.

    Printable bytes stand for themselves, the others for the code points from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Merges:
    """The merge rules of a tokenizer file, with its added tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        letters, vocabulary = byte_letters(), data["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.bytes |= {i: token.encode() for token, i in self.added.items()}
        self.first = [vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.rules: dict[int, int] = {}  # (left id, right id) to (rank, merged id)
        for rank, rule in enumerate(data["model"]["merges"]):
            a, b = rule if isinstance(rule, list) else rule.split(" ")
            self.rules.setdefault(vocabulary[a] << WIDTH | vocabulary[b], rank << WIDTH | vocabulary[a + b])
        self.pairs = np.array(sorted(self.rules), np.int64)
        self.packed = np.array([self.rules[p] for p in self.pairs.tolist()], np.int64)
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    def merge(self, piece: str) -> list[int]:
        """Token ids of one piece: the rule of lowest rank is applied until none is left."""
        ids = [self.first[b] for b in piece.encode("utf-8", "replace")]
        if len(ids) > 200:
            return self._merge_long(ids)
        rule = self.rules.get
        found = [rule(a << WIDTH | b, NO_RULE) for a, b in zip(ids, ids[1:], strict=False)]
        while found and (best := min(found)) < NO_RULE:
            at = found.index(best)
            ids[at : at + 2] = [best & (1 << WIDTH) - 1]
            del found[at]
            if at:
                found[at - 1] = rule(ids[at - 1] << WIDTH | ids[at], NO_RULE)
            if at < len(found):
                found[at] = rule(ids[at] << WIDTH | ids[at + 1], NO_RULE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same in time that grows with n log n, by a heap of the possible merges."""
        n = len(ids)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        heap: list[tuple[int, int, int]] = []

        def offer(left: int, right: int) -> None:
            pair = ids[left] << WIDTH | ids[right]
            if pair in self.rules:
                heappush(heap, (self.rules[pair], left, pair))

        for k in range(n - 1):
            offer(k, k + 1)
        while heap:
            best, k, pair = heappop(heap)
            j = after[k]
            if ids[k] < 0 or j < 0 or ids[k] << WIDTH | ids[j] != pair:
                continue
            ids[k], ids[j], after[k] = best & (1 << WIDTH) - 1, -1, after[j]
            if after[k] >= 0:
                before[after[k]] = k
                offer(k, after[k])
            if before[k] >= 0:
                offer(before[k], k)
        return [x for x in ids if x >= 0]

    def merge_many(self, pieces: list[str]) -> list[tuple[int, ...]]:
        """Token ids of many pieces; those of like length are merged side by side."""
        coded = [p.encode("utf-8", "replace") for p in pieces]
        sizes = np.array([len(c) for c in coded], np.int64)
        out: list = [None] * len(pieces)
        for low, high in zip(LENGTHS, LENGTHS[1:], strict=False):
            rows = np.flatnonzero((sizes > low) & (sizes <= high))
            if len(rows):
                self._merge_rows(coded, sizes, rows, out)
        return [tuple(self.merge(p)) if ids is None else ids for p, ids in zip(pieces, out, strict=True)]

    def _merge_rows(self, coded: list[bytes], sizes: np.ndarray, rows: np.ndarray, out: list) -> None:
        width = int(sizes[rows].max()) + 1
        ids = np.full((len(rows), width), -1, np.int64)
        joined = np.frombuffer(b"".join([coded[r] for r in rows.tolist()]), np.uint8)
        ids[np.arange(width) < sizes[rows, None]] = np.array(self.first)[joined]
        rules = self._ranks(ids[:, :-1], ids[:, 1:])
        columns = np.arange(width - 1)
        while len(rows):
            at = rules.argmin(axis=1)
            best = rules[np.arange(len(rows)), at]
            done = best == NO_RULE
            for r, own in zip(rows[done].tolist(), ids[done].tolist(), strict=True):
                out[r] = tuple(own[: own.index(-1)])
            rows, ids, rules, at, best = (x[~done] for x in (rows, ids, rules, at, best))
            k = np.arange(len(rows))
            ids[k, at] = best & (1 << WIDTH) - 1
            # What follows the merged pair moves up by one.
            ids[:, :-1] = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            rules[:, :-1] = np.take_along_axis(rules, columns[:-1] + (columns[:-1] >= at[:, None]), axis=1)
            rules[k, at] = self._ranks(ids[k, at], ids[k, at + 1])
            left = np.maximum(at - 1, 0)
            rules[k, left] = self._ranks(ids[k, left], ids[k, left + 1])

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The packed rule of each pair of ids, or NO_RULE."""
        pairs = np.where(b < 0, -1, a << WIDTH | b)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.packed[at], NO_RULE)

    def encode(self, text: str) -> list[int]:
        return [i for piece in PATTERN.findall(text) for i in self.merge(piece)]


class Lexicon:
    """A minimal acyclic automaton from words (UTF-8) to token ids, in flat arrays.

    State s has the edges ``first[s]`` to ``first[s + 1]``, each with its byte, the
    state it leads to and the number of words that sort before those behind it.
    """

    PARTS = ("first", "final", "byte", "target", "skipped", "offsets", "ids")

    def __init__(self, **parts: np.ndarray):
        self.__dict__.update(parts)

    @classmethod
    def compile(cls, words: Iterable[str], encode) -> Lexicon:
        """Words are added in byte order; states that can't change any more are merged with equal ones."""
        entries = sorted({w.encode("utf-8", "surrogatepass"): w for w in words}.items())
        known: dict[tuple, int] = {}
        states: list[tuple] = []

        def close(node: list) -> int:
            key = (node[0], tuple(node[1]))
            if key not in known:
                known[key] = len(states)
                states.append(key)
            return known[key]

        path: list[list] = [[False, []]]  # final, closed edges (byte, state); the last edge is open
        last = b""
        for word, _ in entries:
            shared = len(os.path.commonprefix([word, last]))
            while len(path) > shared + 1:
                state = close(path.pop())
                path[-1][1].append((last[len(path) - 1], state))
            path += [[False, []] for _ in word[shared:]]
            path[-1][0], last = True, word
        while len(path) > 1:
            state = close(path.pop())
            path[-1][1].append((last[len(path) - 1], state))
        root = close(path[0])
        words_in = []
        skipped = []
        for final, edges in states:  # a state comes after all that it leads to
            total = int(final)
            for _, to in edges:
                skipped.append(total)
                total += words_in[to]
            words_in.append(total)
        encoded = [encode(w) for _, w in entries]
        return cls(
            first=np.cumsum([0, *(len(e) for _, e in states)], dtype=np.int32),
            final=np.array([f for f, _ in states] + [root], np.int32),
            byte=np.array([b for _, e in states for b, _ in e], np.uint8),
            target=np.array([t for _, e in states for _, t in e], np.int32),
            skipped=np.array(skipped, np.int32),
            offsets=np.cumsum([0, *map(len, encoded)], dtype=np.int32),
            ids=np.array([i for e in encoded for i in e], np.int32),
        )

    def save(self, folder: str) -> None:
        for part in self.PARTS:
            np.save(f"{folder}/{part}.npy", getattr(self, part))

    @classmethod
    def map(cls, folder: str) -> Lexicon:
        """Memory-map a saved lexicon."""
        found = cls(**{part: _mapped(f"{folder}/{part}.npy") for part in cls.PARTS})
        found.edges = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first)) << 8 | found.byte
        return found

    def find(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which words it has, and their numbers; all words walk the automaton side by side."""
        coded = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.array([len(c) for c in coded], np.int64)
        text = np.frombuffer(b"".join(coded) + b"\0", np.uint8)
        starts = np.cumsum(sizes) - sizes
        state, number = np.full(len(words), self.final[-1], np.int64), np.zeros(len(words), np.int64)
        going = np.flatnonzero(sizes) if len(self.edges) else np.zeros(0, np.int64)
        state[sizes == 0 if len(self.edges) else slice(None)] = -1
        step = 0
        while len(going):
            wanted = state[going] << 8 | text[starts[going] + step]
            edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            state[going] = np.where(self.edges[edge] == wanted, self.target[edge], -1)
            number[going] += self.skipped[edge]
            step += 1
            going = going[(state[going] >= 0) & (sizes[going] > step)]
        known = (state >= 0) & (self.final[np.maximum(state, 0)] == 1)
        return known, number[known]


def _mapped(path: str) -> np.ndarray:
    array = np.asarray(np.load(path, mmap_mode="r"))  # still mapped, but quicker to index
    return array if array.size else np.zeros(0, array.dtype)


def _taken(ids: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists with these numbers, joined, and their sizes; list n stands in ``ids`` from ``ends[n]`` to ``ends[n + 1]``."""
    sizes = (ends[numbers + 1] - ends[numbers]).astype(np.int64)
    return ids[np.repeat(ends[numbers] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes


class Known(dict):
    """Numbers strings in the order in which they are first asked for, and holds the token ids of each."""

    def __init__(self):
        super().__init__()
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number

    def numbers(self, keys: Iterable[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64)

    def new(self) -> list[str]:
        """Strings that have no token ids yet."""
        return list(islice(self, len(self.ends) - 1, None))

    def append(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids, self.ends = np.concatenate([self.ids, ids]), np.append(self.ends, self.ends[-1] + np.cumsum(sizes))

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _taken(self.ids, self.ends, numbers)


class Encoder:
    """Encodes whole texts; starts afresh when it has kept the ids of more than ``words`` words."""

    def __init__(self, merges: Merges, lexicon: Lexicon, words: int = 300_000):
        self.merges, self.lexicon, self.limit = merges, lexicon, words
        self.words, self.pieces = Known(), Known()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null text has none.

        A word with the space before it is encoded alike wherever it stands. The first word, and
        texts with runs of white space or added tokens, are encoded piece by piece.
        """
        if len(self.words) > self.limit:
            self.words, self.pieces = Known(), Known()
        heads, tails = [], []
        for text in texts:
            if text and (RUN.search(text) or self.merges.splitter and self.merges.splitter.search(text)):
                heads.append(self._split(text))
                tails.append(None)
            else:
                head, space, tail = (text or "").partition(" ")
                heads.append(PATTERN.findall(head))
                tails.append(tail if space else None)
        split = pc.split_pattern(pa.array(tails, pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        numbers = self.words.numbers(words.dictionary.to_numpy(zero_copy_only=False))
        self._learn(self.words.new())
        first = _cut(*self._merged(heads), [len(h) for h in heads])
        rest = _cut(*self.words.take(numbers[words.indices.to_numpy()]), pc.fill_null(pc.list_value_length(split), 0).to_numpy())
        return [np.concatenate(both) for both in zip(first, rest, strict=True)]

    def _split(self, text: str) -> list[str]:
        """Pieces and added tokens; what stands between added tokens holds none, so no piece equals one."""
        parts = self.merges.splitter.split(text) if self.merges.splitter else [text]
        return [p for k, part in enumerate(parts) for p in ([part] if k % 2 else PATTERN.findall(part))]

    def _merged(self, split: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, joined, and how many each has; each different piece is merged once."""
        numbers = self.pieces.numbers(chain.from_iterable(split))
        new, added = self.pieces.new(), self.merges.added
        merged = [(added[p],) if p in added else ids for p, ids in zip(new, self.merges.merge_many(new), strict=True)]
        self.pieces.append(np.fromiter(chain.from_iterable(merged), np.int32), np.fromiter(map(len, merged), np.int64, len(merged)))
        return self.pieces.take(numbers)

    def _learn(self, new: list[str]) -> None:
        """Look words up in the lexicon, and merge those that it lacks."""
        known, numbers = self.lexicon.find(new)
        found, lengths = _taken(self.lexicon.ids, self.lexicon.offsets, numbers)
        split = [PATTERN.findall(" " + w) for w, k in zip(new, known.tolist(), strict=True) if not k]
        merged, of_pieces = self._merged(split)
        sizes = np.zeros(len(new), np.int64)
        sizes[known] = lengths
        sizes[~known] = np.diff(np.append(0, np.cumsum(of_pieces))[np.cumsum([0, *map(len, split)])])
        ids, from_lexicon = np.empty(sizes.sum(), np.int32), np.repeat(known, sizes)
        ids[from_lexicon], ids[~from_lexicon] = found, merged
        self.words.append(ids, sizes)


def _cut(ids: np.ndarray, sizes: np.ndarray, counts: Iterable[int]) -> list[np.ndarray]:
    """Joined lists of these sizes, cut into so many lists each."""
    return np.split(ids, np.append(0, np.cumsum(sizes))[np.cumsum(counts)])[:-1]


def frequent_words(docs: DataFrame, count: int) -> list[str]:
    """The most frequent words of all texts, up to ``count``, as they stand between spaces.

    Frequencies fall into steps of about 9 %. How many words each step holds tells how
    many steps there is room for, so only the words taken go to the driver, however many
    tasks there are. Words that occur once are left out.
    """
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).where("length(word) between 1 and 64")
    counted = words.groupBy("word").count().where("count > 1")
    stepped = materialize(counted.select("word", F.floor(8 * F.log2("count")).alias("step")))
    least, room = None, count
    for step, size in stepped.groupBy("step").count().orderBy(F.desc("step")).collect():  # some hundred steps at most
        room -= size
        if room < 0:
            break
        least = step
    return [] if least is None else [r["word"] for r in stepped.where(F.col("step") >= least).collect()]


def build_lexicon(docs: DataFrame, tokenizer: str, count: int = 50_000) -> str:
    """Compile the lexicon of ``docs`` and return its folder under the shared checkpoint folder."""
    merges = Merges(tokenizer)
    folder = shared_folder(docs.sparkSession, "lexicon")
    Lexicon.compile(frequent_words(docs, count), lambda w: merges.encode(" " + w)).save(folder)
    return folder


def encode(docs: DataFrame, tokenizer: str, lexicon: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every row of ``docs`` (``doc_id``, ``text``); a null text has none.

    ``tokenizer`` is the path of a byte-level BPE file in JSON form, readable by all
    workers; ``lexicon`` is a folder made by ``build_lexicon``. Added tokens that
    occur in a text get their own id.
    """

    def start():
        encoder = Encoder(Merges(tokenizer), Lexicon.map(lexicon))

        def run(numbers, texts):
            return {"doc_id": numbers, "ids": encoder.encode(texts)}

        return run

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with token ``ids``."""

    def start():
        known = by_id(Merges(tokenizer).bytes)
        return lambda numbers, ids: {"doc_id": numbers, "text": texts_of(known, ids)}

    return map_batches(encoded.select("doc_id", "ids"), start, "doc_id long, text string")


def by_id(parts: dict[int, bytes]) -> pa.Array:
    """What stands for each token id, in the place of that id."""
    return pa.array([parts.get(i) for i in range(max(parts) + 1)], pa.large_binary())


def joined(parts: pa.Array, ids: list, between: bytes) -> list[bytes]:
    """For each list of token ids, what stands for them."""
    lists = pa.array([() if x is None else x for x in ids], pa.list_(pa.int32()))
    found = pa.ListArray.from_arrays(lists.offsets, parts.take(lists.values))
    return pc.binary_join(found, pa.scalar(between, pa.large_binary())).to_pylist()


def texts_of(known: pa.Array, ids: list) -> list[str]:
    """The texts of lists of token ids; bytes that aren't UTF-8 become replacement characters."""
    return [text.decode("utf-8", "replace") for text in joined(known, ids, b"")]


def round_trip(docs: DataFrame, tokenizer: str, lexicon: str) -> DataFrame:
    """Encode and decode every text, returning digests in place of ids and texts.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas)
    and ``decoded_sha256`` (UTF-8). Ids stay within the task that makes them.
    """

    def start():
        merges = Merges(tokenizer)
        encoder = Encoder(merges, Lexicon.map(lexicon))
        known, digits = by_id(merges.bytes), by_id({i: b"%d" % i for i in merges.bytes})

        def run(numbers, texts):
            ids = encoder.encode(texts)
            return {
                "doc_id": numbers,
                "n_tokens": list(map(len, ids)),
                "ids_sha256": [sha256(x).hexdigest() for x in joined(digits, ids, b",")],
                "decoded_sha256": [sha256(x.encode()).hexdigest() for x in texts_of(known, ids)],
            }

        return run

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start, schema)
