"""An interpolated modified Kneser-Ney word trigram model, counted in Spark.

The vocabulary is a sorted array of word hashes; a word's place in it is its number. Each
first word of a bigram has a stretch of the words that follow it, in order, and each bigram
a stretch of the words seen before it, which makes up the trigrams. What a count follows from
isn't stored twice. Each task writes whole files of its own to the shared folder, and workers
memory-map them to score texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travelpanel.llm.tasks import map_batches, shared_folder

#: Stands for the end of a text, and for what comes before its first word; no word hashes to it but by chance.
END = np.iinfo(np.int64).max
#: Tokens counted side by side before their counts leave a worker.
AT_ONCE = 3_000_000


def tokens(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """Hashes of the different words of all texts, A-Z in lower case, in order; the last is the end.

    Then, for each token, the places among them of its word, of the word before and of the one before
    that, and last the number of each text's first token. What comes before a text is the end.
    """
    spaced = pa.array([f"{t or ''} " for t in texts], pa.large_string())  # the space leaves an empty word at the end
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.ascii_ltrim_whitespace(spaced)))
    words = split.flatten().dictionary_encode()
    different = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, different), np.uint64, len(different)).view(np.int64)
    hashes[different.index(b"")] = END
    order = np.argsort(hashes)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    now, starts = place[words.indices.to_numpy()], split.offsets.to_numpy()[:-1]
    before = np.roll(now, 1)
    before[starts] = len(order) - 1
    earlier = np.roll(before, 1)
    earlier[starts] = len(order) - 1
    return hashes[order], now, before, earlier, starts


class Sorted:
    """A sorted array of keys with aligned counts, in memory-mapped pieces."""

    def __init__(self, folder: str):
        names = sorted(n for n in os.listdir(folder) if n.endswith(".keys.npy"))
        self.keys = [np.load(f"{folder}/{n}", mmap_mode="r") for n in names]
        self.counts = [np.load(f"{folder}/{n.replace('.keys', '.counts')}", mmap_mode="r") for n in names]
        self.starts = np.cumsum([0, *map(len, self.keys)])
        self.firsts = np.array([k[0] for k in self.keys], np.int64)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of sorted keys in the whole array, or -1, and their counts, or 0."""
        places, counts = np.full(len(wanted), -1, np.int64), np.zeros(len(wanted), np.int64)
        cuts = [*np.searchsorted(wanted, self.firsts).tolist(), len(wanted)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if a < b:
                at = np.minimum(np.searchsorted(self.keys[k], wanted[a:b]), len(self.keys[k]) - 1)
                hit = self.keys[k][at] == wanted[a:b]
                places[a:b] = np.where(hit, at + self.starts[k], -1)
                counts[a:b] = np.where(hit, self.counts[k][at], 0)
        return places, counts


def _search(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in its own stretch of ``values``, which is in order, or -1."""
    low, last, high = low.copy(), high, high.copy()
    while (pending := np.flatnonzero(low < high)).size:
        middle = (low[pending] + high[pending]) // 2
        less = values[middle] < wanted[pending]
        low[pending[less]] = middle[less] + 1
        high[pending[~less]] = middle[~less]
    found = np.minimum(low, len(values) - 1)
    return np.where((low < last) & (values[found] == wanted), found, -1)


def _stretch(ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches with these numbers begin and end."""
    return np.where(at > 0, ends[np.maximum(at, 1) - 1], 0).astype(np.int64), ends[at].astype(np.int64)


class Piece:
    """Bigrams of neighbouring first words, with the words before each and the counts of these trigrams.

    ``repeats`` are the bigrams that other words follow more than once in all, with the number
    of times (``follow``) and what the discounts take from it (``left``).
    """

    PARTS = ("first", "first_ends", "second", "ends", "before", "times")
    CONTEXT = {"repeats": np.uint32, "follow": np.uint32, "left": np.float32}

    def __init__(self, folder: str, number: int):
        for part in self.PARTS:
            setattr(self, part, np.asarray(np.load(f"{folder}/{number:08d}.{part}.npy", mmap_mode="r")))  # still mapped, but quicker to index
        for part, kind in self.CONTEXT.items():  # written last, and only where there are any
            path = f"{folder}/{number:08d}.{part}.npy"
            setattr(self, part, np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, kind))

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.first, first.astype(np.uint32)), len(self.first) - 1)
        low, high = _stretch(self.first_ends, at)
        return _search(self.second, low, np.where(self.first[at] == first, high, low), second)

    def kinds(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many different words stand before these bigrams, and how often the last of them does."""
        low, high = _stretch(self.ends, at)
        return high - low, self.times[high - 1].astype(np.int64)

    def find_before(self, at: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How often each word stands before the bigram beside it."""
        found = _search(self.before, *_stretch(self.ends, at), words)
        return np.where(found < 0, 0, self.times[found])

    def contexts(self, at: np.ndarray, once: float) -> tuple[np.ndarray, np.ndarray]:
        """How often any word follows these bigrams, and what the discounts take; ``once`` is taken from a count of 1."""
        if not len(self.repeats):
            return np.ones(len(at)), np.full(len(at), once)
        found = np.minimum(np.searchsorted(self.repeats, at.astype(np.uint32)), len(self.repeats) - 1)
        hit = self.repeats[found] == at
        return np.where(hit, self.follow[found], 1), np.where(hit, self.left[found], once)


class Trigrams:
    """All pieces of the model; a bigram's place counts those of earlier pieces too."""

    def __init__(self, folder: str, end: int):
        self.numbers = sorted(int(n.split(".")[0]) for n in os.listdir(folder) if n.endswith(".first.npy"))
        self.pieces, self.end = [Piece(folder, n) for n in self.numbers], end
        self.starts = np.cumsum([0, *(len(p.second) for p in self.pieces)])
        self.least = np.array([int(p.first[0]) << 32 | int(p.second[0]) for p in self.pieces], np.int64)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of bigrams in order, or -1, and their counts, or 0.

        A bigram counts as often as different words precede it; one that begins a text, as often as it occurs.
        """
        places, counts = np.full(len(wanted), -1, np.int64), np.zeros(len(wanted), np.int64)
        cuts = [*np.searchsorted(wanted, self.least).tolist(), len(wanted)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if a < b:
                first = wanted[a:b] >> 32
                at = self.pieces[k].find(first, wanted[a:b] & 0xFFFFFFFF)
                kinds, last = self.pieces[k].kinds(np.maximum(at, 0))
                places[a:b] = np.where(at < 0, -1, at + self.starts[k])
                counts[a:b] = np.where(at < 0, 0, np.where(first == self.end, last, kinds))
        return places, counts

    def by_piece(self, places: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """For places in order: each piece concerned, which of them it holds, and where."""
        cuts = np.searchsorted(places, self.starts).tolist()
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if a < b:
                yield k, slice(a, b), places[a:b] - self.starts[k]


class WordSums:
    """What is summed up for every word, by its number, in memory-mapped pieces."""

    NAMES = ("total", "ones", "twos", "more", "before")

    def __init__(self, folder: str):
        pieces = sorted(n.split(".")[0] for n in os.listdir(folder) if n.endswith(".total.npy"))
        self.arrays = {name: [np.load(f"{folder}/{p}.{name}.npy", mmap_mode="r") for p in pieces] for name in self.NAMES}
        self.starts = np.cumsum([0, *map(len, self.arrays["total"])])

    def of(self, words: np.ndarray) -> dict[str, np.ndarray]:
        """The sums of words in order; unknown words (-1) among them have none."""
        out = {name: np.zeros(len(words), np.int64) for name in self.NAMES}
        known = np.flatnonzero(words >= 0)
        cuts = np.searchsorted(words[known], self.starts).tolist()
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if a < b:
                for name in self.NAMES:
                    out[name][known[a:b]] = self.arrays[name][k][words[known[a:b]] - self.starts[k]]
        return out


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def _counted(texts: Iterator[pa.RecordBatch], piece_of) -> Iterator[pa.RecordBatch]:
    """Counts of the words of all texts of a task, a few million at a time."""

    def out(held: list[tuple]) -> pa.RecordBatch:
        keys, counts = _summed(*(np.concatenate(x) for x in zip(*held, strict=True)))
        return _packed(piece_of(keys), key=keys, n=counts.astype(np.uint32))

    held, size = [], 0
    for batch in texts:
        for at in range(0, batch.num_rows, 1000):
            hashes, now, *_ = tokens(batch.column(0).slice(at, 1000).to_pylist())
            held.append((hashes, np.bincount(now, minlength=len(hashes))))
            size += len(hashes)
            if size >= AT_ONCE:
                yield out(held)
                held, size = [], 0
    if held:
        yield out(held)


def _save(folder: str, piece: int, **arrays: np.ndarray) -> None:
    """Write a piece's arrays, each whole or not at all."""
    for name, array in arrays.items():
        path = f"{folder}/{piece:08d}.{name}.npy"
        with open(part := f"{path}.{os.getpid()}", "wb") as f:
            np.save(f, array)
        os.replace(part, path)


def _narrow(counts: np.ndarray) -> np.ndarray:
    """The same counts in as few bytes as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _squeezed(x: np.ndarray) -> bytes:
    """An array with its bytes of like weight side by side, compressed; 64-bit integers are in order and sent as steps."""
    x = np.diff(x, prepend=0) if x.dtype == np.int64 else x
    return pa.compress(x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes(), "zstd", asbytes=True)


def _restored(content: bytes, kind: type) -> np.ndarray:
    plain = pa.CompressedInputStream(pa.BufferReader(content), "zstd").read()
    x = np.frombuffer(plain, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()
    return np.cumsum(x) if kind == np.int64 else x


def _packed(pieces: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """A row for each piece with its stretch of each array, compressed; ``pieces`` is in order."""
    cuts = np.flatnonzero(np.r_[True, pieces[1:] != pieces[:-1], True]) if len(pieces) else np.zeros(1, np.int64)
    columns = {n: pa.array([_squeezed(x[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()) for n, x in arrays.items()}
    return pa.RecordBatch.from_pydict({"piece": pa.array(pieces[cuts[:-1]], pa.int32()), **columns})


def _unpacked(batches: Iterator[pa.RecordBatch], *kinds: type) -> Iterator[tuple]:
    """Each piece of a task with its whole arrays."""
    held: dict[int, list] = {}
    for batch in batches:
        for piece, *parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            held.setdefault(piece, []).append(parts)
    for piece in sorted(held):
        yield piece, *(np.concatenate([_restored(part, kind) for part in x]) for x, kind in zip(zip(*held.pop(piece), strict=True), kinds, strict=True))


def _trigrams(pairs: np.ndarray, before: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct bigrams, and the bigram, word before and summed count of each distinct trigram, all in order."""
    pairs, at = np.unique(pairs, return_inverse=True)
    both, n = _summed(at << 32 | before, n)
    return pairs, both >> 32, both & 0xFFFFFFFF, n


def _edges(words: Sorted, total: int, pieces: int) -> np.ndarray:
    """Bigrams that part the corpus into pieces of about as many tokens; a common first word spans several."""
    wanted, kinds, before, edges = np.arange(1, pieces) * total // pieces, int(words.starts[-1]), 0, [np.zeros(0, np.int64)]
    for start, counts in zip(words.starts, words.counts, strict=False):
        ends = before + np.cumsum(counts, dtype=np.int64)
        own = wanted[(wanted >= before) & (wanted < ends[-1])]
        at = np.searchsorted(ends, own, "right")
        share = 1 - (ends[at] - own) / counts[at]
        edges.append((start + at) << 32 | (share * kinds).astype(np.int64))
        before = int(ends[-1])
    return np.concatenate(edges)


def _write(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sum the counts of a task's pieces and write each piece's arrays, whole or not at all."""
    for piece, keys, counts in _unpacked(batches, np.int64, np.uint32):
        k, n = _summed(keys, counts.astype(np.int64))
        _save(folder, piece, keys=k, counts=n.astype(np.uint32))
        yield piece, k, n


def _arrays(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(np.asarray(v, np.int64)) for k, v in columns.items()})


def discounts(singles: Iterable[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n = [0, *singles]
    if min(n[1:]) == 0:  # too little text to estimate them
        return np.array([0, 0.5, 0.75, 0.875])
    y = n[1] / (n[1] + 2 * n[2])
    off = np.clip([0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]], [0, 0.01, 0.01, 0.01], [0, 1, 2, 3])
    return np.round(off * 2**20) / 2**20  # sums of these are exact, so their order doesn't matter


def train(docs: DataFrame, piece_tokens: int = 4_000_000) -> dict:
    """Count all texts of ``docs`` and write the model; returns what ``score`` needs.

    Arrays are cut into pieces of about ``piece_tokens`` tokens' worth. No count is cut off.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "trigrams")
    for name in ("words", "pairs", "stats"):
        os.makedirs(f"{folder}/{name}")
    texts = docs.select("text")
    length = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    pieces = max(1, -(-length // (6 * piece_tokens)))

    def word_piece(keys):
        return ((keys.astype(float) + 2.0**63) * (pieces / 2.0**64)).astype(np.int64).clip(0, pieces - 1)

    def write_words(batches):
        for piece, _, n in _write(f"{folder}/words", batches):
            yield _arrays(piece=[piece], kinds=[len(n)], total=[n.sum()])

    words = texts.mapInArrow(lambda b: _counted(b, word_piece), "piece int, key binary, n binary")
    sizes = words.repartitionById(pieces, F.col("piece")).mapInArrow(write_words, "piece long, kinds long, total long").collect()
    kinds, total = sum(r["kinds"] for r in sizes), sum(r["total"] for r in sizes)

    end = kinds - 1  # the end sorts last
    edges = _edges(Sorted(f"{folder}/words"), total, pieces)

    def count_trigrams(batches):
        vocabulary = Sorted(f"{folder}/words")

        def out(held):
            pairs, at, before, n = _trigrams(*(np.concatenate(x) for x in zip(*held, strict=True)))
            keys = pairs[at]
            return _packed(np.searchsorted(edges, keys, "right"), key=keys, before=before.astype(np.uint32), n=n.astype(np.uint32))

        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                hashes, now, before, earlier, _ = tokens(batch.column(0).slice(at, 1000).to_pylist())
                numbers, _ = vocabulary.find(hashes)
                held.append((numbers[before] << 32 | numbers[now], numbers[earlier], np.ones(len(now), np.int64)))
                size += len(now)
                if size >= AT_ONCE:
                    yield out(held)
                    held, size = [], 0
        if held:
            yield out(held)

    def write_trigrams(batches):
        """Write each piece, and send the sums of its words to where all sums of a word meet."""
        for piece, keys, before, n in _unpacked(batches, np.int64, np.uint32, np.uint32):
            keys, at, before, times = _trigrams(keys, before.astype(np.int64), n.astype(np.int64))
            first, second, kinds_before = keys >> 32, keys & 0xFFFFFFFF, np.bincount(at)
            n = np.where(first == end, np.add.reduceat(times, np.flatnonzero(np.r_[True, at[1:] != at[:-1]])), kinds_before)
            starts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
            inner = times[first[at] != end]
            _save(
                f"{folder}/pairs", piece, second=second.astype(np.uint32), ends=np.cumsum(kinds_before).astype(np.uint32),
                before=before.astype(np.uint32), times=_narrow(times), first_ends=np.r_[starts[1:], len(first)].astype(np.uint32),
                often=np.array([np.bincount(np.minimum(x, 5), minlength=6)[1:5] for x in (n, inner)]), first=first[starts].astype(np.uint32),
            )
            words, own = np.unique(np.r_[first[starts], second], return_inverse=True)
            sums = {name: np.zeros(len(words), np.uint32) for name in WordSums.NAMES}
            for name, x in zip(WordSums.NAMES, (n, n == 1, n == 2, n >= 3), strict=False):
                sums[name][own[: len(starts)]] = np.add.reduceat(x, starts, dtype=np.int64)
            sums["before"] = np.bincount(own[len(starts) :], minlength=len(words)).astype(np.uint32)
            yield _packed(words * pieces // kinds, word=words, **sums)

    def write_sums(batches):
        """Write the sums of a stretch of words; returns how many words follow 1, 2, 3, 4, and 3 or more others, and all pairs."""
        for piece, words, *sums in _unpacked(batches, np.int64, *[np.uint32] * len(WordSums.NAMES)):
            start, stop = (-(-p * kinds // pieces) for p in (piece, piece + 1))
            whole = {name: np.bincount(words - start, x, stop - start).astype(np.uint32) for name, x in zip(WordSums.NAMES, sums, strict=True)}
            _save(f"{folder}/stats", piece, **whole)
            low = np.bincount(np.minimum(whole["before"], 5), minlength=6)
            yield _arrays(**{f"n{k}": [low[k]] for k in range(1, 5)}, more=[low[3:].sum()], pairs=[whole["before"].sum(dtype=np.int64)])

    found = (
        texts.mapInArrow(count_trigrams, "piece int, key binary, before binary, n binary")
        .repartitionById(pieces, F.col("piece"))
        .mapInArrow(write_trigrams, "piece int, word binary, " + ", ".join(f"{n} binary" for n in WordSums.NAMES))
        .repartitionById(pieces, F.col("piece"))
        .mapInArrow(write_sums, "n1 long, n2 long, n3 long, n4 long, more long, pairs long")
        .groupBy()
        .sum()
        .first()
    )
    *singles, more, pairs = (x or 0 for x in found)
    often = sum((np.load(f"{folder}/pairs/{n}") for n in os.listdir(f"{folder}/pairs") if n.endswith(".often.npy")), np.zeros((2, 4), np.int64))
    top = discounts(often[1].tolist())
    _write_contexts(spark, folder, pieces, end, top)
    # What the discounts of the lowest order free is shared evenly by all words.
    low = discounts(singles)
    return {
        "folder": folder, "tokens": total, "words": kinds, "pairs": pairs, "top": top, "high": discounts(often[0].tolist()), "low": low,
        "spare": float(low[1:] @ [singles[0], singles[1], more]) / pairs if pairs else 1.0,
    }


def _write_contexts(spark: SparkSession, folder: str, pieces: int, end: int, off: np.ndarray) -> None:
    """For each bigram that words follow more than once, how often they do and what the discounts ``off`` take from their counts."""

    def contexts(batches):
        model = Trigrams(f"{folder}/pairs", end)
        for number in (p for batch in batches for p in batch.column(0).to_pylist() if p in model.numbers):
            own = model.pieces[model.numbers.index(number)]
            word = np.repeat(np.repeat(own.first, np.diff(own.first_ends, prepend=0)), np.diff(own.ends, prepend=0)).astype(np.int64)
            inner = word != end
            n = own.times[inner]
            keys, at = np.unique(own.before[inner].astype(np.int64) << 32 | word[inner], return_inverse=True)
            follow, left = np.bincount(at, n, len(keys)), np.bincount(at, off[np.minimum(n, 3)], len(keys))
            for k, held, places in model.by_piece(model.find(keys)[0]):
                kinds, last = model.pieces[k].kinds(places)
                again = (kinds > 1) | (last > 1)  # occurs more than once, so as many words follow
                to = np.full(int(again.sum()), model.numbers[k])
                yield _packed(to, place=places[again], follow=follow[held][again].astype(np.uint32), left=left[held][again])

    def write(batches):
        for piece, places, *sums in _unpacked(batches, np.int64, np.uint32, np.float64):
            places, at = np.unique(places, return_inverse=True)
            follow, left = (np.bincount(at, x) for x in sums)
            _save(f"{folder}/pairs", piece, repeats=places.astype(np.uint32), follow=follow.astype(np.uint32), left=left.astype(np.float32))
            yield _arrays(piece=[piece])

    rows = spark.range(0, pieces, 1, pieces).mapInArrow(contexts, "piece int, place binary, follow binary, left binary")
    rows.repartitionById(pieces, F.col("piece")).mapInArrow(write, "piece long").count()


class Scorer:
    """Log-probabilities of texts under a trained model."""

    def __init__(self, model: dict):
        self.model = model
        self.words, self.trigrams = Sorted(f"{model['folder']}/words"), Trigrams(f"{model['folder']}/pairs", model["words"] - 1)
        self.sums = WordSums(f"{model['folder']}/stats")

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """For each text: tokens, known tokens, log10 by word counts alone, log10 by the model."""
        hashes, now, before, earlier, starts = tokens(texts)
        words, counts = self.words.find(hashes)
        base = np.log10((counts + 0.1) / (self.model["tokens"] + 0.1 * (self.model["words"] + 1)))
        # Bigrams are looked up once each, in order.
        both = before << 32 | now
        order = np.argsort(both)
        new = np.diff(both[order], prepend=-1) > 0
        own = np.empty(len(both), np.int64)
        own[order] = np.cumsum(new) - 1
        pairs = order[new]
        places, lower, follow, left = self._bigrams(words, before[pairs], now[pairs])
        context = np.roll(own, 1)  # the bigram of the two words before
        follow, left = follow[context], left[context]
        follow[starts] = 0
        seen = order[(follow[order] > 0) & (places[own[order]] >= 0)]
        n = np.zeros(len(own), np.int64)
        for k, held, at in self.trigrams.by_piece(places[own[seen]]):
            n[seen[held]] = self.trigrams.pieces[k].find_before(at, words[earlier[seen[held]]])
        # The lower order alone where the two words before were never seen together, or are not two.
        lower = lower[own]
        model = np.log10(np.where(follow > 0, (n - self.model["top"][np.minimum(n, 3)] + left * lower) / np.maximum(follow, 1), lower))
        sums = [np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64)[now], base[now], model)]
        return np.diff(starts, append=len(now)), *sums

    def _bigrams(self, words: np.ndarray, before: np.ndarray, now: np.ndarray) -> tuple[np.ndarray, ...]:
        """For bigrams in order, made of places in ``words``: where the model has them, or -1; their probability;
        how often any word follows them, and what the discounts take from that."""
        places, n = np.full(len(now), -1, np.int64), np.zeros(len(now), np.int64)
        known = np.flatnonzero((words[before] >= 0) & (words[now] >= 0))
        places[known], n[known] = self.trigrams.find(words[before[known]] << 32 | words[now[known]])
        follow, left = np.zeros(len(now)), np.zeros(len(now))
        found = np.flatnonzero(places >= 0)
        for k, held, at in self.trigrams.by_piece(places[found]):
            follow[found[held]], left[found[held]] = self.trigrams.pieces[k].contexts(at, self.model["top"][1])
        sums, off = self.sums.of(words), self.model["high"]
        lower = self._unigram(sums["before"])[now]
        total, spare = sums["total"][before], (off[1] * sums["ones"] + off[2] * sums["twos"] + off[3] * sums["more"])[before]
        seen = total > 0
        return places, np.where(seen, (n - off[np.minimum(n, 3)] + spare * lower) / np.where(seen, total, 1), lower), follow, left

    def _unigram(self, n: np.ndarray) -> np.ndarray:
        """By the number of different words seen before a word; the rest is shared by all words and one unseen."""
        off = self.model["low"]
        return (n - off[np.minimum(n, 3)]) / max(self.model["pairs"], 1) + self.model["spare"] / (self.model["words"] + 1)


def score(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row of ``docs``.

    ``score`` is the log10 probability of the text with its end; a null text counts as empty.
    """

    def start():
        scorer = Scorer(model)

        def run(ids, texts):
            size, known, base, own = scorer(texts) if ids else ([],) * 4
            return {"doc_id": ids, "n_tokens": size, "n_known": known, "base_score": base, "score": own}

        return run

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start, schema)
