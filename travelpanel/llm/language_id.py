"""Language of whole texts, and of spans within mixed texts.

Script ranges narrow the languages a word may belong to. Each word is scored
under every candidate by its letter trigrams, and a Viterbi path over the words,
with a penalty for each switch, labels the spans of a text.
"""

from __future__ import annotations

import re

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelpanel.llm.tasks import bounded_sample, filter_batches, map_batches

UNKNOWN = "und"
OTHER = regex.compile(r"[^\p{L}\s]")
#: First code point of each range of letters, and the script of the range.
SCRIPTS = (
    (0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"),
    (0x0A00, "other indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
)
STARTS = [first for first, _ in SCRIPTS]
NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_NUMBERS = np.array([NAMES.index(name) for _, name in SCRIPTS])
BUCKETS = 1 << 15
#: A word's score for one language lies at most this far below its best.
WORD_LIMIT = 6.0


def letters_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a text's letters and spaces, and the bucket of each with its two neighbours.

    Punctuation and digits inside words are left out; words are parted by single spaces.
    """
    codes = np.frombuffer(f" {OTHER.sub('', text.lower())} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    around = codes[:-2] * 31337 + codes[1:-1] * 977 + codes[2:]
    return codes, np.concatenate([[0], around % BUCKETS, [0]])


def scripts_of(codes: np.ndarray) -> np.ndarray:
    """Position in ``NAMES`` of the script of each letter."""
    return SCRIPT_NUMBERS[np.maximum(np.searchsorted(STARTS, codes, "right") - 1, 0)]


class LanguageModel:
    """Trigram log-probabilities (languages x buckets) and the scripts each language uses."""

    def __init__(self, languages: list[str], grams: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        self.logs = np.log((grams + 0.5) / (grams.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)).astype(np.float32)
        share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        self.allowed = share.T >= 0.01

    def word_scores(self, tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each token's letters by language, the best being 0, and the numbers of letters."""
        codes, buckets = letters_of(" ".join(tokens))
        spaces = np.flatnonzero(codes == 32)
        letters = np.diff(spaces) - 1
        found = self.logs.T[buckets]
        found[spaces] = 0
        sums = np.cumsum(found, axis=0, dtype=np.float64)
        scores = sums[spaces[1:]] - sums[spaces[:-1]]
        allowed = self.allowed[scripts_of(codes[np.minimum(spaces[:-1] + 1, len(codes) - 1)])]
        allowed |= ~allowed.any(axis=1, keepdims=True)
        scores = np.where(allowed, scores, scores.min(axis=1, keepdims=True) - WORD_LIMIT)
        return np.maximum(scores - scores.max(axis=1, keepdims=True), -WORD_LIMIT), letters


def viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each row of ``scores`` if every change of label costs ``penalty``."""
    main = int(scores.sum(axis=0).argmax())
    gains = np.cumsum(scores - scores[:, main : main + 1], axis=0, dtype=np.float64)
    lows = np.minimum.accumulate(np.vstack([np.zeros(scores.shape[1]), gains[:-1]]), axis=0)
    # Stretches of two other labels may share the text with one switch, so each has to pay for half of it.
    if (gains - lows).max() <= penalty / 2:
        return np.full(len(scores), main)
    # Few texts get here; for a handful of labels plain numbers are quicker than arrays.
    rows = scores.tolist()
    best, back = rows[0], []
    for row in rows[1:]:
        top = max(best)
        switched = top - penalty
        back.append((best.index(top), [b < switched for b in best]))
        best = [(switched if b < switched else b) + s for b, s in zip(best, row, strict=True)]
    path = [best.index(max(best))]
    for top, moved in reversed(back):
        path.append(top if moved[path[-1]] else path[-1])
    return np.array(path[::-1])


class Identifier:
    """Labels texts under a model; keeps the scores of up to ``words`` recent tokens."""

    def __init__(self, model: LanguageModel, penalty: float, words: int = 300_000):
        self.model, self.penalty, self.limit = model, penalty, words
        self.ids: dict[str, int] = {}
        self.scores, self.letters = np.zeros((0, len(model.languages))), np.zeros(0, np.int64)

    def label(self, texts: list[str | None]) -> list[tuple[str, float, list[dict]]]:
        """Main language of each text, its share of the letters, and the spans with their languages."""
        if not self.model.languages:
            return [(UNKNOWN, 0.0, [])] * len(texts)
        words: set[str] = set()
        for text in texts:
            words.update((text or "").split())
        new = list(words.difference(self.ids))
        if len(self.ids) + len(new) > self.limit:
            self.ids, self.scores, self.letters, new = {}, self.scores[:0], self.letters[:0], list(words)
        if new:
            scores, letters = self.model.word_scores(new)
            self.ids.update(zip(new, range(len(self.ids), len(self.ids) + len(new)), strict=True))
            self.scores, self.letters = np.concatenate([self.scores, scores]), np.concatenate([self.letters, letters])
        return [self._one(text) for text in texts]

    def _one(self, text: str | None) -> tuple[str, float, list[dict]]:
        tokens = (text or "").split()
        ids = np.fromiter(map(self.ids.__getitem__, tokens), np.int64, len(tokens))
        worded = self.letters[ids] > 0
        if not worded.any():
            return UNKNOWN, 0.0, []
        ids = ids[worded]
        path = viterbi(self.scores[ids], self.penalty)
        shares = np.bincount(path, self.letters[ids], len(self.model.languages))
        main = int(shares.argmax())
        changes = np.r_[0, np.flatnonzero(path[1:] != path[:-1]) + 1]
        if len(changes) == 1:
            spans = [{"lang": self.model.languages[main], "start": 0, "end": len(text)}]
        else:
            starts = np.array([m.start() for m in re.finditer(r"\S+", text)])[worded][changes]
            starts[0] = 0
            spans = [
                {"lang": self.model.languages[path[c]], "start": int(s), "end": int(e)}
                for c, s, e in zip(changes, starts, [*starts[1:], len(text)], strict=True)
            ]
        return self.model.languages[main], float(shares[main] / shares.sum()), spans


def fit(labelled: DataFrame, bound: int = 20_000) -> LanguageModel:
    """Fit on rows of ``text`` and ``lang``; rows without either are left out.

    About ``bound`` rows at most are used, drawn by hash of the text.
    """
    rows = bounded_sample(labelled.where("text is not null and lang is not null").select("text", "lang"), "text", bound)

    def start():
        def count(texts, langs):
            out: dict[str, list] = {"lang": [], "bucket": [], "n": []}
            for lang in sorted(set(langs)):
                own = " ".join(" ".join(t.split()) for t, of in zip(texts, langs, strict=True) if of == lang)
                codes, buckets = letters_of(own)
                grams = np.bincount(buckets[codes != 32], minlength=BUCKETS)
                scripts = np.bincount(scripts_of(codes[codes != 32]), minlength=len(NAMES))
                both = np.concatenate([grams, scripts])
                at = np.flatnonzero(both)
                out["lang"] += [lang] * len(at)
                out["bucket"] += at.tolist()
                out["n"] += both[at].tolist()
            return out

        return count

    counts = map_batches(rows, start, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toArrow().to_pydict()  # languages times buckets at most
    languages = sorted(set(found["lang"]))
    table = np.zeros((len(languages), BUCKETS + len(NAMES)))
    table[[languages.index(x) for x in found["lang"]], found["bucket"]] = found["n"]
    return LanguageModel(languages, table[:, :BUCKETS], table[:, BUCKETS:])


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every row of ``docs`` (``doc_id``, ``text``).

    A text that is null or has no letter gets ``und`` with score 0. ``score`` is the
    share of letters in spans of the main language. Equal shares go to the language
    whose code comes first.
    """

    def start():
        label = Identifier(model, penalty).label

        def run(ids, texts):
            langs, scores, spans = zip(*label(texts), strict=True) if ids else ((), (), ())
            return {"doc_id": ids, "lang_pred": langs, "score": scores, "spans": spans}

        return run

    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang: string, start: int, end: int>>"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, share: float = 0.5, penalty: float = 12.0) -> DataFrame:
    """The rows of ``docs`` whose text has a main language with at least ``share`` of its letters.

    A model that was fitted without labelled texts can't reject a language, so all texts with a letter stay.
    """

    def start():
        if not model.languages:
            return lambda texts: [any(map(str.isalpha, text or "")) for text in texts]
        label = Identifier(model, penalty).label

        def keep(texts):
            return [lang != UNKNOWN and score >= share for lang, score, _ in label(texts)]

        return keep

    return filter_batches(docs, "text", start)
