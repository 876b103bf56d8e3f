"""Toxic documents, and the sentences that make them so, learnt from document labels.

Multiple-instance learning: each sentence has a probability from its words, a
document is toxic if any sentence is (noisy-or), and the weights are fitted to
the documents' labels alone.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelpanel.llm.tasks import bounded_sample, filter_batches, map_batches
from travelpanel.session import materialize

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
STEM = 5


def clues(words: set[str]) -> set[str]:
    """The words, and the first letters of longer ones marked by a hyphen."""
    return words | {w[:STEM] + "-" for w in words if len(w) > STEM}


class ToxicityModel:
    """Weights by clue, the bias of a sentence and the document's own share of doubt."""

    def __init__(self, weights: dict[str, float], bias: float, leak: float):
        self.weights, self.bias, self.leak = weights, bias, leak

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """Probability that the text is toxic, and its sentences of probability 0.5 or more."""
        words = set(WORD.findall((text or "").lower()))
        if not words:
            return 0.0, []
        if self.weights.keys().isdisjoint(clues(words)):
            clean = SENTENCE.findall(text)
            return float(-np.expm1(-self.leak - len(clean) * np.logaddexp(0, self.bias))), []
        found, doubt = [], self.leak
        for m in SENTENCE.finditer(text):
            own = clues(set(WORD.findall(m[0].lower())))
            z = self.bias + sum(self.weights.get(c, 0.0) for c in own)
            doubt += np.logaddexp(0, z)
            if z >= 0:
                found.append({"start": m.start(), "end": m.end(), "score": float(sigmoid(z))})
        return float(-np.expm1(-doubt)), found


def fit(labelled: DataFrame, bound: int = 10_000, clue_count: int = 3_000, min_docs: int = 3) -> ToxicityModel:
    """Fit on rows of ``text`` and ``toxic`` (1 or 0); rows without either are left out.

    About ``bound`` distinct texts at most are used, drawn by hash of the text. The
    ``clue_count`` clues most over-represented in toxic texts may carry weight.
    """
    known = labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int"))
    sample = bounded_sample(known, "text", bound)
    # A text that is copied many times would lend weight to all its words.
    rows = materialize(sample.groupBy("text").agg(F.max("toxic").alias("toxic")))
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, -20.0, 1e-6 if not toxic else 10.0)

    def start():
        def count(texts, labels):
            seen: dict[str, list[int]] = {}
            for text, label in zip(texts, labels, strict=True):
                for c in clues(set(WORD.findall(text.lower()))):
                    seen.setdefault(c, [0, 0])[label] += 1
            return {"clue": list(seen), "clean": [n[0] for n in seen.values()], "toxic": [n[1] for n in seen.values()]}

        return count

    share = (F.col("clean") + F.col("toxic")) / (toxic + clean)
    excess = (F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean) + 1e-12)
    best = (
        map_batches(rows, start, "clue string, clean long, toxic long")
        .groupBy("clue")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= min_docs)
        .select("clue", excess.alias("excess"))
        .where("excess > 3")
        .orderBy(F.desc("excess"), "clue")
        .limit(clue_count)
    )
    names = [r["clue"] for r in best.collect()]
    return _train(_bags(rows, names), names)


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def _bags(rows: DataFrame, names: list[str]) -> dict[str, list]:
    """Each sampled document's label, number of sentences, and the clues of those that have any."""
    known = {c: k for k, c in enumerate(names)}

    def start():
        def read(texts, labels):
            out = {"toxic": labels, "sentences": [], "clues": []}
            for text in texts:
                parts = [clues(set(WORD.findall(s.lower()))) for s in SENTENCE.findall(text)]
                out["sentences"].append(len(parts))
                out["clues"].append([x for x in (sorted(known[c] for c in p if c in known) for p in parts) if x])
            return out

        return read

    return map_batches(rows, start, "toxic int, sentences int, clues array<array<int>>").toArrow().to_pydict()


def _train(bags: dict[str, list], names: list[str], steps: int = 400, rate: float = 0.05, decay: float = 2e-5) -> ToxicityModel:
    """Full-batch gradient steps (Adam) on the documents' log-likelihood."""
    label = np.array(bags["toxic"])
    plain = np.array(bags["sentences"]) - np.array([len(x) for x in bags["clues"]])
    doc = np.array([d for d, x in enumerate(bags["clues"]) for _ in x], np.int64)
    row = np.array([r for r, s in enumerate(s for x in bags["clues"] for s in x) for _ in s], np.int64)
    clue = np.array([c for x in bags["clues"] for s in x for c in s], np.int64)
    theta = np.r_[np.full(len(names), 1.0), -6.0, -4.0]  # weights, bias, log of the leak
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        weights, bias, leak = theta[:-2], theta[-2], np.exp(theta[-1])
        z = bias + np.bincount(row, weights[clue], len(doc))
        doubt = leak + plain * np.logaddexp(0, bias) + np.bincount(doc, np.logaddexp(0, z), len(label))
        doubt = np.maximum(doubt, 1e-9)
        pull = np.where(label == 1, -1 / np.expm1(np.minimum(doubt, 50)), 1.0) / len(label)
        up = pull[doc] * sigmoid(z)
        slope = np.r_[
            np.bincount(clue, up[row], len(names)) + decay * weights,
            up.sum() + (pull * plain).sum() * sigmoid(bias),
            pull.sum() * leak,
        ]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return ToxicityModel(dict(zip(names, theta[:-2].tolist(), strict=True)), float(theta[-2]), float(np.exp(theta[-1])))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the offending ``sentences`` of every row of ``docs``.

    ``sentences`` has character offsets and a score of each sentence that is
    likelier toxic than not. Texts that are null or hold no letter score 0.
    """

    def start():
        def run(ids, texts):
            found = [model.score(t) for t in texts]
            return {"doc_id": ids, "score": [s for s, _ in found], "sentences": [x for _, x in found]}

        return run

    schema = "doc_id long, score double, sentences array<struct<start: int, end: int, score: double>>"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``."""
    return filter_batches(docs, "text", lambda: lambda texts: [model.score(t)[0] < threshold for t in texts])
