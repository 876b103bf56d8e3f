"""The trigram model against one counted with plain dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from travelpanel.llm import kneser_ney


def plain_scores(train: list[str], texts: list[str]) -> list[float]:
    """log10 probabilities under interpolated modified Kneser-Ney of order three."""
    words = [["<s>", *t.split(), "</s>"] for t in train]
    three = Counter(g for w in words for g in zip(w, w[1:], w[2:], strict=False))
    two = Counter((v, w) for _, v, w in three)
    two.update((w[0], w[1]) for w in words)
    one = Counter(w for _, w in two)

    def level(counts):
        off = kneser_ney.discounts(sum(n == k for n in counts.values()) for k in range(1, 5))
        total, left = defaultdict(int), defaultdict(float)
        for gram, n in counts.items():
            context = gram[:-1] if isinstance(gram, tuple) else ()
            total[context] += n
            left[context] += off[min(n, 3)]
        return lambda context, gram, lower: (
            (counts[gram] - off[min(counts[gram], 3)] + left[context] * lower) / total[context] if total[context] else lower
        )

    p1, p2, p3 = level(one), level(two), level(three)
    out = []
    for text in texts:
        w, score = ["<s>", *text.split(), "</s>"], 0.0
        for k in range(1, len(w)):
            p = p2((w[k - 1],), (w[k - 1], w[k]), p1((), w[k], 1 / (len(one) + 1)))
            score += math.log10(p3((w[k - 2], w[k - 1]), (w[k - 2], w[k - 1], w[k]), p) if k > 1 else p)
        out.append(score)
    return out


@pytest.mark.parametrize("piece_tokens", [50, 4_000_000])
def test_scores_equal_a_plain_model(spark, piece_tokens):
    draw = random.Random(3)
    texts = [" ".join(f"w{int(draw.paretovariate(0.7)) % 60}" for _ in range(draw.randrange(15))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    held = [*texts[:50], "", "w1 unseen w1 w2 w3", "w2 w1 w1 w1 w2"]
    model = kneser_ney.train(docs, piece_tokens)
    found = kneser_ney.score(spark.createDataFrame(list(enumerate(held)), "doc_id long, text string"), model).collect()
    got = [r["score"] for r in sorted(found, key=lambda r: r["doc_id"])]
    np.testing.assert_allclose(got, plain_scores(texts, held), rtol=1e-5)


def test_tokens_are_words_between_ascii_spaces_hashed_once_each(monkeypatch):
    texts = ["The cat\x0b THE\tcat ", None, " \n", "", "\r\n\u00c9t\u00c9 the\u00a0cat\x1cthe\x00 end", "cat"]
    split = [[*(t or "").encode().lower().split(), b""] for t in texts]
    hashed, plain = [], kneser_ney.xxhash.xxh64_intdigest
    monkeypatch.setattr(kneser_ney.xxhash, "xxh64_intdigest", lambda w: hashed.append(w) or plain(w))
    hashes, now, before, earlier, starts = kneser_ney.tokens(texts)
    assert sorted(hashed) == sorted({w for words in split for w in words})

    def hash_of(word: bytes) -> int:
        return int(np.uint64(plain(word)).view(np.int64)) if word else int(kneser_ney.END)

    padded = [[b"", b"", *words] for words in split]
    for places, back in ((now, 0), (before, 1), (earlier, 2)):
        assert hashes[places].tolist() == [hash_of(w[k - back]) for w in padded for k in range(2, len(w))]
    assert starts.tolist() == np.cumsum([0, *map(len, split[:-1])]).tolist()
