"""The path of labels costs no more than the best found by plain Viterbi."""

from __future__ import annotations

import numpy as np

from travelpanel.llm import language_id
from travelpanel.llm.language_id import viterbi


def value(scores, path, penalty):
    return scores[np.arange(len(path)), path].sum() - penalty * (path[1:] != path[:-1]).sum()


def best_value(scores, penalty):
    best = scores[0]
    for row in scores[1:]:
        best = np.maximum(best, best.max() - penalty) + row
    return best.max()


def test_two_languages_beside_a_third_that_fits_both():
    scores = np.array([[0, -6, -2.5]] * 4 + [[-6, 0, -2.5]] * 4)
    assert viterbi(scores, 12.0).tolist() == [0] * 4 + [1] * 4


def test_random_scores():
    draw = np.random.default_rng(5)
    for _ in range(2000):
        scores = -np.repeat(draw.uniform(0, 6, (draw.integers(1, 5), 4)), draw.integers(1, 6), axis=0)
        np.testing.assert_allclose(value(scores, viterbi(scores, 12.0), 12.0), best_value(scores, 12.0))


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "das ist gut"), (2, "½ ² ① 7_"), (3, None), (4, "")], "doc_id long, text string")
    model = language_id.fit(spark.createDataFrame([("das ist ein Haus", "de"), ("this is a house", "en")] * 5, "text string, lang string"))
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, model).collect()} == {1: "de", 2: "und", 3: "und", 4: "und"}


def test_corpora_without_labels_keep_their_texts(spark):
    docs = spark.createDataFrame([(1, "das ist gut", None), (2, "½ ²", None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in language_id.keep_identified(docs, language_id.fit(docs)).collect()] == [1]
