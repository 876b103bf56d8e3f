"""The words that the lexicon of the tokenizer takes."""

from __future__ import annotations

from travelpanel.llm.bpe import frequent_words


def test_most_frequent_words_that_there_is_room_for(spark):
    texts = ["a a a a a a a a b b b b", "c c d d  once", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(frequent_words(docs, 4)) == ["a", "b", "c", "d"]
    assert sorted(frequent_words(docs, 3)) == ["a", "b"]  # c and d are equally frequent
    assert frequent_words(docs, 0) == []
