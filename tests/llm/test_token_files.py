"""Token files against the tokenizers library, and the number coding against its definition."""

from __future__ import annotations

from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from tests.llm.test_whole_tables import rows
from travelpanel.llm import queries, token_files


def test_numbers_of_every_length_come_back():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    control, values = (np.frombuffer(part, np.uint8) for part in token_files.pack(numbers))
    assert (len(control), len(values)) == (3, 1 + 1 + 2 + 2 + 3 + 3 + 4 + 4 + 1 + 3)
    assert token_files.unpack(control, values)[:9].tolist() == numbers.tolist()
    assert token_files.pack(np.zeros(0, np.uint32)) == (b"", b"")


def test_stored_tokens_equal_the_tokenizers_library(spark, folder):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    tokenizer.no_truncation()
    found = {r["doc_id"]: r for r in queries.stored_tokens(spark, folder).collect()}
    docs, start = rows(folder, "documents"), 0
    assert len(found) == len(docs)
    for doc in sorted(docs, key=lambda d: d["doc_id"]):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 1]
        got = found[doc["doc_id"]]
        assert (got["start"], got["n_tokens"], got["ids_crc32"]) == (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_odd_texts_and_ids(spark):
    # Made-up texts: control strings of the tokenizer, combining marks, odd white space and a text of two megabytes.
    texts = ["<|endoftext|>a<|startoftext|> B", "é ́x ΣΣΣ.", "a b c\x1cd\x85e", "it's 12'll_x__ O'Tim's", "", None, "It grew, 7 times! " * 120_000]
    data = [(None if k == 3 else k // 2, text, "x") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(data, "doc_id long, text string, start string")
    file = queries.tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    found = token_files.read_tokens(spark, token_files.write_tokens(token_files.tokenize(docs, file, end=1))).orderBy("start").collect()
    want = sorted((d[0] is not None, d[0] or 0, (*tokenizer.encode(d[1] or "", add_special_tokens=False).ids, 1)) for d in data)
    got = [(r["doc_id"] is not None, r["doc_id"] or 0, tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in found]
    assert sorted(got) == want and [g[:2] for g in got] == [w[:2] for w in want]
    assert [r["start"] for r in found] == np.cumsum([0, *(len(g[2]) for g in got)])[:-1].tolist()


def test_empty_table(spark):
    tokens = spark.createDataFrame([], "doc_id long, ids binary")
    assert token_files.read_tokens(spark, token_files.write_tokens(tokens)).count() == 0
