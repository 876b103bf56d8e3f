"""Byte-level BPE against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from travelpanel.llm import bpe, queries


def encoder(folder, frequent: list[str], **limits: int) -> bpe.Encoder:
    merges = bpe.Merges(queries.tokenizer_file())
    bpe.Lexicon.compile(frequent, lambda w: merges.encode(" " + w)).save(str(folder))
    return bpe.Encoder(merges, bpe.Lexicon.map(str(folder)), **limits)


def test_ids_and_texts_equal_the_library(tmp_path):
    draw, tokenizer = random.Random(5), Tokenizer.from_file(queries.tokenizer_file())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    parts = ["the", "The,", "it's", "été", "12a", "\n", "\t", " ", "", " ", "日本", "\U0001f600", "x" * 300, "end.\nNext", "\x00", *tokenizer.get_added_tokens_decoder().values()]
    texts = [draw.choice(["", " "]).join(str(draw.choice(parts)) if k % 3 else "plain" for k in range(draw.randrange(12))) for _ in range(600)]
    texts += ["", " ", "a ", " a", "a  b", "a \nb", *(" ".join(f"w{draw.randrange(99)}" for _ in range(9)) for _ in range(200))]
    own = encoder(tmp_path, ["the", "plain", "w7"], words=50)
    known = bpe.by_id(own.merges.bytes)
    for at in range(0, len(texts), 100):
        batch = texts[at : at + 100]
        ids = own.encode([*batch, None])
        expected = [e.ids for e in tokenizer.encode_batch(batch, add_special_tokens=False)]
        assert [i.tolist() for i in ids] == [*expected, []]
        assert bpe.texts_of(known, ids) == [*tokenizer.decode_batch(expected, skip_special_tokens=False), ""]


def test_each_piece_is_merged_once(tmp_path, monkeypatch):
    own, merged = encoder(tmp_path, ["lexicon"]), []
    merge = own.merges.merge_many
    monkeypatch.setattr(own.merges, "merge_many", lambda pieces: merged.extend(pieces) or merge(pieces))
    own.encode(["One word, lexicon", "One word."])
    own.encode(["One (word) word; lexicon"])
    assert sorted(merged) == sorted({"One", " word", "word", ",", ".", " (", ")", ";"})
