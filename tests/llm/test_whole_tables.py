"""The queries against plain computations over the same tables."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import xxhash
from tokenizers import Tokenizer

from travelpanel.llm import queries


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def smallest_reachable(ids: list, links: list[tuple]) -> dict:
    own = {i: i for i in ids}

    def top(i):
        while own[i] != i:
            i = own[i]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        own[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_url_rules(spark, folder):
    def fitting(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        best = None
        for verdict, rule in queries.URL_RULES:
            own, slash, rest = rule.partition("/")
            if (host == own or host.endswith("." + own)) and path.startswith(slash + rest) and len(rule) > len(best[1] if best else ""):
                best = verdict, rule
        return host, path, best

    found = {r["page_id"]: r for r in queries.url_verdicts(spark, folder).collect()}
    pages = rows(folder, "pages")
    assert len(found) == len(pages)
    for page in pages:
        host, path, rule = fitting(page["url"])
        got = found[page["page_id"]]
        assert (got["host"], got["path"], got["rule"]) == (host, path, rule and rule[1])
        assert got["verdict"] == rule[0] if rule else got["verdict"] in ("allow", "block")


def test_conversations_read_back(spark, folder):
    said = defaultdict(list)
    for r in rows(folder, "conversations"):
        said[r["conv_id"]].append((r["turn"] is None, r["turn"] or 0, r["role"] or "", r["text"] or ""))
    found = queries.formatted_conversations(queries.table(spark, folder, "conversations")).collect()
    assert len(found) == len(said)
    for r in found:
        turns = [x[2:] for x in sorted(said[r["conv_id"]])]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert r["n_turns"] == len(turns) and r["loss_chars"] == len(loss)
        assert r["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert r["loss_sha256"] == sha(loss)


def test_tokens_equal_the_tokenizers_library(spark, folder):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    found = {r["doc_id"]: r for r in queries.token_digests(spark, folder).collect()}
    for doc in rows(folder, "documents"):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        got = found[doc["doc_id"]]
        assert got["n_tokens"] == len(ids)
        assert got["ids_sha256"] == sha(",".join(map(str, ids)))
        assert got["decoded_sha256"] == sha(tokenizer.decode(ids, skip_special_tokens=False))


def test_simhash_groups(spark, folder):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        if not words:
            return 0
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {d["doc_id"]: fingerprint((d["text"] or "")) for d in rows(folder, "documents")}
    ids, values = list(prints), np.array(list(prints.values()), np.uint64)
    close = np.bitwise_count(values[:, None] ^ values) <= 3
    expected = smallest_reachable(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(close), strict=True) if a < b])
    found = {r["doc_id"]: r for r in queries.simhash_groups(spark, folder).collect()}
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in found.items()} == expected


def test_embedding_links(spark, folder):
    table, units = rows(folder, "embeddings"), {}
    for r in table:
        v = r["embedding"]
        if r["label"] is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
            units[r["vec_id"]] = (r["label"], np.array(v, float) / np.linalg.norm(np.array(v, float)))
    links = [
        (a, b) for a, (la, va) in units.items() for b, (lb, vb) in units.items() if a < b and la == lb and len(va) == len(vb) and va @ vb >= 0.98
    ]
    counts, expected = Counter(x for pair in links for x in pair), smallest_reachable([r["vec_id"] for r in table], links)
    found = queries.embedding_links(spark, folder).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
        i: (counts[i], low, i == low) for i, low in expected.items()
    }


def test_language_model_counts_and_gain(spark, folder):
    def tokens(text):
        return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]

    docs = {d["doc_id"]: tokens(d["text"]) for d in rows(folder, "documents")}
    counts = Counter(t for i, words in docs.items() if crc32(str(i).encode()) % 10 for t in words)
    total, kinds = sum(counts.values()), len(counts)
    found = queries.language_model_scores(spark, folder).collect()
    assert len(found) == len(docs)
    for r in found:
        words = docs[r["doc_id"]]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert abs(r["base_score"] - base) < 1e-6 * max(1, -base)
    held = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_languages_of_held_out_documents(spark, larger):
    true = {d["doc_id"]: d["lang"] for d in rows(larger, "documents") if d["lang"] and re.search(r"[^\W\d_]", d["text"] or "")}
    held = [r for r in queries.document_languages(spark, larger).collect() if r["held_out"] and r["doc_id"] in true]
    assert np.mean([r["lang_pred"] == true[r["doc_id"]] for r in held]) > 0.99


def test_toxicity_of_held_out_documents(spark, larger):
    true = {r["doc_id"]: r["toxic"] for r in rows(larger, "labels") if r["toxic"] is not None}
    held = [r for r in queries.toxicity_scores(spark, larger).collect() if r["held_out"] and r["doc_id"] in true]
    caught = [r["predicted"] for r in held if true[r["doc_id"]] == 1]
    wrong = [r["predicted"] for r in held if true[r["doc_id"]] == 0]
    assert np.mean(caught) > 0.85 and np.mean(wrong) < 0.03
