"""The prefix trie against one built in a dictionary."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from travelpanel.llm import prefix_trie, queries


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    found = set()
    for node, own in members.items():
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below(node) if x)
        found.add((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), sum(not children[x] for x in below(node)), saved,
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return found


@pytest.mark.parametrize("shards", [None, 1, 2, 7, 40])
def test_against_a_dictionary(spark, shards):
    # Made-up conversations: few different turns, a third of the conversations equal, some without turns.
    rng = random.Random(shards or 0)
    said = {c: [(rng.choice(["user", ""]), rng.choice(["é", "", "no"])) for _ in range(rng.randrange(6))] for c in rng.sample(range(-50, 1000), 300)}
    for c in list(said)[::3]:
        said[c] = [("user", "hello"), ("assistant", "hi"), ("user", "no")]
    rows = [(c, t, role or None, text or None) for c, turns in said.items() for t, (role, text) in enumerate(turns)] + [(None, 1, "user", "lost")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c, "x") for c in said] * 2, "conv_id long, said string")
    nodes, ends = prefix_trie.prefix_trie(prefix_trie.conversation_paths(turns, ids), shards)
    digests = {(r["conv_id"], r["depth"]): r["ends_sha256"] for r in prefix_trie.end_digests(ends).collect()}
    found = [(*r, digests.get((r["conv_id"], r["depth"]), hashlib.sha256().hexdigest())) for r in nodes.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(said)


def test_turns_without_number_come_first(spark):
    rows = [(1, None, "user", "a"), (1, 0, "user", "b"), (2, 5, "user", "b"), (2, None, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    nodes = queries.trie_nodes(turns, turns)
    assert sorted((r["depth"], r["n_convs"]) for r in nodes.collect()) == [(0, 2), (1, 2), (2, 2)]


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert queries.trie_nodes(turns, turns).count() == 0
