"""Empty tables, nulls, repeated rows and clashing column names."""

from __future__ import annotations

from travelpanel.llm import bpe, decontamination, embedding_dedup, kneser_ney, language_id, queries, reply_trees, simhash_dedup, toxicity, url_filter

DOCS = "doc_id long, text string, score int, component_id string"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS + ", lang string, toxic int")
    assert simhash_dedup.drop_near_copies(docs).count() == 0
    assert language_id.identify(docs, language_id.fit(docs)).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit(docs)).count() == 0
    assert kneser_ney.score(docs, kneser_ney.train(docs)).count() == 0
    assert bpe.encode(docs, queries.tokenizer_file(), bpe.build_lexicon(docs, queries.tokenizer_file())).count() == 0
    assert decontamination.find_passages(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert embedding_dedup.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), queries.URL_RULES).count() == 0


def test_near_copies_with_repeated_rows_and_nulls(spark):
    rows = [(3, "a b c d", 1, "x"), (3, "a b c d", 1, "x"), (5, "a b c d", 2, None), (7, None, None, None), (9, "", 0, ""), (None, "q r s", 1, "y")]
    kept = simhash_dedup.drop_near_copies(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "score", "component_id"]
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 3, 7]


def test_near_copies_whose_ids_clash(spark):
    rows = [(1, "a b c d"), (5, "a b c d"), (5, "e f g h"), (5, "i j k l"), (6, "i j k l")]
    kept = simhash_dedup.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, "a b c d"), (5, "e f g h"), (5, "i j k l")]


def test_edited_passages_are_found(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    edited = passage.replace("four ", "").replace("nine", "NEUN,")
    docs = spark.createDataFrame([(1, f"before {edited} after"), (2, "one two three and nothing more"), (3, None)], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([(4, passage), (5, None)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["edits"]) for r in found] == [(1, 4, 2)]


def test_best_branch_of_a_reply_tree(spark):
    # Made-up replies: 1 is answered by 2 and 3, and 2 by 4; 8 and 9 answer each other.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "<|end|>", 1.0), (1, 3, 1, "assistant", "b", 5.0), (1, 4, 2, "user", "c", 0.5), (1, 8, 9, "user", "x", 9.0), (1, 9, 8, "user", "y", 9.0)]
    nodes = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    found = {r["leaf_id"]: reply_trees.parse(r["formatted"]) for r in reply_trees.format_branches(nodes, keep=2).collect()}
    assert found == {3: [("user", "q"), ("assistant", "b")], 4: [("user", "q"), ("assistant", "<|end|>"), ("user", "c")]}
    assert [r["leaf_id"] for r in reply_trees.format_branches(nodes).collect()] == [3]


def test_a_repeated_reply_has_the_text_that_goes_with_its_parent(spark):
    # Made-up replies: node 2 comes twice, once without its parent.
    rows = [(1, 1, None, "user", "q"), (1, 2, None, "assistant", "a stray copy"), (1, 2, 1, "assistant", "the reply")]
    nodes = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string").selectExpr("*", "0.0 as score")
    assert [reply_trees.parse(r["formatted"]) for r in reply_trees.format_branches(nodes).collect()] == [[("user", "q"), ("assistant", "the reply")]]
