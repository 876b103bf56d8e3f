"""County names against a comparison of all pairs."""

from __future__ import annotations

import random

from travelpanel.plans import linkage
from travelpanel.sources.raw import read_raw


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_plain_names():
    assert linkage.plain_name("  Doña  Ana\tCounty ") == "DONA ANA"
    assert linkage.plain_name("County") == "COUNTY"
    assert linkage.plain_name("St. John the Baptist parish") == "ST. JOHN THE BAPTIST"


def test_all_similar_names_are_found(spark):
    rng = random.Random(5)
    names = [["".join(rng.choice("ABé ") for _ in range(rng.randrange(9))) for _ in range(120)] for _ in range(2)]
    tables = [spark.createDataFrame([(rng.choice("xy"), n) for n in own] + [("x", None)], "group string, name string") for own in names]
    rows = [{tuple(r) for r in t.collect() if r["name"] is not None} for t in tables]
    want = {(g, a, b, d) for g, a in rows[0] for h, b in rows[1] if g == h and (d := edits(a, b)) <= 2}
    found = [tuple(r) for r in linkage.similar_names(*tables).collect()]
    assert len(found) == len(want) and set(found) == want


def test_links_of_whole_tables(spark, odd_dir):
    returns = {(r["state_po"], linkage.plain_name(r["county_name"]), r["county_fips"]) for r in read_raw(spark, odd_dir, "election_returns").where("year = 2020 and county_fips is not null").collect()}
    counties = {(r["fips"], r["recip_county"], r["recip_state"]) for r in read_raw(spark, odd_dir, "vaccination_records").where("fips <> 'UNK'").collect()}
    found = linkage.county_name_linkage(spark, odd_dir).collect()
    assert len(found) == len(counties)
    for r in found:
        near = sorted((edits(linkage.plain_name(r["recip_county"]), name), code) for state, name, code in returns if state == r["recip_state"])
        near = [n for n in near if n[0] == near[0][0] and n[0] <= 2]
        linked = f"{near[0][1]:05d}" if near and near[0][1] == near[-1][1] else None
        assert (r["linked_fips"], r["distance"]) == (linked, near[0][0] if linked else None)
        assert r["correct"] == (linked == r["fips"] if linked else None)
