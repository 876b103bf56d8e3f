"""JSON deliveries with changing keys and types."""

from __future__ import annotations

import json

from travelpanel.plans import drift


def test_nothing_is_lost_and_changes_are_reported(spark, scratch_dir):
    # Made-up deliveries; the second has a broken line.
    first = [{"row_id": "a", "trips": "12"}, {"row_id": "a", "trips": "12"}, {"trips": " 7 ", "row_id": "b"}]
    second = [{"row_id": "c", "trips": 15, "published_at": "2021-03-04T05:06:07.123456Z", "note": {"by": [1, "é"]}}, {"row_id": "d", "trips": "x", "note": None}]
    paths = []
    for k, (objects, more) in enumerate([(first, []), (second, ["{broken"])]):
        paths.append(f"{scratch_dir}/in{k}")
        lines = [json.dumps(o) for o in objects] + more
        spark.createDataFrame([(x,) for x in lines], "value string").write.text(paths[-1])
    report = drift.land_json_deliveries(spark, paths, f"{scratch_dir}/out")
    assert sorted(map(tuple, report.collect())) == [
        (1, "row_id", "string", 3, "new_key"), (1, "trips", "string", 3, "new_key"),
        (2, "note", "object", 1, "new_key"), (2, "note", "void", 1, "new_key"), (2, "published_at", "string", 1, "new_key"),
        (2, "row_id", "string", 2, "known"), (2, "trips", "number", 1, "new_type"), (2, "trips", "string", 1, "known"),
    ]
    landed = drift.landed_json(spark, f"{scratch_dir}/out").collect()
    assert sorted((r["row_id"] or "", r["trips"] or "") for r in landed) == [("", ""), ("a", "12"), ("a", "12"), ("b", " 7 "), ("c", "15"), ("d", "x")]
    by_id = {r["row_id"]: r for r in landed}
    assert by_id[None]["unreadable"] == "{broken"
    assert json.loads(by_id["c"]["other_keys"]["note"]) == {"by": [1, "é"]} and by_id["c"]["published_at"].microsecond == 123456
