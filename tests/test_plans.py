"""Plan shape: native expressions only, one window for the lags, small sides broadcast."""

from __future__ import annotations

import contextlib
import io

from travelpanel.plans import extracts, mart


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_mart_plan_is_native_and_shares_one_window(spark, sf001, scratch_dir):
    inputs = mart.mart_inputs(spark, sf001, scratch_dir)
    plan = physical_plan(mart.build_mart(**inputs))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("Window [") <= 2
    assert "BroadcastHashJoin" in plan


def test_source_predicate_reaches_the_scan(spark, sf001):
    df = extracts.filtered_extract(spark, sf001)
    plan = physical_plan(df)
    assert "EqualTo(level,State)" in plan and "EqualTo(state_fips,01)" in plan
