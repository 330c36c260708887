"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest

from skyledger.operators.integrity import backfill_hashes
from skyledger.plans import jobs
from skyledger.sources.frames import extract_frames
from skyledger.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_parquet_scan(spark, sf_small):
    plan = plan_text(jobs.light_frames(spark, sf_small))
    assert "PushedFilters: [IsNotNull(frame_type), EqualTo(frame_type,LIGHT)]" in plan
    assert "ReadSchema: struct<id:bigint,file:string,folder:string,frame_type:string>" in plan


@pytest.mark.parametrize("name", ["extract_frames", "new_frames", "scan_headers",
                                  "header_keyword_profile", "scan_solutions", "attach_solutions",
                                  "backfill_hashes", "ingest_stats", "content_hash"])
def test_no_python_and_no_bytes_in_shuffles(spark, sf_small, name):
    check_bytes_stay(plan_text(getattr(jobs, name)(spark, sf_small)))


def check_bytes_stay(text: str) -> None:
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # No exchange may carry the file bytes.
    for line in text.split("\n"):
        if "Exchange" in line:
            assert "content" not in line, line


def lazy_frames(spark, root):
    return extract_frames(*(read_table(spark, root, name)
                            for name in ("drop_files", "cameras", "telescopes"))).frames


def test_no_bytes_in_shuffles_before_results_are_written(spark, sf_small):
    check_bytes_stay(plan_text(lazy_frames(spark, sf_small)))
    check_bytes_stay(plan_text(backfill_hashes(read_table(spark, sf_small, "catalog_frames"),
                                               read_table(spark, sf_small, "library_files"))))


def test_reports_use_partial_aggregation(spark, sf_small):
    plan = plan_text(jobs.target_summary(spark, sf_small))
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + \
        plan.count("SortAggregate") >= 2


def test_equipment_lookups_are_broadcast(spark, sf_small):
    plan = plan_text(lazy_frames(spark, sf_small))
    assert plan.count("BroadcastHashJoin") >= 2


def unpartitioned_windows(df) -> list[str]:
    """Window nodes whose specification starts with an ordering, i.e. has no
    partition keys."""
    import re
    text = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in text.split("\n") if "Window [" in line
            and re.search(r"windowspecdefinition\([^,()]*\b(ASC|DESC)\b", line)]


def test_window_check_sees_unpartitioned_windows(spark, sf_small):
    # The top-k ranking numbers ten rows without partitions, on purpose.
    assert unpartitioned_windows(jobs.approx_top_targets(spark, sf_small))


@pytest.mark.parametrize("name", ["observing_sessions", "nearest_calibration_frames",
                                  "target_summary", "mark_duplicates", "calibration_coverage"])
def test_frame_level_windows_are_partitioned(spark, sf_small, name):
    assert unpartitioned_windows(getattr(jobs, name)(spark, sf_small)) == []
