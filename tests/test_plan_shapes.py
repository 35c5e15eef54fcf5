"""Tests for physical plan properties that determine job performance at scale."""

import re

from clinlake.plans.dashboards import dashboard_latest_points
from clinlake.plans.discovery import source_status
from clinlake.plans.reports import monthly_activity_by_event
from tests.support import get_physical_plan


def test_event_counts_read_four_columns_per_scan_and_shuffle_twice(spark, sample_dir):
    plan = get_physical_plan(monthly_activity_by_event(spark, sample_dir))
    assert [schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)] == [
        4,
        4,
    ]
    assert plan.count(") Exchange") == 2


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 20, Partial" in get_physical_plan(
        dashboard_latest_points(spark, sample_dir)
    )


def test_file_path_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(source_status(spark, sample_dir))
    assert "StringStartsWith(file_path,reports/)" in plan
    assert plan.count("from_json(StructField(document") == 1
