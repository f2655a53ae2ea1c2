"""Shape of the physical plans: filters reach the scans, columns are pruned,
no Python runs per row, and ordered fills never use an unpartitioned window
over the table."""

import datetime as dt
import re

import pytest

from larder.operators import ordered
from larder.plans import cleaning, extracts, quality, reports, transforms, warehouse


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scan_columns(plan: str) -> list[str]:
    cols = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    return [c.split("#")[0] for c in cols.split(",")]


def test_filters_and_projection_reach_the_scan(spark, sf001):
    p = plan_text(extracts.source_table_extract(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(order_date), EqualTo(status,delivered)" in p
    assert scan_columns(p) == ["order_id", "customer_id", "order_date", "total_amount", "status"]
    p = plan_text(extracts.events_day_extract(spark, sf001))
    assert "EqualTo(event_date,2024-03-15)" in p and "metadata" not in scan_columns(p)


@pytest.mark.parametrize("job", [transforms.monthly_orders, cleaning.clean_customers, cleaning.clean_sales,
                                 quality.multilevel_validation, warehouse.fact_orders, warehouse.scd2_merge_daily,
                                 reports.daily_business_analytics, reports.traffic_kpis, extracts.user_source_merge,
                                 extracts.payment_docs_normalize])
def test_no_python_in_plan(spark, sf001, job):
    p = plan_text(job(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", p)


def test_fill_windows_are_partitioned_by_range(spark, sf001, monkeypatch):
    ranged = cleaning.fill_event_country(spark, sf001)
    monkeypatch.setattr(ordered, "_default_parts", lambda df: 1)
    small = cleaning.fill_event_country(spark, sf001)
    p = plan_text(ranged)
    big_windows = [line for line in p.splitlines() if "Window [" in line and "event_timestamp" in line]
    assert big_windows and all("[_bucket" in line for line in big_windows)
    assert small.exceptAll(ranged).count() == 0 and ranged.exceptAll(small).count() == 0


def test_latest_versions_aggregate_map_side(spark, sf001):
    p = plan_text(transforms.latest_order_versions(spark, sf001))
    assert "partial_max(struct(" in p and "row_number" not in p


@pytest.mark.parametrize("job", [warehouse.fact_orders, reports.daily_business_analytics])
def test_unused_order_columns_are_not_read(spark, sf001, job):
    p = plan_text(job(spark, sf001))
    assert "total_amount" in p and "shipping_address" not in p


def test_event_filters_reach_the_scan(spark, sf001):
    assert "EqualTo(event_type,purchase)" in plan_text(reports.filtered_row_count(spark, sf001))
    assert "GreaterThanOrEqual(event_date,2024-03-01)" in plan_text(reports.event_daily_aggregate(spark, sf001, dt.date(2024, 3, 1)))
