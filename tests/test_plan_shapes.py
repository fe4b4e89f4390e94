"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from tests.support.compare import get_query_plan
from tillstone.plans import clickstream, export, search, shop, telemetry, warehouse

# Maximum number of shuffles for each single-plan job when broadcast joins are disabled.
SHUFFLE_BUDGETS = {
    warehouse.top_products: 1,
    warehouse.monthly_category_sales: 1,
    warehouse.customer_email_summary: 2,
    export.email_phone_audit: 2,
    shop.items_by_name_pattern: 0,
    shop.top_products_from_items: 2,
    shop.order_total_audit: 2,
    clickstream.top_users: 1,
    clickstream.segment_activity: 4,
    clickstream.vip_event_count: 3,
    telemetry.metric_summary: 1,
    telemetry.gauge_panel: 3,
    telemetry.counter_rate_panel: 3,
    search.tokenize_products: 1,
    search.stem_vocabulary: 2,
    search.search_filtered: 1,
    search.lexeme_rank: 1,
}


@pytest.mark.parametrize("job", SHUFFLE_BUDGETS, ids=lambda job: job.__name__)
def test_plan_meets_shuffle_budget_without_python_udfs_or_cross_joins(
    spark, data_dir, as_if_large, job
):
    plan = get_query_plan(job(spark, data_dir))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= SHUFFLE_BUDGETS[job]
    )
    assert not re.search("Python|InArrow|InPandas|NestedLoop|Cartesian", plan)


def test_unused_columns_are_pruned(spark, data_dir):
    assert "ReadSchema: struct<page_url:string>" in get_query_plan(
        clickstream.top_pages(spark, data_dir)
    )


def test_filters_are_pushed_down_to_scans(spark, data_dir):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(sampled_at",
        get_query_plan(telemetry.recent_metrics(spark, data_dir)),
    )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(price",
        get_query_plan(search.search_filtered(spark, data_dir)),
    )
    assert (
        get_query_plan(shop.order_details(spark, data_dir).where("order_id = 7")).count(
            "EqualTo(order_id,7)"
        )
        == 2
    )
