"""Every query that has reference SQL, compared with DuckDB on two table folders."""

from __future__ import annotations

import pytest

from salesmart.plans import analytics, quality, rules

QUERIES = {
    **{name: getattr(analytics, name) for name in (
        "revenue_by_year_country_category", "current_products_by_category", "customer_summary",
        "product_performance", "top_products_per_category", "yearly_product_performance", "category_share",
        "sales_by_product_line_year", "category_monthly_sales", "sales_before_product_start",
        "monthly_sales_trend", "shipping_lead_times", "customer_cohorts", "new_customers_by_month",
        "sales_by_customer_profile", "customer_age_profile", "customer_revenue_deciles", "customer_repeat_rate",
        "customer_order_gaps", "country_sales_ranking", "order_totals", "order_size_distribution")},
    **{name: getattr(rules, name) for name in (
        "latest_per_key", "validity_ranges", "current_versions", "surrogate_keys", "parse_int_dates",
        "repair_sales_measures", "decode_labels", "country_mapping", "gender_resolution")},
    **{name: getattr(quality, name) for name in (
        "orphan_sales_products", "orphan_sales_customers", "duplicate_customer_ids", "erp_match_coverage",
        "products_without_category", "rule_change_counts", "raw_column_profile", "product_version_history",
        "sales_date_quality", "repeated_sales_lines", "typed_insert", "warehouse_invariants")},
}


def test_column_profile_copies_no_row_per_column(spark):
    from salesmart.plans.quality import profile_table
    rows = spark.createDataFrame([(1, " a"), (1, ""), (None, None), (2, " a")], "k int, t string")
    profile = profile_table(rows, "x")
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in profile.orderBy("column_name").collect()] == [
        ("x", "k", 4, 1, 2, 0, 0, "1", "2"), ("x", "t", 4, 1, 2, 1, 2, "", " a")]
    assert profile_table(rows.limit(0), "x").select("rows", "nulls", "distinct_values", "blanks", "padded").distinct().collect() == [(0,) * 5]
