"""The stored star schema: one set for all readers, reports that equal their queries, and failures."""

from __future__ import annotations

from collections import Counter

import pytest

from salesmart.plans import analytics, pipeline, stored_star
from salesmart.plans.gold import Star
from salesmart.settings import warehouse_dir
from tests.conftest import data_dir


def test_a_failed_run_leaves_the_stored_star_complete(spark, scratch_dir):
    star = Star.from_folder(spark, data_dir("sf0.001"))
    stored_star.store_star(star, scratch_dir)
    rows = star.fact_sales.count()

    class Broken:
        """Made up: a star whose fact cannot be built."""
        dim_customers, dim_products = star.dim_customers.limit(1), star.dim_products.limit(1)

        @property
        def fact_sales(self):
            raise RuntimeError("no fact")

    with pytest.raises(RuntimeError):
        stored_star.store_star(Broken(), scratch_dir)
    stored = stored_star.open_star(spark, scratch_dir)
    assert stored["fact_sales"].count() == rows == spark.table("fact_sales").count()
    assert stored["dim_customers"].count() == star.dim_customers.count() > 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_reports_equal_their_queries(spark, folder):
    path = data_dir(folder)
    summary = {r.report_name: r for r in stored_star.refresh_report_tables(spark, path).collect()}
    assert set(summary) == set(stored_star.REPORTS)
    for name in stored_star.REPORTS:
        want = Counter(map(tuple, getattr(analytics, name)(spark, path).collect()))
        assert Counter(map(tuple, spark.table(name).collect())) == want and summary[name].row_count == sum(want.values())


def test_a_failed_report_leaves_all_earlier_ones(spark, monkeypatch):
    stored_star.refresh_report_tables(spark, data_dir("sf0.001"))
    root = warehouse_dir(spark)
    before = {name: spark.table(name).count() for name in stored_star.REPORTS}

    def broken(star):
        raise RuntimeError("no report")  # made up

    monkeypatch.setitem(stored_star.REPORTS, "monthly_sales_trend", broken)
    star = stored_star.StoredStar(stored_star.open_star(spark, root))
    star.fact_sales = star.fact_sales.limit(10)
    with pytest.raises(RuntimeError):
        stored_star.refresh_reports(star, root)
    reread = stored_star.TableSet(spark, f"{root}/reports").read(stored_star.REPORTS)
    assert {name: table.count() for name, table in reread.items()} == before


def test_names_of_the_stored_star_outlast_clean_loads(spark):
    stored_star.store_gold_star(spark, data_dir("odd"))
    lines = spark.table("fact_sales").count()
    pipeline.load_silver(spark, data_dir("sf0.001"))
    assert spark.table("fact_sales").count() == lines
    pipeline.publish_gold_views(spark, data_dir("sf0.001"))
    assert spark.table("fact_sales").count() != lines
