"""Planning reports against their reference SQL."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from salesmart.plans import insights


def test_baskets_are_shuffled_once_and_not_stored(spark, monkeypatch):
    lines = [("SO1", "A"), ("SO1", "b "), ("SO1", "B"), ("SO2", "A"), ("SO2", "B"), ("SO2", "C"), ("SO3", "C"), (None, "A"), ("SO3", None)]  # made up for this test
    fact = spark.createDataFrame(lines, "order_number string, product_number string")
    monkeypatch.setattr(insights.Star, "from_folder", lambda *_: SimpleNamespace(fact=lambda product_attrs: fact))
    monkeypatch.setattr(type(fact), "checkpoint", lambda *_: pytest.fail("stored the baskets"))
    found = insights.products_bought_together(spark, "")
    assert {tuple(r)[:5] for r in found.collect()} == {("A", "B", 2, 2, 2), ("A", "C", 1, 2, 2), ("B", "C", 1, 2, 2)}
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan
