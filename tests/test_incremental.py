"""The incremental warehouse equals one full load of the latest copies, also after a stop part way."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from salesmart.plans.bronze import run_bronze_load
from salesmart.plans.incremental import IncrementalWarehouse, monthly_category_sales
from salesmart.plans.pipeline import run_silver_load, stored_star
from salesmart.sources.store import StoredTables, TableStore
from tests.landing import CUST_HEADER, SALES_HEADER, delivery, landing_frame

DAY = dt.datetime(2024, 3, 1, 8)
AS_OF = dt.datetime(2025, 1, 1)


def sale(order: int, product: str, customer: int, price: int = 10) -> str:
    return f"SO{order:04},{product},{customer},202401{order % 28 + 1:02},20240207,20240219,{2 * price},2,{price}"


def product(prd_id: int, number: str, start: str = "2020-01-01", cost: int = 3) -> str:
    return f"{prd_id},AA-BB-{number},Bike {number},{cost},M ,{start},"


# Made-up deliveries over three days. Later copies mend lines, fail, or hold nothing but a header; customers and
# products arrive after their sales; the category id occurs twice, so its products have two rows each.
DAYS = [
    [("sales_details", "sales_details_1.csv", SALES_HEADER, [sale(1, "P1", 1), sale(2, "P2", 2), "bad", sale(3, "P3", 3)]),
     ("sales_details", "sales_details_2.csv", SALES_HEADER, [sale(4, "P1", 1), sale(5, "P1", 9)]),
     ("cust_info", "cust_info_1.csv", CUST_HEADER, ["1,CS1,Ann,B,S,F,2021-01-01", "2,CS2,Bob,B,M,M,2021-01-01"]),
     ("prd_info", "prd_info_1.csv", "header", [product(1, "P1"), product(2, "P2")]),
     ("px_cat_g1v2", "px_cat_g1v2_1.csv", "header", ["AA_BB,Bikes,Road,Yes", "AA_BB,Bikes,Race,No"])],
    [("sales_details", "sales_details_1.csv", SALES_HEADER, [sale(1, "P1", 1), sale(2, "P2", 2, 30), sale(6, "P2", 2)]),
     ("cust_info", "cust_info_2.csv", CUST_HEADER, ["0,CS0,Eve,B,S,F,2021-01-01", "3,CS3,Cy,B,S,M,2021-01-01", "1,CS1,Anna,B,S,F,2022-01-01"]),
     ("prd_info", "prd_info_2.csv", "header", [product(3, "P3"), product(4, "P1", "2023-01-01", 4)])],
    [("sales_details", "sales_details_2.csv", SALES_HEADER, []),
     ("sales_details", "sales_details_3.csv", SALES_HEADER, [sale(7, "P3", 3), sale(8, "P1", 0)]),
     ("cust_info", "cust_info_1.csv", CUST_HEADER, ["2,CS2,Bob,B,M,M,2021-01-01"] + ["bad"] * 11)],
]


def landed(spark, days: list[int]):
    return landing_frame(spark, [row for d in days for feed, name, header, lines in DAYS[d]
                                 for row in delivery(feed, name, DAY + dt.timedelta(days=d), header, lines)])


def sales_with_members(fact, customers, products) -> Counter:
    """Fact rows with what their keys stand for, so that the keys themselves may differ."""
    columns = ["order_number", "order_date", "sales_amount", "quantity", "customer_id", "first_name", "product_id", "sub_category"]
    joined = fact.join(customers, "customer_key", "left").join(products, "product_key", "left")
    return Counter(map(tuple, joined.select(*columns).collect()))


def state_of(warehouse: IncrementalWarehouse) -> Counter:
    return sales_with_members(*(warehouse.table(f"gold.{name}") for name in ("fact_sales", "dim_customers", "dim_products")))


def full_load(spark, root: str, days: list[int]) -> tuple[Counter, int]:
    store = TableStore(spark, root)
    run_bronze_load(spark, landed(spark, days), store)
    run_silver_load(StoredTables(store, "bronze"), store, AS_OF)
    star = stored_star(store, AS_OF)
    return sales_with_members(star.fact_sales, star.dim_customers, star.dim_products), store.read("bronze", "rejected_lines").count()


def test_equals_a_full_load_after_each_day_and_after_a_stop(spark, tmp_path, monkeypatch):
    warehouse, keys = IncrementalWarehouse(spark, f"{tmp_path}/wh"), {}
    for day in range(3):
        if day == 1:  # a stop after the raw and clean layers changes nothing
            before = state_of(warehouse)
            with monkeypatch.context() as patched:
                patched.setattr(IncrementalWarehouse, "_link", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
                with pytest.raises(RuntimeError):
                    warehouse.update(landed(spark, [day]), AS_OF)
            assert state_of(warehouse) == before
        warehouse.update(landed(spark, [day]), AS_OF)
        rows, rejected = full_load(spark, f"{tmp_path}/full{day}", list(range(day + 1)))
        assert state_of(warehouse) == rows and warehouse.table("rejected_lines").count() == rejected
        now = {r.customer_id: r.customer_key for r in warehouse.table("gold.dim_customers").collect()}
        assert all(keys[member] == key for member, key in now.items() if member in keys)
        keys |= now
    last = state_of(warehouse)
    warehouse.update(landed(spark, [0, 2]), AS_OF)  # sent again, an old copy too
    assert state_of(warehouse) == last
    months = {(r.month, r.category): tuple(r)[2:] for r in monthly_category_sales(warehouse).collect()}
    assert months == {(dt.date(2024, 1, 1), "Bikes"): (10, 20, 280, 3)}


def test_one_update_or_many(spark, tmp_path):
    warehouse = IncrementalWarehouse(spark, f"{tmp_path}/wh")
    warehouse.update(landed(spark, [2]), AS_OF)
    warehouse.update(landed(spark, [1, 0]), AS_OF)
    assert state_of(warehouse) == full_load(spark, f"{tmp_path}/full", [0, 1, 2])[0]
    warehouse.update(landed(spark, []), AS_OF)
    assert warehouse.table("gold.fact_sales").count() > 0
