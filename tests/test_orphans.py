"""Sales without a customer, in rows made up here."""

from __future__ import annotations

from salesmart.plans.quality import orphan_sales_customers
from salesmart.schemas import CRM_CUST_INFO, CRM_SALES_DETAILS


def test_lines_of_known_customers_are_not_sorted_for_the_join(spark, tmp_path):
    sales = [(order, "P", customer, 20240101, None, None, 1, 1, 1) for order, customer in
             [("SO1", 1), ("SO2", 7), ("SO2", 7), ("SO3", 7), ("SO4", None), (None, None)]]
    spark.createDataFrame(sales, CRM_SALES_DETAILS.schema).write.parquet(f"{tmp_path}/crm_sales_details.parquet")
    customers = [(i, f"CS{i}", "Ann", "A", "S", "F", None) for i in (1, 1, 2, None)]
    spark.createDataFrame(customers, CRM_CUST_INFO.schema).write.parquet(f"{tmp_path}/crm_cust_info.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with too many customers to broadcast
    try:
        found = orphan_sales_customers(spark, str(tmp_path))
        assert {tuple(r) for r in found.collect()} == {(7, 3, 2), (None, 2, 1)}
        assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
