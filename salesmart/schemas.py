"""Layouts of the raw, clean and gold tables.

Every column is nullable and no key is declared by the sources. Integer ids are
64-bit; other numbers are 32-bit. Text limits are in characters, ignoring
trailing spaces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TEXT_LIMIT = 50


@dataclass(frozen=True)
class Column:
    name: str
    kind: str              # "id" (bigint), "int", "text", "date", "timestamp"
    raw_limit: int | None = None    # text limit of the raw (bronze) layout
    clean_limit: int | None = None  # text limit of the clean (silver) layout

    @property
    def spark_type(self) -> T.DataType:
        return {
            "id": T.LongType(),
            "int": T.IntegerType(),
            "text": T.StringType(),
            "date": T.DateType(),
            "timestamp": T.TimestampNTZType(),
        }[self.kind]


def _text(name: str, raw: int = TEXT_LIMIT, clean: int = TEXT_LIMIT) -> Column:
    return Column(name, "text", raw, clean)


@dataclass(frozen=True)
class TableSpec:
    name: str          # raw table name, e.g. crm_cust_info
    feed: str          # landing feed name, e.g. cust_info
    columns: tuple[Column, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    @property
    def text_columns(self) -> list[Column]:
        return [c for c in self.columns if c.kind == "text"]


CRM_CUST_INFO = TableSpec("crm_cust_info", "cust_info", (
    Column("cst_id", "id"),
    _text("cst_key"),
    _text("cst_firstname"),
    _text("cst_lastname"),
    _text("cst_marital_status"),
    _text("cst_gndr"),
    Column("cst_create_date", "date"),
))

CRM_PRD_INFO = TableSpec("crm_prd_info", "prd_info", (
    Column("prd_id", "id"),
    _text("prd_key"),
    _text("prd_nm"),
    Column("prd_cost", "int"),
    _text("prd_line", raw=5),
    Column("prd_start_dt", "timestamp"),
    Column("prd_end_dt", "timestamp"),
))

CRM_SALES_DETAILS = TableSpec("crm_sales_details", "sales_details", (
    _text("sls_ord_num"),
    _text("sls_prd_key"),
    Column("sls_cust_id", "id"),
    Column("sls_order_dt", "int"),
    Column("sls_ship_dt", "int"),
    Column("sls_due_dt", "int"),
    Column("sls_sales", "int"),
    Column("sls_quantity", "int"),
    Column("sls_price", "int"),
))

ERP_CUST_AZ12 = TableSpec("erp_cust_az12", "cust_az12", (
    _text("cid"),
    Column("bdate", "date"),
    _text("gen", raw=10, clean=10),
))

ERP_LOC_A101 = TableSpec("erp_loc_a101", "loc_a101", (
    _text("cid"),
    _text("cntry", raw=20, clean=20),
))

ERP_PX_CAT_G1V2 = TableSpec("erp_px_cat_g1v2", "px_cat_g1v2", (
    _text("id"),
    _text("cat"),
    _text("subcat"),
    _text("maintenance"),
))

# The six raw tables in load order.
RAW_TABLES: tuple[TableSpec, ...] = (
    CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES_DETAILS, ERP_CUST_AZ12, ERP_LOC_A101, ERP_PX_CAT_G1V2,
)
RAW_BY_NAME = {t.name: t for t in RAW_TABLES}
RAW_BY_FEED = {t.feed: t for t in RAW_TABLES}

# Landing log of the delimited extract files.
FEED_LINES_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])
