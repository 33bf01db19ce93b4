"""Builders of small landing logs for tests (all lines are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from salesmart.schemas import FEED_LINES_SCHEMA

SALES_HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
CUST_HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"


def delivery(feed: str, file_name: str, landed: dt.datetime, header: str, lines: list[str]) -> list[tuple]:
    """Landing-log rows of one delivered file: the header as line 1, then the lines."""
    rows = [(feed, file_name, 1, header, landed)]
    rows += [(feed, file_name, i + 2, text, landed) for i, text in enumerate(lines)]
    return rows


def landing_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)


def good_sale(i: int) -> str:
    return f"SO{i:010d},PX{i:04d},{3000 + i},20240105,20240107,20240119,20,2,10"


def sales_log(day0: dt.datetime) -> list[tuple]:
    """Sales files with the edge cases the parser must handle."""
    rows = []
    # An early copy of f1 that a later delivery replaces.
    rows += delivery("sales_details", "sales_details_20240101_1.csv", day0, SALES_HEADER, [good_sale(90)])
    rows += delivery("sales_details", "sales_details_20240101_1.csv", day0 + dt.timedelta(days=2), SALES_HEADER + "\r", [
        good_sale(1) + "\r",                                       # carriage return removed
        '"SO1",PX1,3001,20240105,20240107,20240119,20,2,"10"',    # quotes are plain text: price rejected
        "SO2,PX2 ,,20240105,,20240119,-5,,10",                    # empty fields NULL, trailing space kept
        "SO3,PX3,3003,20240105,20240107,20240119,20,2",           # 8 fields: rejected
        "SO4,PX4,99999999999,99999999999,1,1,1,1,1",              # id in range, int out of range: rejected
        "SO5,PX5,+3005,20240105,1,1,1,1,1",                       # explicit plus sign: rejected
        "SO6," + "P" * 51 + ",3006,1,1,1,1,1,1",                  # text over 50: rejected
        "SO7," + "P" * 50 + "   ,3007,1,1,1,1,1,1",               # 50 plus trailing spaces: accepted
        "SO8,PX8,-3008,-1,0,0,0,0,0",                              # negative numbers: accepted
    ])
    # Exactly ten rejects: the file loads its good line.
    rows += delivery("sales_details", "sales_details_20240102_2.csv", day0 + dt.timedelta(days=1), SALES_HEADER,
                     [good_sale(20)] + ["bad,line"] * 10)
    # Eleven rejects: the file fails and loads nothing.
    rows += delivery("sales_details", "sales_details_20240102_3.csv", day0 + dt.timedelta(days=1), SALES_HEADER,
                     [good_sale(30)] + ["bad,line"] * 11)
    return rows
