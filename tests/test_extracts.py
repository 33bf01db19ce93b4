"""Folders of extract files: line numbers over many splits, and an account of every line."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from salesmart.plans.extracts import account_for_lines, run_extract_load
from salesmart.sources.extracts import read_extract_folder
from salesmart.sources.store import TableStore
from tests.landing import CUST_HEADER, SALES_HEADER, good_sale

AS_OF = dt.datetime(2025, 1, 1)


@pytest.fixture()
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def write(folder, name: str, text: str) -> None:
    (folder / name).write_bytes(text.encode())


def test_lines_are_numbered_over_all_splits(spark, tmp_path, small_splits):
    folder = tmp_path / "in"
    folder.mkdir()
    texts = {  # made-up files: empty lines, carriage returns, letters of several bytes, with and without a last line feed
        "sales_details_20240101_1.csv": "\n".join(f"line {i} é" * (i % 4) for i in range(1000)) + "\n",
        "cust_info_20240101_1.csv": "\r\n".join(f"{i}\rx\x0b\x85" for i in range(300)),
        "loc_a101_20240101_1.csv": "only a header", "cust_az12_20240101_1.csv": "", "notes.txt": "no feed\n"}
    for name, text in texts.items():
        write(folder, name, text)
    lines = read_extract_folder(spark, str(folder), f"{tmp_path}/scratch")
    got = Counter((r.feed, r.file_name, r.line_no, r.line) for r in lines.collect())
    want = Counter()
    for feed, name in (("sales_details", "sales_details_20240101_1.csv"), ("cust_info", "cust_info_20240101_1.csv"), ("loc_a101", "loc_a101_20240101_1.csv")):
        parts = texts[name].split("\n")
        want.update((feed, name, i, line) for i, line in enumerate(parts[:-1] if parts[-1] == "" else parts, 1))
    assert got == want
    assert spark.read.parquet(f"{tmp_path}/scratch").select("path", "split").distinct().count() > 10


def test_every_line_is_accounted_for(spark, tmp_path, small_splits):
    folder = tmp_path / "in"
    folder.mkdir()
    bad = ["no,sale"]
    write(folder, "sales_details_20240101_1.csv", "\n".join([SALES_HEADER, *map(good_sale, range(60)), *bad * 10]))
    write(folder, "sales_details_20240101_2.csv", "\n".join([SALES_HEADER, *map(good_sale, range(60)), *bad * 11]) + "\n")
    write(folder, "sales_details_20240101_3.csv", SALES_HEADER + "\n")
    write(folder, "cust_info_20240101_1.csv", f"{CUST_HEADER}\r\n" + "".join(f"{3000 + i // 2},CS{i},A,B,S,F,2021-02-{i + 1:02}\r\n" for i in range(20)))
    store = TableStore(spark, f"{tmp_path}/wh")
    for _ in range(2):
        audit = run_extract_load(spark, str(folder), store, AS_OF)
        assert len(audit) == 15 and {a.status for a in audit} == {"succeeded"}
        rows = {r.feed: tuple(r)[1:] for r in account_for_lines(store).collect()}
        assert rows["sales_details"] == (3, 1, 141, 21, 60, 60, 60, 60)
        assert rows["cust_info"] == (1, 0, 20, 0, 0, 20, 10, 10)
        assert rows["px_cat_g1v2"] == (0, 0, 0, 0, 0, 0, 0, None) and len(rows) == 6
    assert store.read("bronze", "rejected_lines").where("file_failed").count() == 11
    assert [r.file_name for r in store.read("bronze", "failed_files").collect()] == ["sales_details_20240101_2.csv"]


def test_a_failed_layer_has_audit_rows_and_keeps_the_star(spark, tmp_path):
    folder, bad = tmp_path / "in", tmp_path / "bad"
    folder.mkdir(), bad.mkdir()
    write(folder, "sales_details_20240101_1.csv", "\n".join([SALES_HEADER, good_sale(1)]))
    write(bad, "sales_details_20240101_1.csv", "\n".join([SALES_HEADER, "SO1,PX1,1,20240230,20240302,20240310,10,1,10"]))  # no such day
    store = TableStore(spark, f"{tmp_path}/wh")
    run_extract_load(spark, str(folder), store, AS_OF)
    audit = run_extract_load(spark, str(bad), store, AS_OF)
    assert len(audit) == 15 and {a.status for a in audit if a.layer == "gold"} == {"failed"}
    assert [a.table_name for a in audit if a.status == "succeeded" and a.layer == "silver"] == ["crm_cust_info", "crm_prd_info"]
    assert account_for_lines(store).where("feed = 'sales_details'").first().gold_rows == 1
