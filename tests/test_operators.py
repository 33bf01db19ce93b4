"""Edge cases of the cleansing rules and operators, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.functions.codes import CRM_GENDER, ERP_GENDER, lookup_code, prefer_known, standard_country
from salesmart.functions.dates import int_to_date
from salesmart.functions.measures import repaired_amount, repaired_price
from salesmart.operators.history import close_versions, latest_per_key
from salesmart.operators.keys import dense_keys
from salesmart.plans.silver import build_silver_demographics, build_silver_products, clean_erp_id

# (sales, quantity, price) -> (sales out, price out)
REPAIRS = [
    ((100, 2, 50), (100, 50)),
    ((None, 2, 50), (100, 50)),
    ((0, 2, 50), (100, 50)),
    ((-100, 2, 50), (100, 50)),
    ((99, 2, 50), (100, 50)),
    ((100, 2, -50), (100, 50)),
    ((101, 2, None), (101, 50)),
    ((100, 2, 0), (0, 50)),
    ((-7, 2, None), (None, -3)),
    ((None, 2, None), (None, None)),
    ((100, 0, None), (100, None)),
    ((100, 0, 50), (0, 50)),
    ((100, None, 50), (100, 50)),
    ((100, -2, 50), (-100, 50)),
]


def test_amount_and_price_repair_truth_table(spark):
    df = spark.createDataFrame([r[0] for r in REPAIRS], "s int, q int, p int")
    got = df.select(repaired_amount("s", "q", "p"), repaired_price("s", "q", "p")).collect()
    assert [tuple(r) for r in got] == [r[1] for r in REPAIRS]


def test_integer_overflow_fails(spark):
    df = spark.createDataFrame([(1, 2_000_000_000, 2)], "s int, q int, p int")
    with pytest.raises(Exception):
        df.select(repaired_amount("s", "q", "p")).collect()


def test_int_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (-2024011,), (2024011,), (202401011,), (None,)], "x int")
    got = [r[0] for r in df.select(int_to_date("x")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]
    with pytest.raises(Exception):
        spark.createDataFrame([(20240230,)], "x int").select(int_to_date("x")).collect()
    lenient = spark.createDataFrame([(20240230,)], "x int").select(int_to_date("x", strict=False)).first()[0]
    assert lenient is None


def test_code_decoding(spark):
    df = spark.createDataFrame([(" f",), ("Female",), (None,), ("female ",), ("M",), ("\tM",)], "g string")
    crm = [r[0] for r in df.select(lookup_code("g", CRM_GENDER)).collect()]
    erp = [r[0] for r in df.select(lookup_code("g", ERP_GENDER)).collect()]
    assert crm == ["Female", "n/a", "n/a", "n/a", "Male", "n/a"]
    assert erp == ["Female", "Female", "n/a", "Female", "Male", "n/a"]


def test_country_standardization(spark):
    df = spark.createDataFrame([(" usa",), ("GERMANY",), ("  ",), ("",), (None,), (" france ",), ("France",)], "c string")
    got = [r[0] for r in df.select(standard_country("c")).collect()]
    assert got == ["United States", "Germany", "n/a", "n/a", "n/a", "france", "France"]


def test_gender_precedence(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "crm string, erp string")
    assert [r[0] for r in df.select(prefer_known("crm", "erp")).collect()] == ["Male", "Female", "n/a"]


def test_product_key_split_and_defaults(spark):
    raw = spark.createDataFrame(
        [(1, "AB-CD-X-1", None, "m ", dt.datetime(2024, 1, 1, 13, 5)),
         (2, "AB", -5, None, None),
         (3, None, 7, "x", dt.datetime(2024, 3, 1))],
        "prd_id bigint, prd_key string, prd_cost int, prd_line string, prd_start_dt timestamp_ntz")
    raw = raw.withColumn("prd_nm", F.lit("n")).withColumn("prd_end_dt", F.lit(None).cast("timestamp_ntz"))
    rows = {r.prd_id: r for r in build_silver_products(raw).collect()}
    assert (rows[1].cat_id, rows[1].prd_key, rows[1].prd_cost, rows[1].prd_line) == ("AB_CD", "X-1", 0, "Mountain")
    assert rows[1].prd_start_dt == dt.date(2024, 1, 1)
    assert (rows[2].cat_id, rows[2].prd_key, rows[2].prd_cost, rows[2].prd_line) == ("AB", "", -5, "n/a")
    assert (rows[3].cat_id, rows[3].prd_key) == (None, None)


def test_erp_id_prefix(spark):
    df = spark.createDataFrame([("XYZCU00000001",), ("CU0000000001",), ("XYZCU000000001",), ("CU00000001   ",),
                                ("ABCCU00000001 ",), (None,)], "cid string")
    got = [r[0] for r in df.select(clean_erp_id("cid")).collect()]
    assert got == ["CU00000001", "CU0000000001", "XYZCU000000001", "CU00000001   ", "CU00000001 ", None]


def test_future_birth_dates(spark):
    as_of = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([("A", dt.date(2025, 1, 1), "F"), ("B", dt.date(2025, 1, 2), "M"),
                                ("C", dt.date(1800, 1, 1), None)], "cid string, bdate date, gen string")
    got = [r.bdate for r in build_silver_demographics(df, as_of).collect()]
    assert got == [dt.date(2025, 1, 1), None, dt.date(1800, 1, 1)]


def test_latest_per_key(spark):
    rows = [
        (1, "b", dt.date(2024, 1, 1)), (1, "a", None),          # a dated row beats an undated one
        (2, "z", None),                                          # a lone undated row survives
        (3, "y", dt.date(2024, 5, 1)), (3, "x", dt.date(2024, 5, 1)), (3, "x", dt.date(2024, 5, 1)),  # tie
        (4, None, None), (4, "q", None),                         # all undated: NULL first wins the tie
    ]
    df = spark.createDataFrame(rows, "id bigint, v string, d date")
    got = {r.id: (r.v, r.d) for r in latest_per_key(df, ["id"], "d").collect()}
    assert got == {1: ("b", dt.date(2024, 1, 1)), 2: ("z", None), 3: ("x", dt.date(2024, 5, 1)), 4: (None, None)}
    assert latest_per_key(df, ["id"], "d").count() == 4


def test_validity_ranges(spark):
    rows = [(1, "K", dt.datetime(2024, 1, 1)), (2, "k ", dt.datetime(2024, 3, 1)),
            (3, "E", dt.datetime(2024, 5, 1)), (4, "E", dt.datetime(2024, 5, 1)),
            (5, None, dt.datetime(2024, 1, 1)), (6, None, None)]
    df = spark.createDataFrame(rows, "id bigint, key string, start timestamp_ntz")
    got = {r.id: r.end_date for r in close_versions(df, F.upper(F.rtrim("key")), "start", "id").collect()}
    assert got == {1: dt.date(2024, 2, 29), 2: None, 3: dt.date(2024, 4, 30), 4: None, 5: None, 6: dt.date(2023, 12, 31)}


@pytest.mark.parametrize("partitions", [1, 16])
def test_dense_keys_match_row_number(spark, partitions):
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 97 == 0, None).otherwise(F.col("id") % 300).alias("a"),
        (F.col("id") * 7919 % 1000).alias("b"))
    keyed, n = dense_keys(df, "k", [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()], partitions)
    assert n == 5000
    got = sorted((r.k, r.a, r.b) for r in keyed.collect())
    assert [k for k, _, _ in got] == list(range(1, 5001))
    expected = sorted(((r.a is not None, r.a if r.a is not None else 0), r.b) for r in df.collect())
    assert [((a is not None, a if a is not None else 0), b) for _, a, b in got] == expected


def test_dense_keys_with_many_equal_rows(spark):
    df = spark.range(0, 3000).select(F.lit(1).alias("same"))
    keyed, n = dense_keys(df, "k", [F.col("same").asc()], 8)
    assert n == 3000 and sorted(r.k for r in keyed.collect()) == list(range(1, 3001))


def test_dense_keys_empty(spark):
    keyed, n = dense_keys(spark.range(0).select(F.col("id").alias("a")), "k", [F.col("a").asc()])
    assert n == 0 and keyed.count() == 0


def test_rank_desc(spark):
    from salesmart.operators.ranking import rank_desc
    rows = [("a", 5), ("a", 9), ("a", 9), ("a", None), ("a", 1), ("b", 3), (None, 2), (None, 2), (None, None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = sorted(((r.g or ""), r.v if r.v is not None else -1, r.rk)
                 for r in rank_desc(df, ["g"], "v", "rk").collect())
    assert got == sorted([("a", 5, 3), ("a", 9, 1), ("a", 9, 1), ("a", -1, 5), ("a", 1, 4), ("b", 3, 1),
                          ("", 2, 1), ("", 2, 1), ("", -1, 3)])


def test_neighbors_of_rows_with_and_without_a_key(spark):
    from salesmart.operators.history import with_neighbor
    rows = [(1, "K", 10), (2, "k ", 20), (3, "K", 30), (4, "E", 5), (5, None, 1), (6, None, 2)]
    df = spark.createDataFrame(rows, "id bigint, key string, v int")
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    nxt = with_neighbor(df, F.upper(F.rtrim("key")), order, ["id"], step=1)
    prev = with_neighbor(df, F.upper(F.rtrim("key")), order, ["id"], step=-1, prefix="_prev_")
    assert {r.id: r._next_id for r in nxt.collect()} == {1: 2, 2: 3, 3: None, 4: None, 5: 6, 6: None}
    assert {r.id: r._prev_id for r in prev.collect()} == {1: None, 2: 1, 3: 2, 4: None, 5: None, 6: 5}


def test_validity_ranges_with_missing_keys(spark):
    rows = [(1, "K", dt.datetime(2024, 1, 1)), (2, "k ", dt.datetime(2024, 3, 1)),
            (3, "E", dt.datetime(2024, 5, 1)), (4, "E", dt.datetime(2024, 5, 1)),
            (5, None, dt.datetime(2024, 1, 1)), (6, None, None)]
    df = spark.createDataFrame(rows, "id bigint, key string, start timestamp_ntz")
    got = {r.id: r.end_date for r in close_versions(df, F.upper(F.rtrim("key")), "start", "id").collect()}
    assert got == {1: dt.date(2024, 2, 29), 2: None, 3: dt.date(2024, 4, 30), 4: None, 5: None, 6: dt.date(2023, 12, 31)}
