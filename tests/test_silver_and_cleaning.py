"""Silver flattening and cleaning rules on hand-built records (all values made up)."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from records import  record
from telcolake.functions.dates import parse_mixed_date
from telcolake.functions.text import title_case
from telcolake.operators import cleaned as T
from telcolake.operators import gold as G
from telcolake.operators.validation import validate_records

SEED = [("country", "cl", "Chile"), ("operator", "tgo", "Tigo"), ("plan_type", "pre_pago", "Prepago"),
        ("status", "ACTIVE", "active"), ("status", "ACTIVE", "active")]
VARIANTS = [("first_name", "laur3", "Laura"), ("country", "cl", "Chile"), ("country", "chile", "Chile"),
            ("city", "bogota", "Bogotá"), ("city", "ciudad de mexico", "Ciudad de México"),
            ("plan_type", "post-pago", "pospago"), ("plan_type", "prepago", "prepago"),
            ("status", "active", "active"), ("brand", "aple", "Apple"), ("brand", "apple", "Apple"),
            ("operator", "tigo", "tigo")]


@pytest.fixture(scope="module")
def seed(spark):
    return spark.createDataFrame(SEED, "domain string, raw string, standard string")


@pytest.fixture(scope="module")
def variants(spark):
    return spark.createDataFrame(VARIANTS, "domain string, variant string, standard string")


def test_title_case_starts_words_after_any_non_alphanumeric(spark):
    df = spark.createDataFrame([("ana-maría o'brien",), (" bogota",), ("CIUDAD DE MEXICO",), (None,), ("3rd x",)], "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == ["Ana-María O'Brien", " Bogota", "Ciudad De Mexico", None, "3rd X"]


def test_registration_date_shapes(spark):
    texts = ["2024-03-05", "05-03-24", "05/03/2024", "2024-03-05T10:00:00", "05-03-70", "31/02/2024", " 2024-03-05", "junk"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_mixed_date(F.col("s"))).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, dt.date(1970, 3, 5),
                   None, None, None]


def _typed_customers(spark, rows):
    schema = ("customer_id bigint, first_name string, last_name string, email string, phone_number string, age int, "
              "country string, city string, operator string, plan_type string, registration_date date, status string, "
              "credit_score int, ingestion_timestamp timestamp, source_file_name string, record_pos int")
    return spark.createDataFrame(rows, schema)


def _cust(cid, ts, pos=0, **kw):
    base = dict(first_name="laur3", last_name="Doe", email="a@b.co", phone_number="(300) 123-4567", age=30,
                country=" cl", city=" bogota", operator="TIGO ", plan_type="POST-PAGO", registration_date=dt.date(2024, 1, 1),
                status=" Active", credit_score=700)
    base.update(kw)
    return (cid, base["first_name"], base["last_name"], base["email"], base["phone_number"], base["age"],
            base["country"], base["city"], base["operator"], base["plan_type"], base["registration_date"],
            base["status"], base["credit_score"], dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=ts),
            "f.json", pos)


def test_customers_cleaned_rules(spark, variants):
    rows = [
        _cust(1, 0),
        _cust(2, 0), _cust(2, 1, email=" a@b.co"),
        _cust(3, 0, phone_number="no-phone", age=121, city="ciudad de mexico", plan_type="PRE_PAGO", status=None,
              registration_date=dt.date(1970, 3, 5), credit_score=1001),
        _cust(4, 0, email="x@y.co\n"),
    ]
    out = {r["customer_id"]: r for r in T.customers_cleaned(_typed_customers(spark, rows), variants).collect()}
    assert set(out) == {1}
    c = out[1]
    assert (c["first_name"], c["country"], c["city"], c["operator"], c["plan_type"], c["status"]) == (
        "Laura", "Chile", "Bogota", "tigo", "pospago", "active")
    assert c["phone_number"] == "(300) 123-4567"
    rows3 = [_cust(3, 0, phone_number="no-phone", city="ciudad de mexico", plan_type="prepago", status=None,
                   registration_date=dt.date(1970, 3, 5), credit_score=1001)]
    c3 = T.customers_cleaned(_typed_customers(spark, rows3), variants).first()
    assert c3["phone_number"] is None and c3["city"] == "Ciudad De México" and c3["plan_type"] == "prepago"
    assert c3["status"] == "undefined" and c3["registration_date"] is None and c3["credit_score"] is None


def test_billing_payments_services_devices_rules(spark, variants):
    customers = T.customers_cleaned(_typed_customers(spark, [_cust(1, 0)]), variants)
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    billing = spark.createDataFrame(
        [(1, -1.0, decimal.Decimal("10.00"), dt.date(2024, 1, 1), decimal.Decimal("5"), -1.0, ts, "f", 0),
         (1, 2.0, decimal.Decimal("30.00"), dt.date(2024, 2, 1), decimal.Decimal("5"), 1.0, ts, "f", 1),
         (1, 2.0, decimal.Decimal("30.00"), dt.date(2024, 2, 1), decimal.Decimal("6"), 1.0, ts, "f", 2),
         (1, 2.0, decimal.Decimal("100000.00"), dt.date(1999, 2, 1), decimal.Decimal("5"), 1.0, ts, "f", 3),
         (9, 2.0, decimal.Decimal("1.00"), None, None, None, ts, "f", 4)],
        "customer_id bigint, monthly_data_gb double, monthly_bill_usd decimal(12,2), last_payment_date date, "
        "credit_limit decimal(12,2), data_usage_current_month double, ingestion_timestamp timestamp, "
        "source_file_name string, record_pos int")
    b = T.billing_cleaned(billing, customers)
    rows = sorted(b.collect(), key=lambda r: r["monthly_bill_usd"] or 0)
    assert len(rows) == 3
    assert rows[0]["monthly_bill_usd"] is None and rows[0]["last_payment_date"] is None
    assert rows[1]["monthly_data_gb"] == 0.0 and rows[1]["data_usage_current_month"] is None
    assert rows[2]["credit_limit"] == decimal.Decimal("6.00")
    arpu = G.arpu_by_plan_type(customers, b).first()
    assert arpu["arpu"] == decimal.Decimal("20.00")
    assert G.revenue_by_location(customers, b).first()["total_revenue"] == decimal.Decimal("40.00")

    pay = spark.createDataFrame(
        [("p1", 1, dt.date(2024, 1, 1), "paid", None, ts, "f", 0),
         ("p2", 1, dt.date(2024, 1, 1), "paid", decimal.Decimal("0"), ts, "f", 0),
         ("p3", 1, dt.date(2024, 1, 1), "late", decimal.Decimal("10"), ts, "f", 0),
         ("p4", 1, dt.date(2024, 1, 1), " failed", decimal.Decimal("10"), ts, "f", 0),
         ("p4", 1, dt.date(2024, 1, 1), " failed", decimal.Decimal("10"), ts, "f", 0),
         ("p5", 1, dt.date(2024, 1, 1), None, decimal.Decimal("10"), ts, "f", 0)],
        "payment_id string, customer_id bigint, payment_date date, status string, amount decimal(12,2), "
        "ingestion_timestamp timestamp, source_file_name string, record_pos int")
    p = {r["payment_id"]: r for r in T.payments_cleaned(pay, customers).collect()}
    assert set(p) == {"p2", "p3", "p4"}
    assert p["p2"]["amount"] is None and p["p3"]["status"] is None and p["p4"]["status"] == "failed"

    svc = spark.createDataFrame(
        [(1, "voice", ts, "f", 0), (1, "voice", ts + dt.timedelta(days=1), "f", 1), (1, "roaming", ts, "f", 0),
         (1, "data ", ts, "f", 0), (1, "TV", ts, "f", 0)],
        "customer_id bigint, service string, ingestion_timestamp timestamp, source_file_name string, record_pos int")
    s = T.services_cleaned(svc, customers)
    assert sorted(r["service_type"] for r in s.collect()) == ["tv", "voice", "voice"]
    assert {r["service_type"]: r["service_count"] for r in G.service_popularity(s).collect()} == {"voice": 2, "tv": 1}
    assert [tuple(r[0]) for r in G.service_combinations(s).select("services_combination").collect()] == [("tv", "voice")]

    dev = spark.createDataFrame(
        [(1, "aple", "Galaxy S21 5G", ts, "f", 0), (1, "Samsung", None, ts, "f", 1), (1, "Aple", "Pro", ts, "f", 2)],
        "customer_id bigint, device_brand string, device_model string, ingestion_timestamp timestamp, "
        "source_file_name string, record_pos int")
    d = sorted(T.devices_cleaned(dev, customers, variants).collect(), key=lambda r: r["model"] or "")
    assert [(r["brand"], r["model"]) for r in d] == [("Samsung", None), ("Apple", "MODEL "), ("Apple", "MODEL 215")]
    shares = {r["brand"]: float(r["percentage"]) for r in G.device_brand_by_plan(customers, T.devices_cleaned(dev, customers, variants)).collect()}
    assert shares == {"Apple": 100.0, "Samsung": 100.0}


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([("a", decimal.Decimal("1.01")), ("a", decimal.Decimal("1.02")),
                                ("b", decimal.Decimal("3")), ("b", decimal.Decimal("1")), ("b", decimal.Decimal("3"))],
                               "k string, v decimal(12,2)")
    got = {r["k"]: r["median"] for r in G.exact_median(df, ["k"], "v").collect()}
    assert got["a"] == pytest.approx(1.015) and got["b"] == 3.0
