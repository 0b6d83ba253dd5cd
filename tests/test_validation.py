"""Record contract, hashes and batch gating on hand-built records."""

from __future__ import annotations

import json

import pytest

from records import LANDED_SCHEMA, landed_rows, record
from telcolake.operators import validation as V


def _validate(spark, *records):
    df = spark.createDataFrame(landed_rows(*records), LANDED_SCHEMA)
    return {r["record_pos"]: r for r in V.validate_records(df).collect()}


def test_base_record_is_valid(spark):
    out = _validate(spark, record())
    assert out[0]["record_validated"] is True
    assert out[0]["validation_error"] is None


@pytest.mark.parametrize("age", ["25", 25.5, True, -1, 121])
def test_bad_ages_are_invalid(spark, age):
    out = _validate(spark, record(age=age))
    assert out[0]["record_validated"] is False
    assert "age:" in out[0]["validation_error"]


@pytest.mark.parametrize("age", [0, 25.0, 120])
def test_integral_ages_are_valid(spark, age):
    assert _validate(spark, record(age=age))[0]["record_validated"] is True


def test_last_payment_date_null_is_valid_but_absent_is_not(spark):
    out = _validate(spark, record(last_payment_date=None), record(last_payment_date=...))
    assert out[0]["record_validated"] is True
    assert out[1]["record_validated"] is False
    assert out[1]["validation_error"] == "last_payment_date:required"


@pytest.mark.parametrize("services", [None, "voice,sms", ["voice", None], ["voice", 3]])
def test_bad_services_are_invalid(spark, services):
    assert _validate(spark, record(contracted_services=services))[0]["record_validated"] is False


@pytest.mark.parametrize(
    "payment",
    [{"date": "2024-01-01", "status": "paid"}, {"date": "2024-01-01", "status": "paid", "amount": None},
     {"date": 20240101, "status": "paid", "amount": 1}, "paid"],
)
def test_bad_payment_objects_are_invalid(spark, payment):
    out = _validate(spark, record(payment_history=[payment]))
    assert out[0]["record_validated"] is False
    assert "payment_history:items" in out[0]["validation_error"]


def test_payment_history_null_and_amount_as_text_are_valid(spark):
    out = _validate(
        spark,
        record(payment_history=None),
        record(payment_history=[{"date": "2024-01-01", "status": "paid", "amount": "unknown"}]),
    )
    assert out[0]["record_validated"] and out[1]["record_validated"]


def test_text_rules(spark):
    out = _validate(spark, record(phone_number="123"), record(email="no-at.example.com"),
                    record(email="a@b\n.c"), record(customer_id="7"), record(customer_id=7.0))
    assert out[0]["validation_error"] == "phone_number:minLength"
    assert out[1]["validation_error"] == "email:pattern"
    assert out[2]["validation_error"] == "email:pattern"
    assert out[3]["validation_error"] == "customer_id:type"
    assert out[4]["record_validated"] is True


def test_unparseable_and_non_object_records(spark):
    dup = '{"customer_id": 1, "customer_id": 2}'
    out = _validate(spark, "not json", "[]", "null", '{"foo": "bar"}', dup, "")
    assert out[0]["validation_error"] == "record:json"
    assert out[1]["validation_error"] == "record:object"
    assert out[2]["validation_error"] == "record:object"
    assert out[3]["validation_error"].startswith("customer_id:required,first_name:required")
    assert out[4]["validation_error"] == "record:json"
    assert out[5]["validation_error"] == "record:json"
    assert all(not r["record_validated"] for r in out.values())


def test_every_failed_rule_is_listed_in_contract_order(spark):
    out = _validate(spark, record(phone_number="1", age=200, credit_score="high"))
    assert out[0]["validation_error"] == "phone_number:minLength,age:range,credit_score:type"


def test_hash_ignores_key_order_spacing_and_escaping(spark):
    a = json.dumps({"a": 1, "b": {"x": "café", "y": [1, 2]}})
    b = '{"b": {"y": [1,2], "x": "caf\\u00e9"},   "a": 1}'
    c = json.dumps({"a": 1, "b": {"x": "Café", "y": [1, 2]}})
    d = json.dumps({"a": 1, "b": {"x": "café", "y": [2, 1]}})
    df = spark.createDataFrame(landed_rows(a, b, c, d, "nope"), LANDED_SCHEMA)
    rows = {r["record_pos"]: r for r in V.count_copies(V.hash_records(df)).collect()}
    assert rows[0]["record_hash"] == rows[1]["record_hash"]
    assert len({rows[i]["record_hash"] for i in (0, 2, 3)}) == 3
    assert len(rows[0]["record_hash"]) == 64
    assert rows[0]["copies"] == 2 and rows[2]["copies"] == 1
    assert rows[4]["record_hash"] is None and rows[4]["copies"] is None


def test_gate_keeps_whole_batches_with_a_valid_record(spark):
    rows = landed_rows(record(), record(customer_id=...), delivery_id=1) + landed_rows(
        '{"foo": "bar"}', delivery_id=2
    )
    df = spark.createDataFrame(rows, LANDED_SCHEMA)
    gated = V.gate_batch_on_valid(V.validate_records(df)).collect()
    assert sorted((r["delivery_id"], r["record_pos"], r["record_validated"]) for r in gated) == [
        (1, 0, True), (1, 1, False)
    ]


@pytest.mark.parametrize("raw", ['{} later', '{}{}', '{}}', '{},{}'])
def test_a_record_is_exactly_one_json_value(spark, raw):
    text = json.dumps(record())
    out = _validate(spark, raw.replace("{}", text), text + "  ")  # white space may follow
    assert (out[0]["record_validated"], out[1]["record_validated"]) == (False, True)


def test_hash_follows_the_value_not_its_spelling(spark):
    # Made-up texts, broken ones among them.
    same = ['{"a":100}', '{"a":1e2}', '{"a":100.0}', '{"a":1,"\\u0061":1000E-1}']
    apart = ['{"a":"100"}', '{"a":[100]}', '{"a":-100}', '{"a":9007199254740993}', '{"a":9007199254740992}', '{"a":0.1}', '{"a":{"b":0}}', '{"a":{"b":[]}}', "true", "1"]
    none = ["", "{", "NaN", '{"a":1},"end"]', '{"a":1} 2', "'a'", None]
    df = spark.createDataFrame(landed_rows(*same, *apart) + [(2, i, t) for i, t in enumerate(none)], LANDED_SCHEMA)
    rows = V.hash_records(df).collect()
    hashes = {(r["delivery_id"], r["record_pos"]): r["record_hash"] for r in rows}
    assert len({hashes[1, i] for i in range(len(same))}) == 1
    assert len({hashes[1, i] for i in range(len(same) + len(apart))}) == 1 + len(apart)
    assert {hashes[2, i] for i in range(len(none))} == {None}


def test_text_after_a_record_makes_it_invalid(spark):
    good = json.dumps(record())
    df = spark.createDataFrame(landed_rows(good, good + ',"end"]', good + ',"end"], 5', good + " x", good + "\n"), LANDED_SCHEMA)
    assert [r["record_validated"] for r in V.validate_records(df).orderBy("record_pos").collect()] == [True, False, False, False, True]


def test_field_profile_counts_fields_as_they_are(spark):
    # Made-up records; the first repeats a key and escapes another, two are no objects, one has an unknown delivery.
    rows = [(1, 0, '{"age": 1, "\\u0061ge": "x", "Age": null, "e\\u0301 ": {}}'), (1, 1, '{"age":true}'), (2, 0, '{"age":"y"}'), (9, 0, '{"age":[1]}'),
            (1, 2, "[1]"), (1, 3, '{"age":1')]
    landed = spark.sql("SELECT * FROM VALUES (1L, TIMESTAMP '2024-01-01'), (2L, TIMESTAMP '2024-02-01') AS t(delivery_id, landed_at)")
    found = {(r["field"], r["json_type"]): r for r in V.field_profile(spark.createDataFrame(rows, LANDED_SCHEMA), landed).collect()}
    assert {k: (r["records"], r["in_contract"]) for k, r in found.items()} == {
        ("age", "string"): (2, True), ("Age", "null"): (1, False), ("é ", "object"): (1, False), ("age", "boolean"): (1, True), ("age", "array"): (1, True)}
    assert found["age", "string"]["last_landed"].month == 2 and found["age", "array"]["first_landed"] is None
