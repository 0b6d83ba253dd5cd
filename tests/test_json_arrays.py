"""Array files cut into elements by many tasks, on files written by the test (contents made up)."""

from __future__ import annotations

import json
import os
import random

import pytest

from records import record
from telcolake.plans.bronze import bronze_table, load_json_array_file
from telcolake.sources.json_arrays import NotAnArrayError, open_after, split_json_array_file

# Brackets, commas, quotes and backslashes inside strings, repeated keys, nesting, and values that are no objects.
ELEMENTS = [
    '{"a": "x,y],[", "b": [1, {"c": ","}]}', '"\\\\"', '"\\",[{\\\\\\""', "[]", "{}", "null", "-1.5e3", '{"k":1,"k":[2,3]}',
    '"café, 日本"', '[[["," , ","]]]', '""', '{"long": "' + "a,b]" * 300 + '"}', "true",
]


def _file(scratch: str, name: str, text: str) -> str:
    folder = scratch.removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return f"{folder}/{name}"


@pytest.fixture
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "97")
    yield
    for n, value in before.items():
        spark.conf.set(n, value)


def test_elements_keep_text_and_position_over_many_splits(spark, scratch, small_splits):
    rng = random.Random(5)
    elements = [rng.choice(ELEMENTS) for _ in range(150)]
    blank = lambda: rng.choice(["", " ", "\n", "\r\n\t "])
    path = _file(scratch, "a.json", blank() + "[" + ",".join(blank() + e + blank() for e in elements) + "]" + blank())
    found = split_json_array_file(spark, path, scratch + "/pieces")
    assert spark.read.parquet(scratch + "/pieces").select("split").distinct().count() > 20
    assert [(r["record_pos"], r["raw"]) for r in found.orderBy("record_pos").collect()] == list(enumerate(elements))


def test_open_strings_and_brackets_match_a_plain_scan():
    rng = random.Random(7)
    for _ in range(300):
        texts = ["".join(rng.choices('a"\\[]{}', k=rng.randrange(6))).rstrip("\\").encode() for _ in range(5)]
        for quoted in (False, True):
            inside, depth, escaped, expected = quoted, 0, False, []
            for text in texts:
                for c in text.decode():
                    if c == '"' and not escaped:
                        inside = not inside
                    elif not inside:
                        depth += (c in "[{") - (c in "]}")
                    escaped = c == "\\" and not escaped
                expected.append((inside, depth))
            strings, depths = open_after(texts, quoted)
            assert list(zip(strings.tolist(), depths.tolist())) == expected


def test_valid_and_rejected_elements_load(spark, scratch):
    good = json.dumps(record())
    repeated = '{"customer_id": 1, "customer_id": 2}'
    bronze = bronze_table(spark, scratch + "/bronze")
    assert load_json_array_file(spark, _file(scratch, "b.json", f"[{good}, 7,\n{repeated}, {good}]"), bronze) == 4
    rows = bronze.read().orderBy("record_pos").collect()
    assert [(r["record_pos"], r["raw"], r["record_validated"]) for r in rows] == [
        (0, good, True), (1, "7", False), (2, repeated, False), (3, good, True)]
    assert rows[1]["validation_error"] == "record:object" and rows[0]["load_status"] == "loaded"


@pytest.mark.parametrize("text", ["[]", " [ ] ", "[1, {}]"])
def test_files_without_a_valid_element_load_nothing(spark, scratch, text):
    bronze = bronze_table(spark, scratch + "/bronze")
    assert load_json_array_file(spark, _file(scratch, "c.json", text), bronze) == 0 and bronze.read() is None


@pytest.mark.parametrize("broken", [
    "", "G", "[G", "G]", "[G],", "[G,]", "[,G]", "[G,,G]", "[G][G]", "[G],[G]", "[G]]", "[[G]", "[G,[G]", "[G G]", "[G,tru]", '[G,"a]',
    "{G}", "[G,'a']", "[G,01]", "[G,NaN]", "[G}", "[G]x",
])
def test_files_that_are_not_one_array_load_nothing(spark, scratch, broken):
    bronze = bronze_table(spark, scratch + "/bronze")
    with pytest.raises(NotAnArrayError):
        load_json_array_file(spark, _file(scratch, "d.json", broken.replace("G", json.dumps(record()))), bronze)
    assert bronze.read() is None
