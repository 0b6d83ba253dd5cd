"""Landed records through silver and cleaning with the default dictionaries (records made up)."""

from __future__ import annotations

import datetime as dt

from records import  record
from telcolake.operators import cleaned as T
from telcolake.operators.validation import validate_records
from telcolake.sources.default_dictionaries import (
    default_mapping_seed, default_seed_rows, default_variant_rows,
)
from telcolake.sources.dictionaries import mapping_seed_check


def test_default_dictionaries_are_consistent(spark):
    assert len(default_seed_rows()) == 19
    assert mapping_seed_check(default_mapping_seed(spark)).filter("conflict").count() == 0
    variants = default_variant_rows()
    assert len({(d, v) for d, v, _ in variants}) == len(variants)
