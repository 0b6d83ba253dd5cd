"""Small hand-built landed records for tests.

Every record here is made up for the tests; none describes a real person.
"""

from __future__ import annotations

import copy
import json

BASE_RECORD = {
    "record_uuid": "valid-record",
    "customer_id": 4711,
    "first_name": "Maren", "last_name": "Okolie", "age": 52, "email": "maren.okolie@mail.test", "phone_number": "5550104477",
    "country": "Peru", "city": "Arequipa", "latitude": -16.4, "longitude": -71.5,
    "operator": "Claro", "plan_type": "control", "status": "active", "registration_date": "2022-11-30",
    "contracted_services": ["sms", "tv"], "device_brand": "Nokia", "device_model": "G42",
    "monthly_data_gb": 7.5, "data_usage_current_month": 3.25, "credit_limit": 350, "credit_score": 612,
    "last_payment_date": "2023-05-17", "payment_history": [],
}


def record(**changes) -> dict:
    """The base record with fields changed; a value of ``...`` removes the field."""
    r = copy.deepcopy(BASE_RECORD)
    for k, v in changes.items():
        if v is ...:
            r.pop(k, None)
        else:
            r[k] = v
    return r


def landed_rows(*records, delivery_id: int = 1) -> list:
    """``(delivery_id, record_pos, raw)`` rows; strings are taken as raw text."""
    out = []
    for pos, r in enumerate(records):
        raw = r if isinstance(r, str) else json.dumps(r)
        out.append((delivery_id, pos, raw))
    return out


LANDED_SCHEMA = "delivery_id bigint, record_pos int, raw string"
