"""Cleaned-layer tables: the customer dimension and its five child tables.

Order matters: record versions are deduplicated and keys computed on the values
as given, before any value is nulled or standardised. Children keep only rows of
customers present in the cleaned dimension.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolake import rules
from telcolake.functions.dates import null_outside_dates
from telcolake.functions.keys import pipe_key, surrogate_key, timestamp_micros
from telcolake.functions.numbers import floor_at_zero, null_out_of_range
from telcolake.functions.text import clean_email, clean_phone, normalize_device_model
from telcolake.operators.cleaning import BRAND_STANDARDIZER, CUSTOMER_STANDARDIZERS, standardize
from telcolake.operators.relational import LATEST_ORDER, keep_latest, keep_referenced

CUSTOMER_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "phone_number", "age", "country", "city",
    "operator", "plan_type", "registration_date", "status", "credit_score", "ingestion_timestamp",
)
BILLING_COLUMNS = (
    "billing_id", "customer_id", "last_payment_date", "monthly_bill_usd", "credit_limit",
    "data_usage_current_month", "monthly_data_gb", "ingestion_timestamp",
)
LOCATION_COLUMNS = ("location_id", "customer_id", "latitude", "longitude", "ingestion_timestamp")
PAYMENT_COLUMNS = ("payment_id", "customer_id", "payment_date", "amount", "status", "ingestion_timestamp")
SERVICE_COLUMNS = ("service_id", "customer_id", "service_type", "ingestion_timestamp")
DEVICE_COLUMNS = ("device_id", "customer_id", "brand", "model", "ingestion_timestamp")


def kept_by_dimension(email, age):
    """Whether a customer's newest version stays in the dimension: a valid e-mail and age."""
    return clean_email(email).isNotNull() & null_out_of_range(age, rules.AGE_RANGE).isNotNull()


def known_customer_ids(customers: DataFrame) -> DataFrame:
    """The ids the customer dimension keeps, one row each.

    Reads only the columns that decide it (id, e-mail, age and the version
    order), so tying child tables to known customers scans a few columns of the
    customer versions instead of all of them.
    """
    narrow = customers.select("customer_id", "email", "age", *LATEST_ORDER)
    latest = keep_latest(narrow, ["customer_id"])
    return latest.filter(
        F.col("customer_id").isNotNull() & kept_by_dimension(F.col("email"), F.col("age"))
    ).select("customer_id")


def customers_cleaned(customers: DataFrame, dictionary: DataFrame, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """The customer dimension: newest version of each customer, standardised and range-checked.

    A customer whose newest version lacks a valid e-mail or age is dropped
    entirely, with no fallback to an older version.
    """
    latest = keep_latest(customers, ["customer_id"])
    std = standardize(latest, dictionary, CUSTOMER_STANDARDIZERS)
    cleaned = std.withColumns(
        {
            "email": clean_email(F.col("email")),
            "phone_number": clean_phone(F.col("phone_number")),
            "age": null_out_of_range(F.col("age"), rules.AGE_RANGE),
            "credit_score": null_out_of_range(F.col("credit_score"), rules.CREDIT_SCORE_RANGE),
            "registration_date": null_outside_dates(
                F.col("registration_date"), rules.EARLIEST_PLAUSIBLE_DATE, as_of
            ),
        }
    )
    return cleaned.filter(
        F.col("age").isNotNull() & F.col("email").isNotNull() & F.col("customer_id").isNotNull()
    ).select(*CUSTOMER_COLUMNS)


def billing_cleaned(billing: DataFrame, customers: DataFrame, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Distinct (customer, last payment date, bill) facts of known customers, range-checked."""
    latest = keep_latest(billing, ["customer_id", "last_payment_date", "monthly_bill_usd"])
    keyed = latest.withColumn(
        "billing_id", pipe_key(F.col("customer_id"), F.col("last_payment_date"), F.col("monthly_bill_usd"))
    )
    known = keep_referenced(keyed, customers)
    return known.withColumns(
        {
            "monthly_bill_usd": null_out_of_range(F.col("monthly_bill_usd"), rules.BILL_RANGE),
            "credit_limit": null_out_of_range(F.col("credit_limit"), rules.CREDIT_LIMIT_RANGE),
            "data_usage_current_month": null_out_of_range(F.col("data_usage_current_month"), rules.DATA_USAGE_RANGE),
            "monthly_data_gb": floor_at_zero(F.col("monthly_data_gb")),
            "last_payment_date": null_outside_dates(
                F.col("last_payment_date"), rules.EARLIEST_PLAUSIBLE_DATE, as_of
            ),
        }
    ).select(*BILLING_COLUMNS)


def location_cleaned(location: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct positions of known customers; each impossible coordinate nulled on its own."""
    latest = keep_latest(location, ["customer_id", "latitude", "longitude"])
    keyed = latest.withColumn(
        "location_id", surrogate_key(F.col("customer_id"), F.col("latitude"), F.col("longitude"))
    )
    known = keep_referenced(keyed, customers)
    return known.withColumns(
        {
            "latitude": null_out_of_range(F.col("latitude"), rules.LATITUDE_RANGE),
            "longitude": null_out_of_range(F.col("longitude"), rules.LONGITUDE_RANGE),
        }
    ).select(*LOCATION_COLUMNS)


def payments_cleaned(payments: DataFrame, customers: DataFrame, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Latest copy of each payment of a known customer.

    Rows are dropped on their input values: a NULL status, or status exactly
    ``paid`` with a NULL amount. Then amounts and dates out of range become NULL,
    and a status not in the accepted list becomes NULL.
    """
    latest = keep_latest(payments, ["payment_id"])
    known = keep_referenced(latest, customers)
    kept = known.filter(
        F.col("status").isNotNull() & ~((F.col("status") == F.lit("paid")) & F.col("amount").isNull())
    )
    status = F.lower(F.trim(F.col("status")))
    return kept.withColumns(
        {
            "amount": null_out_of_range(F.col("amount"), rules.PAYMENT_AMOUNT_RANGE),
            "payment_date": null_outside_dates(F.col("payment_date"), rules.EARLIEST_PLAUSIBLE_DATE, as_of),
            "status": F.when(status.isin(*rules.ACCEPTED_PAYMENT_STATUSES), status),
        }
    ).select(*PAYMENT_COLUMNS)


def services_cleaned(
    services: DataFrame, customers: DataFrame, accepted: tuple = rules.ACCEPTED_SERVICE_TYPES
) -> DataFrame:
    """Accepted services of known customers, one row per record version and service.

    The lower-cased value must be accepted as is, untrimmed, so ``'data '`` is dropped.
    """
    latest = keep_latest(services, ["customer_id", "service", "ingestion_timestamp"])
    keyed = latest.withColumn(
        "service_id",
        surrogate_key(F.col("customer_id"), F.col("service"), timestamp_micros(F.col("ingestion_timestamp"))),
    )
    known = keep_referenced(keyed, customers)
    return (
        known.withColumn("service_type", F.lower(F.col("service")))
        .filter(F.col("service_type").isin(*accepted))
        .select(*SERVICE_COLUMNS)
    )


def devices_cleaned(devices: DataFrame, customers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct brand and model per known customer; brand standardised, model reduced to its digits.

    Two spellings of one device stay two rows.
    """
    latest = keep_latest(devices, ["customer_id", "device_brand", "device_model"])
    keyed = latest.withColumn(
        "device_id", surrogate_key(F.col("customer_id"), F.col("device_brand"), F.col("device_model"))
    )
    known = keep_referenced(keyed, customers)
    std = standardize(known, dictionary, [BRAND_STANDARDIZER], source_columns={"brand": "device_brand"})
    return std.withColumn("model", normalize_device_model(F.col("device_model"))).select(*DEVICE_COLUMNS)
