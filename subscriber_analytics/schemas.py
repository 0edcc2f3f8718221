"""Declared schemas of the five raw tables.

Every business column arrives as text; only ``record_id`` is a number. Reading with the
declared schema (instead of inferring one) keeps codes such as ``02`` intact and makes a
schema drift in a delivery fail loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


SUBSCRIBER_VERSIONS = StructType(
    [StructField("record_id", LongType(), True)]
    + _text("phone_no", "owner_name", "owner_code", "sm_name", "run_name", "run_time",
            "open_time", "force", "sm_code")
)
STATUS_CHANGES = StructType(_text("phone_no", "run_name", "run_time"))
BILL_LINES = StructType(
    _text("phone_no", "owner_name", "owner_code", "sm_name", "fee_code", "should_pay",
          "favour_fee", "bill_month")
)
PRODUCT_ORDERS = StructType(
    [StructField("record_id", LongType(), True)]
    + _text("phone_no", "owner_name", "owner_code", "sm_name", "run_name", "cost", "offername",
            "effdate", "expdate", "optdate", "mode_time", "offertype", "prodstatus")
)
VIEW_RECORDS = StructType(
    _text("phone_no", "owner_name", "owner_code", "sm_name", "duration", "res_type",
          "origin_time", "end_time")
)

RAW_SCHEMAS: dict[str, StructType] = {
    "subscriber_versions": SUBSCRIBER_VERSIONS,
    "status_changes": STATUS_CHANGES,
    "bill_lines": BILL_LINES,
    "product_orders": PRODUCT_ORDERS,
    "view_records": VIEW_RECORDS,
}
