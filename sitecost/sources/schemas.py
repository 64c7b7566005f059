"""Declared schemas of the eight ledger tables.

Keys are composite. ``CK`` is the contract key and ``IK`` the item key; most
joins in the package are equi-joins on one of them plus the input code.
"""

from __future__ import annotations

from pyspark.sql import types as T

CK = ["company_id", "contract_id"]
IK = CK + ["item_no"]

QTY = T.DecimalType(18, 6)
PRICE = T.DecimalType(18, 8)
MONEY = T.DecimalType(18, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CONTRACTS = _schema(
    ("company_id", T.IntegerType()),
    ("contract_id", T.LongType()),
    ("site_id", T.StringType()),
    ("subject", T.StringType()),
    ("stage", T.IntegerType()),
    ("status", T.IntegerType()),
    ("situation", T.IntegerType()),
    ("notes", T.StringType()),
    ("start_date", T.DateType()),
    ("updated_at", T.TimestampNTZType()),
)

CONTRACT_ITEMS = _schema(
    ("company_id", T.IntegerType()),
    ("contract_id", T.LongType()),
    ("item_no", T.IntegerType()),
    ("input_code", T.StringType()),
    ("description", T.StringType()),
    ("cap_code", T.StringType()),
    ("category", T.StringType()),
    ("unit", T.StringType()),
    ("qty", QTY),
    ("unit_price", PRICE),
)

PLAN_LINKS = _schema(
    ("company_id", T.IntegerType()),
    ("contract_id", T.LongType()),
    ("item_no", T.IntegerType()),
    ("site_id", T.StringType()),
    ("plan_input_code", T.StringType()),
    ("plan_service", T.StringType()),
    ("plan_item", T.StringType()),
    ("plan_product", T.IntegerType()),
    ("plan_contract", T.IntegerType()),
    ("amount", MONEY),
)

INPUT_CATALOG = _schema(
    ("input_code", T.StringType()),
    ("description", T.StringType()),
    ("input_type", T.IntegerType()),
    ("unit", T.StringType()),
)

MEASUREMENTS = _schema(
    ("company_id", T.IntegerType()),
    ("contract_id", T.LongType()),
    ("measurement_no", T.IntegerType()),
    ("status", T.IntegerType()),
    ("measured_at", T.TimestampNTZType()),
)

MEASUREMENT_ITEMS = _schema(
    ("company_id", T.IntegerType()),
    ("contract_id", T.LongType()),
    ("measurement_no", T.IntegerType()),
    ("item_no", T.IntegerType()),
    ("input_code", T.StringType()),
    ("qty", QTY),
    ("unit_price", PRICE),
    ("recorded_at", T.TimestampNTZType()),
)

PROGRESS_RECORDS = _schema(
    ("company_id", T.IntegerType()),
    ("contract_id", T.LongType()),
    ("measurement_no", T.IntegerType()),
    ("item_no", T.IntegerType()),
    ("input_code", T.StringType()),
    ("qty", QTY),
    ("recorded_at", T.TimestampNTZType()),
)

AMENDMENT_LINES = _schema(
    ("company_id", T.IntegerType()),
    ("contract_id", T.LongType()),
    ("amendment_no", T.IntegerType()),
    ("item_no", T.IntegerType()),
    ("input_code", T.StringType()),
    ("qty", QTY),
    ("unit_price", PRICE),
    ("contract_value", MONEY),
    ("amendment_value", MONEY),
    ("measured_qty", QTY),
    ("measured_total", MONEY),
    ("signed_at", T.TimestampNTZType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "contracts": CONTRACTS,
    "contract_items": CONTRACT_ITEMS,
    "plan_links": PLAN_LINKS,
    "input_catalog": INPUT_CATALOG,
    "measurements": MEASUREMENTS,
    "measurement_items": MEASUREMENT_ITEMS,
    "progress_records": PROGRESS_RECORDS,
    "amendment_lines": AMENDMENT_LINES,
}

# Columns that identify a row; a row with any of them NULL cannot be joined to
# the rest of the ledger and is quarantined on ingestion.
KEY_COLUMNS: dict[str, list[str]] = {
    "contracts": CK,
    "contract_items": IK,
    "plan_links": IK,
    "input_catalog": ["input_code"],
    "measurements": CK + ["measurement_no"],
    "measurement_items": CK + ["measurement_no", "item_no"],
    "progress_records": CK + ["measurement_no", "item_no"],
    "amendment_lines": CK + ["amendment_no", "item_no"],
}

TABLE_NAMES = list(SCHEMAS)
