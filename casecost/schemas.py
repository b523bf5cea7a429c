"""Declared schemas of the eleven source tables.

Column names, order and types are what every report assumes. Money is
``decimal(14,4)``, quantities ``decimal(12,3)`` and timestamps are wall-clock
time without zone (``timestamp_ntz``), so durations ignore daylight saving.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

QTY = DecimalType(12, 3)
MONEY = DecimalType(14, 4)
TS = TimestampNTZType()
LONG = LongType()
STR = StringType()


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, StructType] = {
    "surgeries": _struct(
        ("admission_id", LONG), ("patient_id", LONG), ("order_series", LONG),
        ("order_no", LONG), ("service_type", STR), ("service_code", STR),
        ("payer_id", STR), ("requester_id", LONG), ("performer_id", LONG),
        ("started_at", TS), ("ended_at", TS),
    ),
    "charges": _struct(
        ("admission_id", LONG), ("patient_id", LONG), ("order_series", LONG),
        ("order_no", LONG), ("service_type", STR), ("service_code", STR),
        ("quantity", QTY), ("price", MONEY), ("executed_at", TS),
        ("unit_price", MONEY),
    ),
    "services": _struct(
        ("service_type", STR), ("service_code", STR), ("label", STR),
        ("fee", MONEY), ("admission_id", LONG),
    ),
    "service_orders": _struct(
        ("order_series", LONG), ("order_no", LONG), ("payer_id", STR),
        ("admission_id", LONG), ("procedure_name", STR), ("provider_id", LONG),
    ),
    "stock_moves": _struct(
        ("request_series", LONG), ("request_no", LONG), ("material_id", LONG),
        ("op_type", STR), ("quantity", QTY), ("moved_at", TS),
    ),
    "stock_requests": _struct(
        ("request_series", LONG), ("request_no", LONG), ("admission_ref", STR),
        ("patient_id", LONG),
    ),
    "materials": _struct(("material_id", LONG), ("avg_price", MONEY)),
    "payers": _struct(("payer_id", STR), ("name", STR)),
    "patients": _struct(("patient_id", LONG), ("name", STR)),
    "providers": _struct(("provider_id", LONG), ("short_name", STR), ("name", STR)),
    "admissions": _struct(
        ("admission_id", LONG), ("patient_id", LONG), ("admitted_at", TS),
        ("discharged_at", TS),
    ),
}

TABLES = tuple(SCHEMAS)

# Key columns per table, as the joins of the reports use them.
KEYS: dict[str, tuple[str, ...]] = {
    "admissions": ("admission_id",),
    "patients": ("patient_id",),
    "payers": ("payer_id",),
    "providers": ("provider_id",),
    "materials": ("material_id",),
    "services": ("service_type", "service_code"),
    "service_orders": ("order_series", "order_no"),
    "stock_requests": ("request_series", "request_no"),
    "surgeries": ("admission_id", "order_series", "order_no"),
    "charges": ("admission_id", "order_series", "order_no"),
    "stock_moves": ("request_series", "request_no"),
}

# Catalogues keep a fixed size whatever the volume of activity, so lookups
# into them may be broadcast once their row count is checked.
CATALOGUES = ("services", "materials", "payers", "providers")
CATALOGUE_MAX_ROWS = 200_000
CATALOGUE_MAX_BYTES = 8 * 1024 * 1024

# Tables whose key identifies a row (catalogues and headers).
KEYED_TABLES = (
    "admissions", "patients", "payers", "providers", "materials",
    "services", "service_orders", "stock_requests",
)
