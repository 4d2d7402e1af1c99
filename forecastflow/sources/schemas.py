"""Declared schemas of the data set's tables.

Column names and types of the receival, order, weighing and competition
tables. Readers check stored files against these declarations before any job
runs, so a type drift fails fast instead of producing silently wrong values.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType, TimestampType)

_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "DOUBLE": DoubleType(), "STRING": StringType(),
          "TIMESTAMP": TimestampType(), "TIMESTAMP_NTZ": TimestampNTZType(), "DATE": DateType(),
          "BOOLEAN": BooleanType()}


def columns(spec: str) -> StructType:
    """A nullable schema from ``"name TYPE, name TYPE"`` with the simple type names above."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


RECEIVALS = columns(
    "rm_id BIGINT, purchase_order_id BIGINT, purchase_order_item_no INT, receival_item_no INT, "
    "batch_id BIGINT, date_arrival STRING, receival_status STRING, net_weight DOUBLE, "
    "supplier_id BIGINT, registered_at TIMESTAMP")

PURCHASE_ORDERS = columns(
    "purchase_order_id BIGINT, purchase_order_item_no INT, product_id BIGINT, product_version INT, "
    "supplier_id BIGINT, quantity DOUBLE, unit STRING, delivery_date STRING, "
    "created_date_time TIMESTAMP, modified_date_time TIMESTAMP, status STRING, note STRING")

TRANSPORTATION = columns(
    "transport_id BIGINT, purchase_order_id BIGINT, purchase_order_item_no INT, receival_item_no INT, "
    "transporter_name STRING, vehicle_no STRING, gross_weight DOUBLE, tare_weight DOUBLE, "
    "unit_status STRING, weighed_at TIMESTAMP")

SUBMISSIONS = columns(
    "submission_id BIGINT, team_id BIGINT, submitted_at TIMESTAMP, ID BIGINT, predicted_weight STRING")

MATERIALS = columns(
    "rm_id BIGINT, product_id BIGINT, product_version INT, raw_material_alloy STRING, "
    "raw_material_format_type STRING, stock_location STRING, updated_at TIMESTAMP")

PREDICTION_MAPPING = columns(
    "ID BIGINT, rm_id BIGINT, forecast_start_date DATE, forecast_end_date DATE")

SOLUTION = columns("ID BIGINT, weight DOUBLE")

DECLARED = {
    "receivals": RECEIVALS,
    "purchase_orders": PURCHASE_ORDERS,
    "transportation": TRANSPORTATION,
    "submissions": SUBMISSIONS,
    "materials": MATERIALS,
    "prediction_mapping": PREDICTION_MAPPING,
    "solution": SOLUTION,
}

# Tables a forecasting data set must have, and the optional extended ones.
REQUIRED_TABLES = ("receivals", "purchase_orders", "prediction_mapping", "solution")
OPTIONAL_TABLES = ("materials", "transportation")
