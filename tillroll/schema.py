"""Schemas and fixed values shared across the package."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 positional fields of a landed order-line record, in file order.
RAW_FIELDS = [
    "order_id",
    "transaction_id",
    "customer_id",
    "transaction_date",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "payment_method",
    "customer_age",
    "customer_gender",
    "city",
    "order_status",
    "rating",
]

# Fields that hold numbers; their normalised text keeps a "_str" suffix.
NUMERIC_FIELDS = ["quantity", "unit_price", "total_amount", "customer_age", "rating"]


def text_name(field: str) -> str:
    """Column name of a field's normalised text."""
    return f"{field}_str" if field in NUMERIC_FIELDS else field


TEXT_FIELDS = [text_name(f) for f in RAW_FIELDS]

RAW_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in RAW_FIELDS]
)

_CLEAN_TYPES = {
    "quantity": T.IntegerType(),
    "unit_price": T.DoubleType(),
    "total_amount": T.DoubleType(),
    "customer_age": T.IntegerType(),
    "rating": T.DoubleType(),
}

CLEAN_SCHEMA = T.StructType(
    [T.StructField(f, _CLEAN_TYPES.get(f, T.StringType())) for f in RAW_FIELDS]
    + [T.StructField("batch_id", T.StringType())]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("input_path", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("input_records", T.LongType()),
        T.StructField("clean_records", T.LongType()),
        T.StructField("rejected_records", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

# Names of the validation rules, in the order a rejected record lists them.
REJECT_REASONS = [
    "missing_order_id",
    "missing_transaction_id",
    "missing_customer_id",
    "missing_product_id",
    "bad_date",
    "bad_quantity",
    "bad_unit_price",
    "bad_total_amount",
    "total_mismatch",
]

# Largest allowed gap between total_amount and quantity * unit_price.
AMOUNT_TOLERANCE = 0.01

# Run states written to the ledger.
RUNNING, FAILED, SUCCESS = "RUNNING", "FAILED", "SUCCESS"

# Audit labels the weekly status report prints next to each order status.
STATUS_LABELS = {
    "Completed": "Finalized & Delivered",
    "Shipped": "In-Transit Fulfillment",
    "Cancelled": "Non-Fulfilled / Excluded",
    "Returned": "Post-Delivery Return",
}
OTHER_STATUS_LABEL = "Observed Status"

# Default thresholds for association rules.
DEFAULT_MIN_PAIR_COUNT = 1
DEFAULT_MIN_CONFIDENCE = 0.10

EVALUATION_METHOD = "Temporal Holdout"
WARM_UP_MODE = "Baseline / Warm-up"

# Status notes of the holdout evaluation, one per outcome.
NOTE_NO_TRAINING = "Insufficient historical training data"
NOTE_NO_RULES = "Zero recommendation rules met threshold in historical training batch"
NOTE_NOT_TESTED = "Historical rule antecedents were not purchased in holdout batch orders"
NOTE_COMPLETED = "Evaluation completed"
