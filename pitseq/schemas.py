"""Declared schemas of the raw sources and of the training output.

Sources are always read with these schemas, never inferred. Ids are 64-bit,
event times are UTC instants (TIMESTAMP). Columns that are declared
non-null upstream are still nullable here, because file reads do not
enforce it; ``pitseq.operators.quality`` counts the rows that break it.
"""

from __future__ import annotations

from pyspark.sql import types as T

IMPRESSION_ELEMENT = T.StructType(
    [
        T.StructField("item_id", T.LongType(), True),
        T.StructField("is_order", T.BooleanType(), True),
    ]
)

ITEM_CLICKS = T.StructType(
    [
        T.StructField("dt", T.StringType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("item_id", T.LongType(), True),
        T.StructField("click_time", T.TimestampType(), True),
    ]
)

ADD_TO_CARTS = T.StructType(
    [
        T.StructField("dt", T.StringType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("config_id", T.LongType(), True),
        T.StructField("simple_id", T.LongType(), True),
        T.StructField("occurred_at", T.TimestampType(), True),
    ]
)

PREVIOUS_ORDERS = T.StructType(
    [
        T.StructField("order_date", T.DateType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("config_id", T.LongType(), True),
    ]
)

IMPRESSIONS = T.StructType(
    [
        T.StructField("dt", T.StringType(), True),
        T.StructField("ranking_id", T.StringType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("impressions", T.ArrayType(IMPRESSION_ELEMENT, True), True),
    ]
)

# Rankings with the instant at which they were shown instead of a filing day.
TIMED_IMPRESSIONS = T.StructType(
    [
        T.StructField("shown_at", T.TimestampType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("impressions", T.ArrayType(IMPRESSION_ELEMENT, True), True),
    ]
)

ERASURE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

# Declared schema of each source table, by table name.
SOURCES: dict[str, T.StructType] = {
    "item_clicks": ITEM_CLICKS,
    "add_to_carts": ADD_TO_CARTS,
    "previous_orders": PREVIOUS_ORDERS,
    "impressions": IMPRESSIONS,
}

# Declared schema of the tables beside the four sources.
OTHERS: dict[str, T.StructType] = {"erasure_requests": ERASURE_REQUESTS, "timed_impressions": TIMED_IMPRESSIONS}

# Columns each source declares as never null (checked, not enforced).
DECLARED_NOT_NULL: dict[str, list[str]] = {
    "item_clicks": ["dt", "customer_id", "item_id"],
    "add_to_carts": ["dt", "customer_id", "config_id"],
    "previous_orders": ["customer_id", "config_id"],
    "impressions": ["dt", "customer_id"],
}

TRAINING_EXAMPLE = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("item_id", T.LongType(), True),
        T.StructField("is_order", T.BooleanType(), True),
        T.StructField("actions", T.ArrayType(T.LongType(), True), True),
        T.StructField("action_types", T.ArrayType(T.IntegerType(), True), True),
    ]
)

TRAINING_COLUMNS = [f.name for f in TRAINING_EXAMPLE.fields]
