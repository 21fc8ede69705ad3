"""Canonical column types shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
MONEY2 = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 6)
PCT1 = T.DecimalType(5, 1)

ORDER_KEY = ["snapshot_id", "order_id"]

# Current schema of a canonical order row (one extracted export line).
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("price", MONEY),
        T.StructField("cost", MONEY),
        T.StructField("shipping", MONEY),
        T.StructField("cod_fee", MONEY),
        T.StructField("commission", MONEY),
        T.StructField("tax", MONEY),
        T.StructField("items_summary", T.StringType()),
        T.StructField("items_json", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("salla_status", T.StringType()),
        T.StructField("order_url", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("shipping_company", T.StringType()),
        T.StructField("tracking_number", T.StringType()),
        T.StructField("discount_value", MONEY),
        T.StructField("marketing_source", T.StringType()),
        T.StructField("week_number", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("upload_date", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Current schema of a canonical collection row (one payout statement line).
COLLECTION_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("original_amount", MONEY),
        T.StructField("collection_fee", MONEY),
        T.StructField("collected_amount", MONEY),
        T.StructField("collection_date", T.DateType()),
        T.StructField("is_return", T.BooleanType()),
        T.StructField("platform", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("week_number", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("upload_date", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("transaction_ref", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
