"""Column names and Spark schemas of the coupon logs.

The logs come from an online-to-offline promotion business: users receive
coupons from merchants, online or in shops, and may later redeem them.
Dates are text ``yyyyMMdd`` as in the source exports.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header line of an online export file, in field order.
ONLINE_HEADER = "User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date"

# Our column names for the seven online fields, in file order.
ONLINE_FIELDS = ("user_id", "merchant_id", "action", "coupon_id",
                 "discount_rate", "date_received", "date")

# Offline (labelled, in-shop) log columns.
OFFLINE_FIELDS = ("user_id", "merchant_id", "coupon_id", "discount_rate",
                  "distance", "date_received", "date")

# Scoring log columns: July receipts without a use date.
SCORING_FIELDS = ("user_id", "merchant_id", "coupon_id", "discount_rate",
                  "distance", "date_received")

# Header names used by the source CSV exports, keyed by our column names.
SOURCE_NAMES = {
    "user_id": "User_id",
    "merchant_id": "Merchant_id",
    "action": "Action",
    "coupon_id": "Coupon_id",
    "discount_rate": "Discount_rate",
    "distance": "Distance",
    "date_received": "Date_received",
    "date": "Date",
}

ONLINE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("action", T.IntegerType()),
    T.StructField("coupon_id", T.StringType()),
    T.StructField("discount_rate", T.StringType()),
    T.StructField("date_received", T.StringType()),
    T.StructField("date", T.StringType()),
])

OFFLINE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("coupon_id", T.StringType()),
    T.StructField("discount_rate", T.StringType()),
    T.StructField("distance", T.StringType()),
    T.StructField("date_received", T.StringType()),
    T.StructField("date", T.StringType()),
])

SCORING_SCHEMA = T.StructType([f for f in OFFLINE_SCHEMA.fields if f.name != "date"])

# July receipts that land in numbered batches.
LANDINGS_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), *SCORING_SCHEMA.fields])

# Online activity, and coupon receipts and uses in shops, with the time at which each row landed.
ONLINE_LANDINGS_SCHEMA = T.StructType([T.StructField("landed_at", T.TimestampNTZType()), *ONLINE_SCHEMA.fields])
SHOP_LANDINGS_SCHEMA = T.StructType([
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("event", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("coupon_id", T.StringType()),
    T.StructField("date", T.StringType()),
])

# Raw export lines: one row per physical line of an online export file.
LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The merchant consumption table as handed between jobs.
MERCHANT_TABLE_SCHEMA = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("negative", T.LongType()),
    T.StructField("normal", T.LongType()),
    T.StructField("positive", T.LongType()),
])

# The three model features, in vector order.
FEATURES = ("discount_rate", "distance", "receive_weekday")

# Header of the prediction file, in the source exports' spelling.
PREDICTION_HEADER = ("User_id", "Merchant_id", "Coupon_id", "Date_received", "use_prob",
                     "prediction")
