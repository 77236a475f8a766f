"""Declared schemas of the inputs and outputs.

Inputs are read with explicit schemas (no inference): topic archives have
the columns a Kafka consumer sees, the recharge payload is declared field by
field so the JSON reader skips everything else in the record.
"""

from pyspark.sql import types as T

# Records as a topic consumer receives them (the Kafka source's columns).
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TOPIC_KEY = ["topic", "partition", "offset"]

# The six recharge payload fields the reports use. Each is read as a VARIANT
# so that a JSON string can be told apart from a number, null or object,
# while unrelated fields (such as the free-text retMsg) are never materialised.
RECHARGE_PAYLOADS = (
    "array<struct<serviceName: variant, bussinessRst: variant, chargefee: variant, "
    "requestId: variant, receiveNotifyTime: variant, provinceCode: variant>>"
)

PARSED_RECHARGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("charge_fee", T.DecimalType(18, 2)),
    T.StructField("request_id", T.StringType()),
    T.StructField("notify_time", T.StringType()),
    T.StructField("province_code", T.StringType()),
])

PROVINCE_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

WORD_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

QUEUED_NUMBERS = T.StructType([
    T.StructField("slice_id", T.LongType()),
    T.StructField("queued_at", T.TimestampType()),
    T.StructField("value", T.IntegerType()),
])

SAVED_OFFSETS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partid", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
])
