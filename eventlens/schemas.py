"""Explicit schemas of the raw tables.

Reading with a declared schema avoids inference passes over the data and
lets the Parquet reader prune to the columns a job touches.
"""

from pyspark.sql import types as T

LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TXN_JSON = T.StructType([
    T.StructField("ingest_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

SHOP_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("stream", T.StringType()),
    T.StructField("line", T.StringType()),
])

THRESHOLD_RULES = T.StructType([
    T.StructField("rule_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

USER_PROFILES = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["id", "userId", "userName", "password", "gender", "age", "phoneNumber",
                 "email", "nickName", "registerTime", "createTime", "updateTime"]
])

USER_PRODUCT_ROWS = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["user_id", "product_type", "product_id", "product_name", "product_price"]
])

CATEGORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created", T.TimestampType()),
    T.StructField("updated", T.TimestampType()),
])

PRODUCT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("category_id", T.LongType()),
    T.StructField("created", T.TimestampType()),
    T.StructField("updated", T.TimestampType()),
])

PRODUCT_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("category_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
])

ORDER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("category_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
    ]))),
    T.StructField("requested_at", T.TimestampType()),
])

DEPOSIT_BATCHES = T.StructType([
    T.StructField("clientId", T.StringType()),
    T.StructField("requestTime", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("processBatchNo", T.StringType()),
        T.StructField("depositRequests", T.ArrayType(T.StructType([
            T.StructField("userId", T.StringType()),
            T.StructField("amount", T.LongType()),
        ]))),
    ])),
])

TEXT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "log_lines": LOG_LINES,
    "txn_json": TXN_JSON,
    "shop_lines": SHOP_LINES,
    "threshold_rules": THRESHOLD_RULES,
    "user_profiles": USER_PROFILES,
    "user_product_rows": USER_PRODUCT_ROWS,
    "category": CATEGORY,
    "product": PRODUCT,
    "product_changes": PRODUCT_CHANGES,
    "order_requests": ORDER_REQUESTS,
    "deposit_batches": DEPOSIT_BATCHES,
    "text_lines": TEXT_LINES,
}
