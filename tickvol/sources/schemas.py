"""Fixed schemas of the input tables.

Readers bind columns by name against these schemas, so a file whose columns are reordered
still loads correctly and a file with a wrong type fails loudly.
"""

from pyspark.sql import types as T

BOOK_SCHEMA = T.StructType(
    [
        T.StructField("stock_id", T.IntegerType()),
        T.StructField("time_id", T.IntegerType()),
        T.StructField("seconds_in_bucket", T.IntegerType()),
        T.StructField("bid_price1", T.DoubleType()),
        T.StructField("ask_price1", T.DoubleType()),
        T.StructField("bid_price2", T.DoubleType()),
        T.StructField("ask_price2", T.DoubleType()),
        T.StructField("bid_size1", T.LongType()),
        T.StructField("ask_size1", T.LongType()),
        T.StructField("bid_size2", T.LongType()),
        T.StructField("ask_size2", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("stock_id", T.IntegerType()),
        T.StructField("time_id", T.IntegerType()),
        T.StructField("seconds_in_bucket", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)

TARGET_SCHEMA = T.StructType(
    [
        T.StructField("stock_id", T.IntegerType()),
        T.StructField("time_id", T.IntegerType()),
        T.StructField("target", T.DoubleType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("stock_id", T.IntegerType()),
        T.StructField("time_id", T.IntegerType()),
        T.StructField("row_id", T.StringType()),
    ]
)

BOOK_COLUMNS = tuple(f.name for f in BOOK_SCHEMA.fields)
TRADE_COLUMNS = tuple(f.name for f in TRADE_SCHEMA.fields)

# The nine bucket features, in the order the model consumes them.
FEATURE_COLUMNS = (
    "log_return1",
    "bas",
    "log_return2",
    "log_return_bid_price1",
    "log_return_ask_price1",
    "log_return_bid_size1",
    "log_return_ask_size1",
    "log_ask_1_div_bid_1",
    "log_ask_1_div_bid_1_size",
)

# Level-1 quote columns whose log changes run along a stock's whole history.
QUOTE_CHANGE_COLUMNS = ("bid_price1", "ask_price1", "bid_size1", "ask_size1")

SCHEMAS = {
    "book_train": BOOK_SCHEMA,
    "book_test": BOOK_SCHEMA,
    "trade_train": TRADE_SCHEMA,
    "trade_test": TRADE_SCHEMA,
    "train_targets": TARGET_SCHEMA,
    "test_requests": REQUEST_SCHEMA,
}
