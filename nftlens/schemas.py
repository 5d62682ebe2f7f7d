"""Declared schemas of every table the jobs read or write.

Tables are always read with these schemas (never inferred), so a job fails
fast on a drifted file and Spark can prune columns at the scan.
"""

from pyspark.sql import types as T

S, L, I, D, TS, B, DB = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DateType(),
    T.TimestampType(),
    T.BooleanType(),
    T.DoubleType(),
)
USD = T.DecimalType(28, 8)
USD_SUM = T.DecimalType(38, 8)
ORIGINAL = T.DecimalType(38, 18)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The thirteen trade columns in their fixed order.
TRADE_FIELDS = [
    ("block_time", TS),
    ("number_of_items", L),
    ("amount_original", ORIGINAL),
    ("amount_usd", USD),
    ("token_id", S),
    ("buyer", S),
    ("market", S),
    ("trade_category", S),
    ("trade_type", S),
    ("seller", S),
    ("blockchain", S),
    ("currency_symbol", S),
    ("nft_contract_address", S),
]
TRADE_COLUMNS = [n for n, _ in TRADE_FIELDS]

NFT_TRADES = _struct(*TRADE_FIELDS, ("batch_id", S))

FEED_RESPONSES = _struct(
    ("batch_id", S), ("attempt", I), ("account", S), ("status", I), ("fetched_at", TS), ("body", S)
)

BLACKLIST = _struct(("participant", S), ("written_date", D))

API_ACCOUNTS = _struct(("address", S), ("owner", S), ("usage", L))

HOLDING_PAGES = _struct(
    ("owner_address", S), ("request_cursor", S), ("status", I), ("fetched_at", TS), ("body", S)
)

OWNER_PAGES = _struct(
    ("contract", S), ("request_cursor", S), ("status", I), ("fetched_at", TS), ("body", S)
)

WASH_PAIRS = _struct(
    ("start_date", D),
    ("end_date", D),
    ("nft_contract_address", S),
    ("token_id", S),
    ("participant1", S),
    ("participant2", S),
    ("trade_count", L),
)

WHALES = _struct(
    ("date", D),
    ("address", S),
    ("total_bought_amount", USD_SUM),
    ("total_sold_amount", USD_SUM),
    ("sold_rank", L),
    ("bought_rank", L),
)

TABLES = {
    "nft_trades": NFT_TRADES,
    "feed_responses": FEED_RESPONSES,
    "blacklist": BLACKLIST,
    "api_accounts": API_ACCOUNTS,
    "holding_pages": HOLDING_PAGES,
    "owner_pages": OWNER_PAGES,
    "past_holding_pages": HOLDING_PAGES,
    "past_owner_pages": OWNER_PAGES,
    "wash_pairs": WASH_PAIRS,
    "whales": WHALES,
}

# Keys of one element of the feed's result.rows array, in the feed's order.
FEED_ROW_KEYS = [
    "block_time",
    "block_number",
    "number_of_items",
    "amount_original",
    "amount_usd",
    "token_id",
    "buyer",
    "market",
    "trade_category",
    "trade_type",
    "seller",
    "blockchain",
    "currency_symbol",
    "nft_contract_address",
    "tx_hash",
    "platform_fee_amount_usd",
]
