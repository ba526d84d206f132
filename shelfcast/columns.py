"""Column names shared across modules."""

BLOCK = "date_block_num"
SHOP = "shop_id"
ITEM = "item_id"
PAIR = [SHOP, ITEM]
PAIR_MONTH = [BLOCK, SHOP, ITEM]

SALE_DATE = "sale_date"
DAILY_PRICE = "item_price"
DAILY_UNITS = "item_cnt_day"
LOADED_AT = "loaded_at"
SALES_NUMBERS = [BLOCK, SHOP, ITEM, DAILY_PRICE, DAILY_UNITS]

REQUEST_ID = "id"
REQUEST_COLUMNS = [REQUEST_ID, SHOP, ITEM]

UNITS = "item_cnt_month"
PRICE = "price_mean"

LABEL = "y"
FORECAST = "yhat"
SPLIT = "split"

# Model features and their data types, in feature table column order.
FEATURE_TYPES = {
    "date_block_num": "int",
    "month": "int",
    "year": "int",
    "month_sin": "double",
    "month_cos": "double",
    "shop_id": "bigint",
    "item_id": "bigint",
    "global_mean": "double",
    "global_sum": "double",
    "global_pairs": "double",
    "item_mean": "double",
    "item_shops": "double",
    "shop_mean": "double",
    "shop_items": "double",
    "log_price_last": "double",
    "item_log_price_mean": "double",
    "price_gap_item": "double",
    "price_missing_last": "int",
    "cnt_lag_1": "double",
    "cnt_lag_2": "double",
    "cnt_lag_3": "double",
    "cnt_lag_4": "double",
    "cnt_lag_5": "double",
    "cnt_lag_6": "double",
    "cnt_lag_12": "double",
    "sum_3": "double",
    "mean_3": "double",
    "std_3": "double",
    "max_3": "double",
    "nz_3": "int",
    "sum_6": "double",
    "mean_6": "double",
    "std_6": "double",
    "max_6": "double",
    "nz_6": "int",
    "rate_6": "double",
    "mean_nonzero_6": "double",
    "interval_6": "double",
    "active_1": "int",
    "dead_6": "int",
    "recency": "int",
    "trend_1_3": "double",
    "trend_1_12": "double",
    "ratio_1_12": "double",
    "sold_cum_lag1": "int",
    "log_sales_cum_lag1": "double",
    "never_sold_before": "int",
}
FEATURE_COLUMNS = list(FEATURE_TYPES)
