"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

BARS = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
    T.StructField("Ticker", T.StringType()),
])
BAR_COLUMNS = [f.name for f in BARS.fields]
PRICE_COLUMNS = ["Close", "High", "Low", "Open"]

BAR_FEED = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
])

DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_from", T.DateType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("calendar", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("active", T.BooleanType()),
])

CROSS_SPECS = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("left_ticker", T.StringType()),
    T.StructField("right_ticker", T.StringType()),
    T.StructField("window_rows", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("enabled", T.BooleanType()),
])

_VEC = T.ArrayType(T.DoubleType())
_MAT = T.ArrayType(_VEC)
REGIME_MODELS = T.StructType([
    T.StructField("model_key", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("trained_through", T.DateType()),
    T.StructField("n_states", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("center", _VEC),
    T.StructField("scale", _VEC),
    T.StructField("start_prob", _VEC),
    T.StructField("transition", _MAT),
    T.StructField("means", _MAT),
    T.StructField("covariances", T.ArrayType(_MAT)),
    T.StructField("state_rank", T.ArrayType(T.IntegerType())),
])
MODEL_COLUMNS = [f.name for f in REGIME_MODELS.fields]

# The ten regime-model features, in model order.
MODEL_FEATURES = [
    "return_5d", "return_21d", "volatility_10d", "volatility_30d", "rsi",
    "macd", "sp500_vix_corr", "sp500_gold_corr", "vix_high", "us10y_change",
]

# The eleven market series of the default universe.
MARKET_SERIES = [
    "SP500", "NASDAQ", "DOW", "CAC40", "NIKKEI", "EUROSTOXX",
    "VIX", "GOLD", "OIL", "US10Y", "DOLLAR",
]

# Columns that build_features adds to the bars, in output order.
FEATURE_COLUMNS = [
    "day_of_week", "month", "quarter",
    "return", "log_return", "return_5d", "return_21d", "cum_return",
    "volatility_10d", "volatility_30d",
    "sma_20", "sma_50", "sma_200",
    "ema_20", "ema_50",
    "rsi", "macd", "macd_signal",
    "bollinger_upper", "bollinger_lower",
    "sp500_vix_corr", "sp500_gold_corr", "sp500_oil_corr",
    "gold_dollar_spread", "gold_oil_ratio", "vix_high", "us10y_change",
    "target_1d", "target_5d", "target_21d",
    "target_volatility_5d", "target_volatility_21d",
    "evolution_1d", "evolution_5d", "evolution_21d",
]
PER_TICKER_FEATURES = FEATURE_COLUMNS[:20]
CROSS_COLUMNS = FEATURE_COLUMNS[20:27]
LABEL_COLUMNS = FEATURE_COLUMNS[27:]
