"""DuckDB SQL reference queries for the models' training and evaluation examples."""

from tickloom.plans.common_sql import BY_TIME, HOURLY_CANDLES, with_indicators

_WITH_NEXT_CANDLE = f"""(
    SELECT *, lead(close) OVER w AS next_close, lead(true_range) OVER w AS next_true_range
    FROM {with_indicators(HOURLY_CANDLES)} WINDOW w AS ({BY_TIME})
)"""

_IS_TRAINING = f"row_number() OVER ({BY_TIME}) <= count(*) OVER (PARTITION BY symbol) * 4 // 5 AS is_training"

DIRECTION_EXAMPLES = f"""
SELECT symbol, time, next_close > close AS rose, rsi_14, (close - prev_close) / atr_14 AS move, {_IS_TRAINING}
FROM {_WITH_NEXT_CANDLE} WHERE atr_14 > 0 AND next_close IS NOT NULL
"""

RANGE_EXAMPLES = f"""
SELECT symbol, time, atr_14 / close AS baseline, next_true_range / close AS actual, {_IS_TRAINING}
FROM {_WITH_NEXT_CANDLE} WHERE n >= 16 AND close > 0 AND next_close IS NOT NULL
"""

REGIME_FEATURES = f"""
SELECT symbol, time, rsi_14 / 25 AS momentum, ln(atr_14 / close) AS volatility
FROM {with_indicators(HOURLY_CANDLES)} WHERE atr_14 > 0 AND close > 0
"""
