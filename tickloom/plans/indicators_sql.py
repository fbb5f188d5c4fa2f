"""DuckDB SQL reference queries for the indicator jobs."""

from tickloom.plans.common_sql import (
    BY_TIME,
    HOURLY_CANDLES,
    STORED_CANDLES,
    zero_seeded_ema,
    with_indicators,
    with_price_changes,
)

_COMPUTED = with_indicators(STORED_CANDLES)

INDICATORS_LATEST = f"""
SELECT symbol, time_frame, time, n AS candle_count, nullif(atr_14, 0) AS atr_14, rsi_14,
    nullif(ema_14, 0) AS ema_14, nullif(sma_14, 0) AS sma_14, nullif(macd, 0) AS macd
FROM {_COMPUTED} QUALIFY row_number() OVER ({BY_TIME} DESC) = 1
"""

INDICATOR_POINT_QUERY = f"""
WITH requests(symbol, time_frame, periods, fast, slow) AS (
    VALUES ('BTC/USD', 3600, 14, 12, 26), ('BTC/USD', 60, 7, 5, 35), ('BTC/USD', 86400, 50, 8, 21),
        ('btc/usd', 3600, 14, 12, 26)
), series AS (
    SELECT symbol, time_frame, count(*) AS n, list(close ORDER BY time) AS closes,
        list(true_range ORDER BY time DESC) AS ranges,
        list(gain ORDER BY time DESC) AS gains, list(loss ORDER BY time DESC) AS losses
    FROM {with_price_changes(STORED_CANDLES)} GROUP BY ALL
), asked AS (
    SELECT *, list_sum(gains[:periods + 1]) AS gained, list_sum(losses[:periods + 1]) AS lost
    FROM requests LEFT JOIN series USING (symbol, time_frame)
)
SELECT symbol, time_frame, periods, fast, slow, coalesce(n, 0) AS candle_count,
    CASE WHEN n > periods + 1 THEN nullif(list_avg(ranges[:periods + 1]), 0) END AS atr,
    CASE WHEN n > periods + 1 THEN if(lost = 0, 100, 100 * gained / (gained + lost)) END AS rsi,
    CASE WHEN n > periods THEN nullif(list_avg(closes[-periods:]), 0) END AS sma,
    CASE WHEN n > periods THEN nullif({zero_seeded_ema("periods", "periods")}, 0) END AS ema,
    CASE WHEN n > slow THEN nullif({zero_seeded_ema("fast", "slow")} - {zero_seeded_ema("slow", "slow")}, 0) END AS macd
FROM asked
"""

ATR_SERIES = f"SELECT symbol, time_frame, time, prev_close, true_range, nullif(atr_14, 0) AS atr_14 FROM {_COMPUTED}"

RSI_SERIES = (
    f"SELECT symbol, time_frame, time, avg_gain, avg_loss, rsi_14 FROM {_COMPUTED}"
)

SMA_SERIES = f"SELECT symbol, time_frame, time, close, nullif(sma_14, 0) AS sma_14 FROM {_COMPUTED}"

EMA_SERIES = f"""
SELECT symbol, time_frame, time, nullif(ema_14, 0) AS ema_14,
    nullif(ema_14, 0) / (1 - pow(13 / 15, 14)) AS ema_14_normalized
FROM {_COMPUTED}
"""

MACD_SERIES = f"""
SELECT symbol, time_frame, time,
    CASE WHEN n >= 27 THEN {zero_seeded_ema(12, 26)} END AS fast_ema,
    CASE WHEN n >= 27 THEN {zero_seeded_ema(26, 26)} END AS slow_ema,
    nullif(macd, 0) AS macd,
    CASE WHEN n >= 27 THEN nullif((2 / 13 - 2 / 27) * closes[1], 0) END AS macd_oldest
FROM {_COMPUTED}
"""

INDICATOR_PERIOD_SWEEP = f"""
WITH histories AS (
    SELECT *, list(close) OVER w AS closes, list(true_range) OVER w AS ranges,
        list(gain) OVER w AS gains, list(loss) OVER w AS losses
    FROM {with_price_changes(HOURLY_CANDLES)} WINDOW w AS ({BY_TIME} ROWS 200 PRECEDING)
), settings AS (
    SELECT *, list_sum(gains[-periods - 1:]) AS gained, list_sum(losses[-periods - 1:]) AS lost
    FROM (SELECT *, unnest([5, 14, 50, 200]) AS periods FROM histories) WHERE n > periods
)
SELECT symbol, periods, time,
    CASE WHEN n > periods + 1 THEN nullif(list_avg(ranges[-periods - 1:]), 0) END AS atr,
    CASE WHEN n = periods + 1 THEN NULL WHEN lost = 0 THEN 100 ELSE 100 * gained / (gained + lost) END AS rsi,
    nullif(list_avg(closes[-periods:]), 0) AS sma,
    nullif({zero_seeded_ema("periods", "periods")}, 0) AS ema
FROM settings
"""

INDICATOR_SKIP_REASONS = f"""
SELECT symbol, time_frame,
    CASE WHEN n < 27 THEN 'short_history'
        WHEN atr_14 = 0 THEN 'zero_atr'
        WHEN avg_gain = 0 AND avg_loss > 0 THEN 'zero_rsi'
        WHEN 0 IN (sma_14, ema_14, macd) THEN 'zero_average'
        ELSE 'written' END AS outcome,
    count(*) AS candle_count, min(time) AS first_time, max(time) AS last_time
FROM {_COMPUTED} GROUP BY ALL
"""


def _recursive_average(column: str, periods: int) -> str:
    ema_step = f"lambda average, item: average + 2 / {periods + 1} * (item - average)"
    return f"list_reduce(list({column}) OVER ({BY_TIME}), {ema_step})"


EMA_MACD_FULL_HISTORY = f"""
SELECT *, round(ema_12 - ema_26, 10) AS macd, round({_recursive_average("ema_12 - ema_26", 9)}, 10) AS macd_signal
FROM (
    SELECT symbol, time_frame, time, {_recursive_average("close", 12)} AS ema_12,
        {_recursive_average("close", 14)} AS ema_14, {_recursive_average("close", 26)} AS ema_26
    FROM {STORED_CANDLES}
)
"""


def _wilder_average(list_column: str) -> str:
    seeded_values = f"list_prepend(list_avg({list_column}[2:15]), {list_column}[16:])"
    return f"list_reduce({seeded_values}, lambda smoothed, item: (13 * smoothed + item) / 14)"


SMOOTHED_ATR_RSI = f"""
SELECT *, CASE WHEN avg_loss = 0 THEN 100 ELSE 100 * avg_gain / (avg_gain + avg_loss) END AS rsi
FROM (
    SELECT symbol, time_frame, time,
        {_wilder_average("ranges")} AS atr, {_wilder_average("gains")} AS avg_gain, {_wilder_average("losses")} AS avg_loss
    FROM (
        SELECT *, list(true_range) OVER w AS ranges, list(gain) OVER w AS gains, list(loss) OVER w AS losses
        FROM {with_price_changes(STORED_CANDLES)} WINDOW w AS ({BY_TIME})
    ) WHERE n >= 15
)
"""

MULTI_FRAME_FEATURES = f"""
WITH rated AS (
    SELECT symbol, time_frame, time, close, rsi_14, time + to_seconds(time_frame) AS ends FROM {_COMPUTED}
)
SELECT base.symbol, base.time, base.close, base.rsi_14 AS rsi_1m, hourly.rsi_14 AS rsi_1h,
    four_hourly.rsi_14 AS rsi_4h, daily.rsi_14 AS rsi_1d
FROM (SELECT * FROM rated WHERE time_frame = 60) AS base
ASOF LEFT JOIN (SELECT * FROM rated WHERE time_frame = 3600) AS hourly
    ON base.symbol = hourly.symbol AND base.ends >= hourly.ends
ASOF LEFT JOIN (SELECT * FROM rated WHERE time_frame = 14400) AS four_hourly
    ON base.symbol = four_hourly.symbol AND base.ends >= four_hourly.ends
ASOF LEFT JOIN (SELECT * FROM rated WHERE time_frame = 86400) AS daily
    ON base.symbol = daily.symbol AND base.ends >= daily.ends
"""

SMA_CROSSOVERS = f"""
SELECT symbol, time_frame, time, direction, close, sma_14
FROM (
    SELECT *, CASE WHEN close > sma_14 THEN 'up' ELSE 'down' END AS direction
    FROM {_COMPUTED} WHERE abs(close - sma_14) > 1e-9 * abs(close)
) QUALIFY direction != lag(direction) OVER ({BY_TIME})
"""

RSI_EXTREME_EPISODES = f"""
WITH zoned AS (
    SELECT *, n = count(*) OVER (PARTITION BY symbol, time_frame) AS is_newest,
        CASE WHEN round(rsi_14, 6) >= 70 THEN 'overbought' WHEN round(rsi_14, 6) <= 30 THEN 'oversold' END AS zone
    FROM {_COMPUTED}
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY symbol, time_frame, zone ORDER BY time) AS run
    FROM zoned WHERE zone IS NOT NULL
)
SELECT symbol, time_frame, min(time) AS start_time, max(time) AS end_time, zone, count(*) AS candle_count,
    CASE WHEN zone = 'overbought' THEN max(rsi_14) ELSE min(rsi_14) END AS extreme_rsi,
    bool_or(is_newest) AS is_ongoing
FROM runs GROUP BY symbol, time_frame, zone, run
"""

VOLATILITY_SCREENER = f"""
WITH day_ends AS (
    SELECT time::DATE AS day, symbol, close, atr_14, 100 * atr_14 / close AS atr_pct
    FROM {with_indicators(HOURLY_CANDLES)}
    QUALIFY row_number() OVER (PARTITION BY symbol, time::DATE ORDER BY time DESC) = 1
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY round(atr_pct, 6) DESC, symbol))::INT AS place,
    symbol, close, atr_14, atr_pct
FROM day_ends WHERE atr_14 > 0 AND close > 0 QUALIFY place <= 10
"""

LEAD_PRODUCT_BETA = f"""
WITH candles AS (SELECT * FROM {HOURLY_CANDLES} WHERE close > 0), moves AS (
    SELECT later.symbol, later.time, ln(later.close / earlier.close) AS change
    FROM candles AS later JOIN candles AS earlier
        ON later.symbol = earlier.symbol AND later.time = earlier.time + INTERVAL 3600 SECONDS
), fitted AS (
    SELECT own.symbol, count(*) AS pair_count, regr_slope(own.change, led.change) AS slope,
        corr(own.change, led.change) AS pearson,
        count(*) >= 14 AND count(DISTINCT own.change) > 1 AND count(DISTINCT led.change) > 1 AS measurable
    FROM moves AS own JOIN moves AS led ON led.symbol = 'BTC/USD' AND led.time = own.time GROUP BY own.symbol
)
SELECT symbol, pair_count, CASE WHEN measurable THEN slope END AS beta,
    CASE WHEN measurable THEN pearson END AS correlation
FROM fitted
"""
