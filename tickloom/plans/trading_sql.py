"""DuckDB SQL reference queries for the signal, fill and position jobs."""

from tickloom.plans.common_sql import (
    HOURLY_CANDLES,
    STORED_CANDLES,
    VALID_TRADES,
    with_utc_time,
    with_indicators,
)

_SIGNALS = f"""(
    SELECT * FROM {with_utc_time("signal_inserts")}
    QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY insert_seq) = 1
)"""

_FILLS = f"""(
    SELECT * FROM (
        SELECT * REPLACE (lower(trim(side, ' ')) AS side) FROM {with_utc_time("execution_inserts")}
        QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY insert_seq) = 1
    ) WHERE isfinite(fill_px) AND isfinite(fill_qty) AND isfinite(fee_usd) AND fill_qty > 0 AND side IN ('buy', 'sell')
)"""


def _last_prices(condition: str) -> str:
    return f"""(
        SELECT *, make_timestamp(timestamp_ms * 1000) AS traded_at FROM {VALID_TRADES} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY product_id, timestamp_ms ORDER BY arrival_seq DESC) = 1
    )"""


ANCHOR_DROP_SIGNALS = f"""
WITH RECURSIVE closes AS MATERIALIZED (
    SELECT symbol, time, close, row_number() OVER (PARTITION BY symbol ORDER BY time) AS n
    FROM {HOURLY_CANDLES} WHERE close > 0
), walk AS (
    SELECT symbol, n, time, close, close AS anchor_px, 0::DOUBLE AS drop_pct, close AS next_anchor
    FROM closes WHERE n = 1
    UNION ALL
    SELECT candle.symbol, candle.n, candle.time, candle.close, walk.next_anchor,
        100 * (walk.next_anchor - candle.close) / walk.next_anchor AS fall,
        CASE WHEN round(fall, 6) >= 3 THEN candle.close ELSE greatest(walk.next_anchor, candle.close) END
    FROM walk JOIN closes AS candle ON candle.symbol = walk.symbol AND candle.n = walk.n + 1
)
SELECT symbol, time + INTERVAL 3600 SECONDS AS time, anchor_px, close AS intended_price,
    drop_pct AS drop_from_anchor_pct, row_number() OVER (PARTITION BY symbol ORDER BY n) AS signal_number
FROM walk WHERE round(drop_pct, 6) >= 3
"""

SIGNAL_ATR_AUDIT = f"""
SELECT signal_id, signal.symbol, candle.time AS candle_time, nullif(candle.atr_14, 0) AS atr_14,
    CASE WHEN isfinite(atr_at_signal) THEN atr_at_signal / nullif(candle.atr_14, 0) END AS atr_ratio,
    coalesce(candle.time + INTERVAL 7200 SECONDS <= signal.time, true) AS is_stale
FROM {_SIGNALS} AS signal ASOF LEFT JOIN {with_indicators(HOURLY_CANDLES)} AS candle
    ON signal.symbol = candle.symbol AND signal.time >= candle.time + INTERVAL 3600 SECONDS
"""

SIGNAL_FORWARD_RETURNS = f"""
SELECT signal_id, horizon_seconds, symbol, type, config_version,
    CASE WHEN traded_at > time THEN price END AS later_price,
    CASE WHEN isfinite(intended_price) AND intended_price > 0 THEN later_price / intended_price END AS growth
FROM (SELECT *, unnest([3600, 14400, 86400]) AS horizon_seconds FROM {_SIGNALS}) AS signal
ASOF LEFT JOIN {_last_prices("true")} AS market
    ON symbol = product_id AND time + to_seconds(horizon_seconds) >= traded_at
"""

SIGNAL_FILL_STREAM_MATCH = f"""
SELECT signal_id, signal.symbol, signal.time, count(exec_id) AS fill_count,
    coalesce(sum(fill_px * fill_qty), 0) AS filled_notional, min(fill.time) AS first_fill_time
FROM {_SIGNALS} AS signal LEFT JOIN {_FILLS} AS fill
    ON fill.symbol = signal.symbol AND fill.time BETWEEN signal.time AND signal.time + INTERVAL 300 SECONDS
GROUP BY ALL
"""

ORDER_FILL_SUMMARY = f"""
SELECT order_id, symbol, side, count(*) AS fill_count, min(time) AS first_time, max(time) AS last_time,
    sum(fill_qty) AS filled_qty, sum(fill_px * fill_qty) AS notional,
    sum(fill_px * fill_qty) / sum(fill_qty) AS avg_px, sum(fee_usd) AS fee_usd
FROM {_FILLS} GROUP BY ALL
"""

EXECUTION_SLIPPAGE = f"""
SELECT exec_id, symbol, side, fill_px, price AS market_px, timestamp_ms AS market_ms,
    CASE side WHEN 'buy' THEN 1 ELSE -1 END * 10000 * (fill_px - price) / price AS slippage_bps
FROM {_FILLS} AS fill ASOF LEFT JOIN {_last_prices("price > 0")} AS market ON symbol = product_id AND time >= traded_at
"""

POSITIONS_FROM_EXECUTIONS = f"""
WITH RECURSIVE fills AS MATERIALIZED (
    SELECT *, side = 'buy' AS buys, row_number() OVER (PARTITION BY symbol ORDER BY time, insert_seq) AS n
    FROM {_FILLS}
), ledger AS (
    SELECT symbol, 0::BIGINT AS n, NULL::DATE AS date, 0::DOUBLE AS qty, 0::DOUBLE AS avg_cost,
        0::DOUBLE AS cash_usd, NULL::DOUBLE AS last_buy_px
    FROM fills WHERE n = 1
    UNION ALL
    SELECT fills.symbol, fills.n, time::DATE,
        CASE WHEN buys THEN qty + fill_qty ELSE greatest(qty - fill_qty, 0) END,
        CASE WHEN buys THEN (qty * avg_cost + fill_qty * fill_px) / (qty + fill_qty) ELSE avg_cost END,
        cash_usd + CASE WHEN buys THEN -1 ELSE 1 END * fill_qty * fill_px - fee_usd,
        CASE WHEN buys THEN fill_px ELSE last_buy_px END
    FROM ledger JOIN fills ON fills.symbol = ledger.symbol AND fills.n = ledger.n + 1
)
SELECT symbol, date, round(qty, 8) AS qty, avg_cost, round(cash_usd, 8) AS cash_usd, last_buy_px
FROM ledger WHERE n > 0 QUALIFY n = max(n) OVER (PARTITION BY symbol, date)
"""

POSITIONS_MARK_TO_MARKET = f"""
WITH positions AS (
    SELECT * FROM position_inserts
    WHERE isfinite(btc_qty) AND isfinite(avg_cost) AND isfinite(cash_usd) AND isfinite(last_dca_anchor_px)
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY insert_seq DESC) = 1
), valued AS (
    SELECT date, close AS mark_px, cash_usd + btc_qty * close AS equity_usd,
        btc_qty * (close - avg_cost) AS unrealized_usd
    FROM positions
    ASOF LEFT JOIN (SELECT * FROM {STORED_CANDLES} WHERE symbol = 'BTC/USD' AND time_frame = 86400) AS candle
        ON (date + 1)::TIMESTAMP > candle.time
)
SELECT *, max(equity_usd) OVER (ORDER BY date) AS peak_equity_usd, peak_equity_usd - equity_usd AS drawdown_usd
FROM valued
"""

# FIFO lot matching: each recursive step exhausts a buy lot or a sell, or skips an uncovered sell.
REALIZED_GAINS_BY_LOT = f"""
WITH RECURSIVE fills AS MATERIALIZED (
    SELECT *, fill_qty::VARCHAR::DECIMAL(36, 8) AS size,
        row_number() OVER (PARTITION BY symbol ORDER BY time, insert_seq) AS turn,
        row_number() OVER (PARTITION BY symbol, side ORDER BY time, insert_seq) AS n
    FROM {_FILLS} WHERE size > 0
), buys AS (SELECT * FROM fills WHERE side = 'buy'), sells AS (SELECT * FROM fills WHERE side = 'sell'), steps AS (
    SELECT DISTINCT symbol, 1::BIGINT AS buy_n, 1::BIGINT AS sell_n, 0::DECIMAL(36, 8) AS of_buy,
        0::DECIMAL(36, 8) AS of_sell
    FROM fills
    UNION ALL
    SELECT symbol, buy_n + ends_buy::INT, sell_n + ends_sell::INT,
        if(ends_buy, 0, of_buy + taken), if(ends_sell, 0, of_sell + taken)
    FROM (
        SELECT steps.*, if(buys.turn < sells.turn, least(buys.size - of_buy, sells.size - of_sell), 0) AS taken,
            of_buy + taken = buys.size AS ends_buy, taken = 0 OR of_sell + taken = sells.size AS ends_sell
        FROM steps JOIN buys ON buys.symbol = steps.symbol AND buys.n = buy_n
            JOIN sells ON sells.symbol = steps.symbol AND sells.n = sell_n
    )
), shared AS (
    SELECT steps.symbol, sells.exec_id AS sell_exec_id, buys.exec_id AS buy_exec_id, sells.time AS sold_at,
        buys.time AS bought_at, least(buys.size - of_buy, sells.size - of_sell)::DOUBLE AS qty,
        sells.fill_px AS sell_px, buys.fill_px AS buy_px,
        buys.fee_usd * qty / buys.size + sells.fee_usd * qty / sells.size AS fee_usd
    FROM steps JOIN buys ON buys.symbol = steps.symbol AND buys.n = buy_n
        JOIN sells ON sells.symbol = steps.symbol AND sells.n = sell_n
    WHERE buys.turn < sells.turn
)
SELECT *, qty * (sell_px - buy_px) - fee_usd AS gain_usd FROM shared
"""

STRATEGY_BACKTEST = f"""
WITH RECURSIVE candles AS MATERIALIZED (
    SELECT symbol, time, open, close, row_number() OVER (PARTITION BY symbol ORDER BY time) AS n
    FROM {HOURLY_CANDLES} WHERE open > 0 AND close > 0
), walk AS (
    SELECT symbol, unnest([1, 3, 5]) AS threshold_pct, n, time, close, 0::BIGINT AS fill_count, 0::DOUBLE AS fees_usd,
        0::DOUBLE AS qty, NULL::DOUBLE AS avg_cost, 1000::DOUBLE AS cash_usd, NULL::DOUBLE AS last_buy
    FROM candles WHERE n = 1
    UNION ALL
    SELECT symbol, threshold_pct, n, time, close, fill_count + (sells OR buys)::INT, fees_usd + abs(paid) * 0.0025,
        if(sells, 0, qty + paid / open),
        CASE WHEN buys THEN (qty * coalesce(avg_cost, 0) + paid) / (qty + paid / open) WHEN NOT sells THEN avg_cost END,
        cash_usd - paid - abs(paid) * 0.0025, if(buys, open, last_buy)
    FROM (
        SELECT candles.*, walk.* EXCLUDE (symbol, n, time, close),
            qty > 0 AND round(100 * (walk.close - avg_cost) / avg_cost, 6) >= threshold_pct AS sells,
            NOT sells AND cash_usd >= 100.25
                AND (qty = 0 OR round(100 * (last_buy - walk.close) / last_buy, 6) >= threshold_pct) AS buys,
            CASE WHEN sells THEN -qty * open WHEN buys THEN 100 ELSE 0 END AS paid
        FROM walk JOIN candles ON candles.symbol = walk.symbol AND candles.n = walk.n + 1
    )
)
SELECT symbol, threshold_pct, time::DATE AS date, fill_count, fees_usd, qty, avg_cost, cash_usd,
    cash_usd + qty * close AS equity_usd
FROM walk QUALIFY n = max(n) OVER (PARTITION BY symbol, threshold_pct, time::DATE)
"""
