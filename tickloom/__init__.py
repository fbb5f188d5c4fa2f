"""Market-data analytics on Spark: exchange messages to trades, trades to candles, candles to indicators."""

__version__ = "0.1.0"
