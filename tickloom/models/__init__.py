"""Models fitted on candle history with Spark ML: direction, range and market regime."""
