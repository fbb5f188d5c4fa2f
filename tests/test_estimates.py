"""Check that sketch-based estimates are within their stated error bounds of the exact results."""

import math

from tests.support import records, run_sql
from tickloom.plans import archive, archive_sql, ingest, ingest_sql


def index_by_key(result, key: str) -> dict:
    rows = records(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_within_rank_error(
    estimate, sorted_values: list, quantile: float, rank_error: float
) -> None:
    count = len(sorted_values)
    min_rank = math.floor((quantile - rank_error) * count)
    max_rank = math.ceil((quantile + rank_error) * count) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, count) - 1]
    )


def test_trade_size_quantiles(spark, data_dir):
    exact = index_by_key(
        run_sql(data_dir, archive_sql.SORTED_SIZES_BY_PRODUCT), "product_id"
    )
    estimates = index_by_key(
        archive.trade_size_quantiles(spark, str(data_dir)), "product_id"
    )
    assert estimates.keys() == exact.keys()
    for product, row in estimates.items():
        sizes = exact[product]["sorted"]
        assert (row["trade_count"], row["max_size"]) == (len(sizes), sizes[-1])
        assert row["p50"] <= row["p90"] <= row["p99"]
        for percentile in (50, 90, 99):
            assert_within_rank_error(
                row[f"p{percentile}"], sizes, percentile / 100, 0.002
            )


def test_topic_lag_quantiles(spark, data_dir):
    exact = index_by_key(run_sql(data_dir, ingest_sql.SORTED_LAGS_BY_DAY), "day")
    estimates = index_by_key(ingest.topic_lag_quantiles(spark, str(data_dir)), "day")
    assert estimates.keys() == exact.keys()
    for day, row in estimates.items():
        lags = exact[day]["sorted"]
        assert (row["trade_count"], row["max_lag_ms"]) == (len(lags), lags[-1])
        for percentile in (50, 95, 99):
            assert_within_rank_error(
                row[f"p{percentile}_ms"], lags, percentile / 100, 0.001
            )


def test_market_breadth(spark, data_dir):
    exact = index_by_key(run_sql(data_dir, archive_sql.EXACT_MARKET_BREADTH), "day")
    estimates = index_by_key(
        archive.market_breadth_estimate(spark, str(data_dir)), "day"
    )
    assert estimates.keys() == exact.keys()
    for day, row in estimates.items():
        assert row["trade_count"] == exact[day]["trade_count"]
        for metric in ("products", "products_7d", "minute_candles"):
            assert abs(row[metric] - exact[day][metric]) <= max(
                2, 0.05 * exact[day][metric]
            )
