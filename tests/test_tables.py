"""Tests for table upsert and append semantics, on-disk layout, and recovery from interrupted writes."""

import math
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.by_hand import make_candle_series
from tests.jobs import assert_matches_sql, job_name
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_dataframe,
    run_sql,
    to_sorted_tuples,
)
from tickloom.plans import ingest, trading, warehouse, warehouse_sql
from tickloom.schemas import CANDLE_INSERT, DAY
from tickloom.sources.layouts import Parts
from tickloom.sources.tables import Table, WriteResult
from tickloom.sources.warehouse import TABLES, Warehouse

JANUARY, FEBRUARY = 0, 31 * DAY


@pytest.fixture
def store(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "o'dd place"))


@pytest.fixture
def load(spark):
    def make_candle_inserts(*rows: tuple):
        """Build a DataFrame of daily candle inserts from (start, close, insert_seq) tuples."""
        inserts = [
            {
                **make_candle_series([close], frame=DAY, start=start)[0],
                "insert_seq": seq,
            }
            for start, close, seq in rows
        ]
        return make_dataframe(spark, CANDLE_INSERT, inserts)

    return make_candle_inserts


def closes(store: Warehouse) -> list[float]:
    return [
        close for _, close in to_sorted_tuples(store.candles.read(), "time", "close")
    ]


def test_upsert_keeps_highest_insert_seq_regardless_of_load_order(store, load):
    store.load_candles(load((JANUARY, 1, 5), (JANUARY, 2, 4), (FEBRUARY, 3, 6)))
    store.load_candles(load((JANUARY, 4, 1), (FEBRUARY, 5, 7), (FEBRUARY, math.nan, 8)))
    assert closes(store) == [1, 5]


def test_rejected_candles_are_quarantined_once(spark, store, load):
    invalid_candles = load((JANUARY, math.inf, 1), (JANUARY, 1, None))
    store.load_candles(invalid_candles)
    store.load_candles(invalid_candles)
    assert closes(store) == []
    quarantine = spark.read.parquet(f"{store.folder.path}/quarantine/candles")
    assert to_sorted_tuples(quarantine, "reason") == [("incomplete",), ("non_finite",)]


def test_only_partitions_with_changed_rows_are_rewritten(store, load):
    store.load_candles(load((JANUARY, 1, 1), (FEBRUARY, 2, 2), (FEBRUARY + DAY, 3, 3)))
    january_files = list_data_files(
        f"{store.candles.folder.path}/time_frame=86400/yyyymm=197001"
    )
    result = store.load_candles(
        load((JANUARY, 1, 1), (JANUARY + DAY, 9, 4), (FEBRUARY, 7, 5))
    )
    assert result == WriteResult(added=1, replaced=1)
    assert closes(store) == [1, 9, 7, 3]
    assert january_files and january_files < list_data_files(store.candles.folder.path)


@pytest.mark.parametrize("time_frame", [60, 3600])
def test_single_row_update_rewrites_only_one_file(spark, store, time_frame):
    candles = [
        make_candle_series([1], f"S{i}", time_frame, start=day * DAY)[0]
        for i in range(30)
        for day in range(31)
    ]
    store.load_candles(make_dataframe(spark, CANDLE_INSERT, candles))
    files_before = list_data_files(store.candles.folder.path)
    update = make_dataframe(
        spark, CANDLE_INSERT, [candles[0] | {"close": 2.0, "insert_seq": 1}]
    )
    assert store.load_candles(update) == WriteResult(replaced=1)
    assert (
        len(files_before - list_data_files(store.candles.folder.path))
        == 1
        <= len(files_before) / 4
    )


def test_warehouse_subpartitioning_is_fixed_at_creation(spark, tmp_path):
    Warehouse(spark, str(tmp_path), parts=Parts(days=1, buckets=64))
    assert Warehouse(spark, str(tmp_path)).parts == Parts(days=1, buckets=64)
    with pytest.raises(ValueError, match="was created with"):
        Warehouse(spark, str(tmp_path), parts=Parts())


def test_current_indicators_for_one_series_with_custom_periods(spark, store):
    store.load_candles(
        make_dataframe(
            spark,
            CANDLE_INSERT,
            make_candle_series([500, 10, 40, 30, 32], "O'X", spread=0.0)
            + make_candle_series([7] * 9),
        )
    )
    row = store.current_indicators("O'X", 60, periods=2, fast=2, slow=3)
    macd = (32 * 2 / 3 + 30 * 2 / 9 + 40 * 2 / 27) - (32 / 2 + 30 / 4 + 40 / 8)
    assert row[5:] == pytest.approx(
        (5, 14, 100 * 32 / 42, 31, 32 * 2 / 3 + 30 * 2 / 9, macd)
    )
    assert store.current_indicators("o'x", 60) == (
        "o'x",
        60,
        14,
        12,
        26,
        0,
        *[None] * 5,
    )


def test_computed_candle_is_overwritten_only_by_newer_inserts(store, load):
    store.load_candles(load((JANUARY, 1, 5)))
    store.store_candles(load((JANUARY, 2, None)), DAY)
    store.load_candles(load((JANUARY, 1, 5)))
    assert closes(store) == [2]
    store.load_candles(load((JANUARY, 3, 6)))
    assert closes(store) == [3]


def test_deleting_all_rows_in_partition_empties_it(spark, store, load):
    store.load_candles(load((JANUARY, 1, 1), (FEBRUARY, 2, 2)))
    result = store.candles.upsert(
        load((JANUARY, 1, 1), (JANUARY + DAY, 1, 3)), delete_when=lit(True)
    )
    assert result == WriteResult(deleted=1)
    assert closes(store) == [2]
    assert to_sorted_tuples(spark.table(store.candles.catalog_name), "close") == [(2,)]


def test_interrupted_partition_swap_is_recovered(store, load, monkeypatch):
    store.load_candles(load((JANUARY, 1, 1), (JANUARY + DAY, 2, 2)))

    def failing_swap(table, pending):
        for path in list_data_files(table.folder.path):
            path.unlink()
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Table, "_swap_in", failing_swap)
        store.load_candles(load((JANUARY, 3, 3)))
    store.load_candles(load((JANUARY, 3, 3)))
    assert closes(store) == [3, 2]
    store.load_candles(load((JANUARY, 4, 4)))
    store.load_candles(load((FEBRUARY, 5, 5)))
    assert closes(store) == [4, 2, 5]


def test_uncommitted_files_from_killed_write_are_ignored(store, load):
    store.load_candles(load((JANUARY, 1, 1)))
    [data_file] = list_data_files(store.candles.folder.path)
    table_root = data_file.parents[3]
    uncommitted_dir = (
        table_root
        / "_temporary/0/task_20250101_0001_m_000000"
        / data_file.parent.relative_to(table_root)
    )
    uncommitted_dir.mkdir(parents=True)
    shutil.copy(data_file, uncommitted_dir / "part-00000-killed.parquet")
    store.load_candles(load((FEBRUARY, 2, 2)))
    assert closes(store) == [1, 2]


def test_compaction_merges_small_files_and_preserves_rows(store, load):
    for day in range(3):
        store.load_candles(load((day * DAY, day, day)))
    store.load_candles(load((FEBRUARY, 9, 9)))
    assert [name.rpartition("/")[0] for name in store.candles.compact()] == [
        "time_frame=86400/yyyymm=197001"
    ]
    assert closes(store) == [0, 1, 2, 9]
    assert len(list_data_files(store.candles.folder.path)) == 2
    assert (
        store.candles.compact()
        == store.indicators.compact()
        == store.candles.slice(60).compact()
        == []
    )


def test_upsert_rejects_schema_mismatch(store, load):
    with pytest.raises(
        ValueError,
        match="close must be double but is string; volume must be double but is missing",
    ):
        store.candles.upsert(
            load((JANUARY, 1, 1)).withColumn("close", lit("1")).drop("volume")
        )


def test_slice_rejects_rows_from_another_time_frame(store, load):
    with pytest.raises(Exception, match="row outside of time_frame=60"):
        store.store_candles(load((JANUARY, 1, 1)), 60)


def test_tables_can_be_queried_by_catalog_name(spark, tmp_path, load):
    store = Warehouse(spark, str(tmp_path), "by_name")
    query = "SELECT time_frame, close FROM by_name.candles"
    assert spark.sql(query).collect() == []
    store.store_candles(load((JANUARY, 1, None)), DAY)
    assert spark.sql(query).collect() == [(86400, 1)]
    store.store_candles(load((JANUARY, 2, None)), DAY)
    assert spark.sql(query).collect() == [(86400, 2)]
    assert (
        spark.table(
            Warehouse(spark, str(tmp_path), "opened_later").candles.catalog_name
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, str(tmp_path / "elsewhere"), "by_name")
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, str(tmp_path), "not a name")


def test_data_files_are_partitioned_by_month_and_sorted(spark, sample_dir, tmp_path):
    warehouse.warehouse_bootstrap(spark, str(sample_dir), str(tmp_path))
    store = Warehouse(spark, str(tmp_path))
    store.backfill_indicators()
    assert_matches_sql(
        warehouse.indicators_table_backfill, store.indicators.read(), sample_dir
    )
    sort_columns = {
        "candles": ["symbol", "time"],
        "indicators": ["symbol", "time"],
        "signals": ["symbol", "time", "signal_id"],
        "executions": ["symbol", "time", "order_id", "exec_id"],
        "positions_daily": ["date"],
    }
    for name in TABLES:
        files = list_data_files(tmp_path / name)
        assert files
        for path in files:
            keys = pq.ParquetFile(path).read(sort_columns[name])
            assert path.parents[name in ("candles", "indicators")].name.startswith(
                "yyyymm="
            )
            assert keys == keys.sort_by(
                [(column, "ascending") for column in sort_columns[name]]
            )


@pytest.mark.parametrize(
    "job",
    [
        ingest.feed_decode_trades,
        ingest.feed_quarantine,
        ingest.trades_validation,
        ingest.trades_to_topic,
        trading.positions_from_executions,
        trading.realized_gains_by_lot,
        trading.strategy_backtest,
        warehouse.warehouse_bootstrap,
        warehouse.candles_table_upsert,
        warehouse.candles_backfill_merge,
        warehouse.executions_table_append,
        warehouse.indicators_table_backfill,
        warehouse.indicator_refresh_after_rewrites,
    ],
    ids=job_name,
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    job(spark, str(odd_dir), str(tmp_path))
    files_before = list_data_files(tmp_path)
    assert_matches_sql(job, job(spark, str(odd_dir), str(tmp_path)), odd_dir)
    assert list_data_files(tmp_path) == files_before


def test_refreshed_indicators_match_full_rebuild(spark, odd_dir, tmp_path):
    revisions = warehouse.indicator_refresh_after_rewrites(
        spark, str(odd_dir), str(tmp_path)
    )
    assert set(to_sorted_tuples(revisions, "action")) == {("upsert",), ("delete",)}
    assert_matches_sql(
        warehouse.indicators_table_backfill,
        Warehouse(spark, str(tmp_path)).indicators.read(),
        odd_dir,
    )


def test_daily_repair_fixes_truncated_time_frames_and_leaves_others_unchanged(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        daily_candles = warehouse.daily_frame_repair(spark, str(odd_dir), str(tmp_path))
        assert_matches_sql(warehouse.daily_frame_repair, daily_candles, odd_dir)
    store = Warehouse(spark, str(tmp_path))
    files_before = list_data_files(tmp_path)
    store.repair_daily_frame()
    assert list_data_files(tmp_path) == files_before
    stored = store.candles.read()
    assert_same_rows(
        stored.filter("time_frame = 86400").drop("insert_seq", "yyyymm"),
        daily_candles.drop("relabelled"),
    )
    non_daily_sql = f"SELECT * FROM ({warehouse_sql.CANDLES_TABLE_UPSERT}) WHERE time_frame NOT IN (86400, 20864)"
    assert_same_rows(
        stored.filter("time_frame != 86400"), run_sql(odd_dir, non_daily_sql)
    )
