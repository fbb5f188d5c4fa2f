"""Market-data analytics on Spark: run the services, run a job, or query and maintain a warehouse."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tickloom.functions import formulas
from tickloom.operators.strategy import Strategy
from tickloom.operators.versions import current_positions
from tickloom.plans import (
    archive,
    candles,
    indicators,
    ingest,
    models,
    services,
    trading,
    warehouse,
)
from tickloom.session import build_session
from tickloom.settings import (
    CandleSettings,
    ProducerSettings,
    ResizeSettings,
    load_settings,
)
from tickloom.sources.folders import Folder
from tickloom.sources.layouts import Parts
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.chain import run_pipeline
from tickloom.streaming.frames import start_services
from tickloom.streaming.producer import TradeProducer
from tickloom.streaming.resizer import TopicResizer
from tickloom.streaming.runner import await_queries
from tickloom.streaming.signal_service import run_strategy, written_at


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of ``tickloom.plans`` that take a session and a data folder, by name."""
    return {
        name: job
        for module in (
            ingest,
            services,
            archive,
            candles,
            indicators,
            warehouse,
            trading,
            models,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _setting(text: str) -> tuple[str, object]:
    """``name=value``, where the value is JSON or else plain text."""
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _load_settings(args: argparse.Namespace) -> dict[str, object]:
    return (json.loads(args.file.read_text()) if args.file else {}) | dict(
        args.settings
    )


def _parse_candle_settings(
    values: dict[str, object],
) -> tuple[CandleSettings, list[int] | None]:
    """The settings of a set of services, whose ``window_seconds`` may be one length or a list."""
    given = values.get("window_seconds")
    if not isinstance(given, list) or not given:
        return load_settings(CandleSettings, values), None
    each = [
        load_settings(CandleSettings, values | {"window_seconds": seconds})
        for seconds in given
    ]
    return each[0], given


def _open_warehouse(location: str) -> Warehouse:
    spark = build_session()
    if not Folder(spark, location).exists():
        raise ValueError(f"there is no warehouse at {location}")
    return Warehouse(spark, location)


def _producer(args: argparse.Namespace) -> None:
    """Publish the feed's trades to a topic."""
    settings = load_settings(ProducerSettings, _load_settings(args))
    await_queries(TradeProducer(build_session(), settings).start(args.interval))


def _candles(args: argparse.Namespace) -> None:
    """Fold a topic into candles and indicators, with one service per window length."""
    settings, time_frames = _parse_candle_settings(_load_settings(args))
    await_queries(
        *start_services(build_session(), settings, time_frames, args.interval)
    )


def _resize(args: argparse.Namespace) -> None:
    """Move a topic into one with another number of partitions."""
    settings = load_settings(ResizeSettings, _load_settings(args))
    await_queries(TopicResizer(build_session(), settings).start(args.interval))


def _chain(args: argparse.Namespace) -> None:
    """Run the producer and the candle services together; takes the settings of both."""
    values = _load_settings(args)
    of_producer = {
        name: values[name]
        for name in values
        if name in inspect.signature(ProducerSettings).parameters
    }
    of_candles = {
        name: values[name]
        for name in values
        if name == "topic" or name not in of_producer
    }
    settings = load_settings(ProducerSettings, of_producer), *_parse_candle_settings(
        of_candles
    )
    run_pipeline(build_session(), *settings, args.interval)


def _strategy(args: argparse.Namespace) -> None:
    """Run the strategy on a warehouse's candles and positions, and store its new signals."""
    strategy = load_settings(Strategy, _load_settings(args))
    opened = _open_warehouse(args.warehouse)
    positions = current_positions(opened.positions_daily.read())
    if (stored := opened.candles.slice(strategy.time_frame)).partitions():
        run_strategy(opened, stored.read(), written_at(), positions, strategy)
    opened.summary(["signals"]).show()


def _jobs(args: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in find_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a job on a data folder, and show or save its result."""
    job = find_jobs()[args.job]
    settings = _load_settings(args)
    try:
        inspect.signature(job).bind(None, args.data_dir, **settings)
    except TypeError as error:
        raise ValueError(f"{args.job}: {error}") from error
    result = job(build_session(), args.data_dir, **settings)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _indicators(args: argparse.Namespace) -> None:
    """Show the current indicators of one series in a warehouse."""
    request = args.symbol, args.time_frame, args.periods, args.fast, args.slow
    print(
        json.dumps(
            _open_warehouse(args.warehouse).current_indicators(*request).asDict()
        )
    )


def _warehouse(args: argparse.Namespace) -> None:
    """Create a warehouse if it is absent, maintain it and show what it holds."""
    opened = Warehouse(
        build_session(), args.warehouse, parts=args.parts and Parts(*args.parts)
    )
    if args.repair_daily_frame:
        opened.repair_daily_frame()
    if args.backfill_indicators:
        opened.backfill_indicators()
    if args.compact:
        for table in opened.tables.values():
            table.compact()
    opened.summary().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *documented: type) -> argparse.ArgumentParser:
        details = " ".join(
            inspect.getdoc(kind).replace("``", "") for kind in documented
        )
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, epilog=details
        )
        added.set_defaults(action=action)
        return added

    streams = [
        command(_producer, ProducerSettings),
        command(_candles, CandleSettings),
        command(_chain, ProducerSettings, CandleSettings),
        command(_resize, ResizeSettings),
    ]
    for stream in streams:
        stream.add_argument(
            "--interval",
            help='keep running, e.g. "10 seconds"; by default stop when caught up',
        )

    command(_jobs)
    run = command(_run)
    run.add_argument("job", choices=find_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--save", help="write the whole result as Parquet to this new path"
    )
    strategy = command(_strategy, Strategy)
    strategy.add_argument("warehouse")
    for configurable in (*streams, run, strategy):
        configurable.add_argument(
            "settings", nargs="*", type=_setting, metavar="name=value"
        )
        configurable.add_argument("--file", type=Path, help="a JSON file of settings")

    point = command(_indicators)
    point.add_argument("warehouse")
    point.add_argument("symbol")
    point.add_argument("time_frame", type=int)
    point.add_argument("--periods", type=int, default=formulas.PERIODS)
    point.add_argument("--fast", type=int, default=formulas.FAST_PERIODS)
    point.add_argument("--slow", type=int, default=formulas.SLOW_PERIODS)

    upkeep = command(_warehouse)
    upkeep.add_argument("warehouse")
    upkeep.add_argument(
        "--parts",
        nargs=2,
        type=int,
        metavar=("DAYS", "BUCKETS"),
        help="how to divide new months",
    )
    upkeep.add_argument(
        "--repair-daily-frame",
        action="store_true",
        help="relabel daily candles cut to 16 bits",
    )
    upkeep.add_argument(
        "--backfill-indicators", action="store_true", help="add missing indicator rows"
    )
    upkeep.add_argument(
        "--compact",
        action="store_true",
        help="merge small files; stop the services first",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Bad settings end it with a usage message instead of a traceback."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    parser = _build_parser()
    args, rest = parser.parse_known_args(argv)
    if rest and "settings" not in args:
        parser.error(f"unrecognized arguments: {' '.join(rest)}")
    try:
        if rest:
            args.settings = [*args.settings, *map(_setting, rest)]
        args.action(args)
    except (ValueError, argparse.ArgumentTypeError, AnalysisException) as error:
        parser.error(str(error))
