"""Service settings. Unknown, missing or out-of-range settings raise an error."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import MISSING, dataclass, fields
from typing import TypeVar

from tickloom.functions.clock import FIRST_EPOCH_MS

T = TypeVar("T")

# A backlog is processed in batches of about this many rows (a few tens of gigabytes).
ROWS_PER_STEP = 200_000_000


def load_settings(settings_cls: type[T], values: Mapping[str, object]) -> T:
    """Instantiate a settings dataclass from a mapping, such as a parsed JSON file."""
    known_fields = {field.name: field for field in fields(settings_cls)}
    if unknown := sorted(set(values) - set(known_fields)):
        raise ValueError(
            f"unknown settings: {', '.join(unknown)}; known are {', '.join(known_fields)}"
        )
    if missing := [
        name
        for name in known_fields
        if name not in values and known_fields[name].default is MISSING
    ]:
        raise ValueError(f"missing settings: {', '.join(missing)}")
    return settings_cls(**values)


def _require_count(name: str, value: object, minimum: int) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise ValueError(f"{name} must be a whole number from {minimum}, not {value!r}")


def _require_name(name: str, value: str) -> None:
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", str(value), re.ASCII):
        raise ValueError(
            f"{name} names a folder and may hold letters, digits, '_' and '-', not {value!r}"
        )


@dataclass(frozen=True)
class ProducerSettings:
    """Settings for the trade producer.

    ``source`` is the path of the captured feed, in Parquet or JSON Lines (``source_format``). ``topic`` is a
    directory or a ``kafka://`` URI, and ``work_dir`` stores the producer's checkpoints and quarantined records.
    Products come from ``product_ids``, or per producer from the table at ``subscriptions``. ``partitions`` must stay
    fixed for the lifetime of a topic, or keys would map to different partitions. A backlog is published in batches
    of about ``rows_per_step`` messages.
    """

    source: str
    topic: str
    work_dir: str
    product_ids: Sequence[str] | None = None
    subscriptions: str | None = None
    partitions: int = 16
    source_format: str = "parquet"
    rows_per_step: int = ROWS_PER_STEP

    def __post_init__(self) -> None:
        _require_count("partitions", self.partitions, 1)
        if self.source_format not in ("parquet", "json"):
            raise ValueError(
                f"source_format must be parquet or json, not {self.source_format!r}"
            )
        _require_count("rows_per_step", self.rows_per_step, 1)
        if (self.product_ids is None) == (self.subscriptions is None) or isinstance(
            self.product_ids, str
        ):
            raise ValueError(
                "give either a list of product_ids or the path of subscriptions"
            )


@dataclass(frozen=True)
class CandleSettings:
    """Settings for one candle service.

    ``topic`` is a directory or a ``kafka://`` URI. ``warehouse`` is the output location, which also stores
    checkpoints per ``consumer`` and ``window_seconds``. ``grace_seconds`` keeps a window open for late trades, and
    ``indicators`` controls whether indicator rows are written for closed candles. Trades with a timestamp before
    ``earliest_ms`` are quarantined. A backlog is aggregated in batches of about ``rows_per_step`` records.
    """

    topic: str
    consumer: str
    window_seconds: int
    warehouse: str
    database: str | None = None
    grace_seconds: int = 0
    indicators: bool = True
    earliest_ms: int = 0
    rows_per_step: int = ROWS_PER_STEP

    def __post_init__(self) -> None:
        _require_name("consumer", self.consumer)
        _require_count("window_seconds", self.window_seconds, 1)
        _require_count("grace_seconds", self.grace_seconds, 0)
        _require_count("earliest_ms", self.earliest_ms, FIRST_EPOCH_MS)
        _require_count("rows_per_step", self.rows_per_step, 1)
        if not isinstance(self.indicators, bool):
            raise ValueError(
                f"indicators must be true or false, not {self.indicators!r}"
            )


@dataclass(frozen=True)
class ResizeSettings:
    """Settings for repartitioning a topic into a new one.

    ``source`` and ``target`` are directories or ``kafka://`` URIs, and ``work_dir`` stores checkpoints. The target
    has ``partitions`` partitions, defaulting to one per product in the table at ``subscriptions``. A backlog
    is migrated in batches of about ``rows_per_step`` records.
    """

    source: str
    target: str
    work_dir: str
    partitions: int | None = None
    subscriptions: str | None = None
    rows_per_step: int = ROWS_PER_STEP

    def __post_init__(self) -> None:
        _require_count("rows_per_step", self.rows_per_step, 1)
        if self.partitions is not None:
            _require_count("partitions", self.partitions, 1)
        elif self.subscriptions is None:
            raise ValueError(
                "give either a number of partitions or the path of subscriptions"
            )
