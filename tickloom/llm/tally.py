"""Count word windows (n-grams) across a corpus without shuffling one row per window.

Texts are hash-partitioned into blocks of a few megabytes. Each block deduplicates its window fingerprints, batches
them by hash range, and sends each batch as a request to the bucket that counts that range. The response holds one byte
per fingerprint. This avoids skew: even a window that makes up a third of the corpus adds only one entry per block to
its bucket. Window positions are never shuffled.

With more than ``FAN_OUT`` buckets, requests would shrink towards a single fingerprint. They are then routed through
relays, each of which pre-aggregates the requests from one group of blocks to one range of buckets. The results are
the same either way.

Blocks and their requests depend only on the texts, so Spark can recompute either after losing an executor.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from tickloom.session import register_module_by_value

register_module_by_value(__name__)

BLOCK_BYTES = 4 << 20
# Maximum number of requests per block. At this limit each request holds about 80 fingerprints.
FAN_OUT = 8192

_ROW_BYTES = 64
_COUNT = _LANE = np.uint32
_REQUEST_SCHEMA = (
    "sender int, receiver int, keys binary, counts binary, owners binary, lanes binary"
)
_RESPONSE_SCHEMA = "sender int, receiver int, replies binary"
_FIRST_OCCURRENCE_FLAG = 0x80
# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts. Row ``i`` spans words ``offsets[i]`` up to ``offsets[i + 1]``.

    ``bounds`` holds the start and end byte offsets of each word in ``text``.
    """

    text: bytes
    bounds: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


class WordWindows(NamedTuple):
    """The windows of a block in corpus order, each with its row and the index of its first word.

    ``fingerprint`` identifies a window within the block and determines its bucket; ``key`` identifies it within the
    bucket. Bucket size does not grow with the corpus, so neither does the collision probability per window.
    """

    words: TokenizedTexts
    row: np.ndarray
    at: np.ndarray
    fingerprint: np.ndarray
    key: np.ndarray


class WindowCounts(NamedTuple):
    """For each window, ``ceil(log2(occurrences))`` in the corpus, and whether this occurrence is the first."""

    frequency: np.ndarray
    is_first: np.ndarray


def split_words(texts: pa.ChunkedArray) -> TokenizedTexts:
    """Tokenize on ASCII whitespace and hash the words, without allocating a string per word."""
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), " "
    ).combine_chunks()
    row_offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
    text = padded.buffers()[2][: row_offsets[-1]].to_pybytes() + b" " * 8
    chars = np.frombuffer(text, np.uint8)
    is_space = (chars == 0x20) | ((chars >= 0x09) & (chars <= 0x0D))
    bounds = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2)
    starts = bounds[:, 0].copy()
    return TokenizedTexts(
        text,
        bounds,
        _hash_words(text, starts, bounds[:, 1] - starts),
        np.searchsorted(starts, row_offsets),
    )


def _hash_words(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte chunks, each mixed with the number of bytes remaining."""
    uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=[1])

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[positions] & _BYTE_PREFIX_MASKS.take(remaining, mode="clip"))
            + remaining.view(np.uint64) * _GOLDEN
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and first word index of every window that fits within a single row."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        offsets[:-1], counts
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def hash_windows(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of ``length`` words by repeatedly combining the hashes of two shorter windows."""
    hashes = mix64(hashes + np.uint64(seed)) if seed else hashes
    width = 1
    while width < length:
        step = min(width, length - width)
        combined = hashes[:-step] * _GOLDEN
        combined ^= combined >> 32
        combined += hashes[step:]
        combined *= _MIX_1
        combined ^= combined >> 29
        hashes, width = combined, width + step
    return hashes


def run_boundaries(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values, including both ends of the array."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1], [True]])
    )


def _sort_hashes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned hashes and return the sort indices and the sorted values.

    A direct sort is several times faster than an argsort, so each index is packed into the low bits of its hash. A
    second pass fixes the order of the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    tagged = np.left_shift(values, 64 - 8 * values.itemsize, dtype=np.uint64)
    tagged &= ~index_mask
    tagged |= np.arange(len(values), dtype=np.uint64)
    tagged.sort()
    order = (tagged & index_mask).view(np.int64)
    sorted_values = values[order]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        order = order[np.argsort(sorted_values, kind="stable")]
        sorted_values = values[order]
    return order, sorted_values


class DistinctValues:
    """An array grouped by value in ascending order, with the first index and the count of each distinct value."""

    def __init__(self, values: np.ndarray):
        self._order, sorted_values = _sort_hashes(values)
        self._borders = run_boundaries(sorted_values)
        self.counts = np.diff(self._borders)
        self.firsts = self._order[self._borders[:-1]]

    def reduce(self, operation: np.ufunc, per_element: np.ndarray) -> np.ndarray:
        """Aggregate ``per_element`` with ``operation``, returning one result per distinct value."""
        reduced = per_element[self.firsts]
        duplicated = np.flatnonzero(self.counts > 1)
        occurrences = self._order[
            concat_ranges(self._borders[duplicated], self.counts[duplicated])
        ]
        reduced[duplicated] = operation.reduceat(
            per_element[occurrences], counts_to_offsets(self.counts[duplicated])[:-1]
        )
        return reduced

    def expand(self, per_value: np.ndarray) -> np.ndarray:
        """Map one result per distinct value back to every occurrence, in the original order."""
        per_element = np.empty(len(self._order), per_value.dtype)
        per_element[self._order] = np.repeat(per_value, self.counts)
        return per_element


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _unpack_binary(column: pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)


class _RequestEntries(NamedTuple):
    """The per-window fields of a request. ``owners`` and ``lanes`` are empty when not needed.

    An owner is the smallest ``doc_id`` containing the window. A lane is its bucket's index within a relay's range.
    """

    keys: np.ndarray
    counts: np.ndarray
    owners: np.ndarray
    lanes: np.ndarray = np.empty(0, _LANE)


def _encode_requests(
    sender: int, receivers: np.ndarray, entries: _RequestEntries
) -> pa.Table:
    """Encode one request row for each run of entries with the same receiver."""
    offsets = run_boundaries(receivers)
    packed_columns = {
        name: _pack_binary(values, offsets * bool(len(values)))
        for name, values in entries._asdict().items()
    }
    receivers = receivers[offsets[:-1]].astype(np.int32)
    return pa.table(
        {
            "sender": np.full_like(receivers, sender),
            "receiver": receivers,
            **packed_columns,
        }
    )


def _decode_requests(requests: pa.Table) -> _RequestEntries:
    counts = _unpack_binary(requests["counts"], _COUNT)
    key_bytes = _unpack_binary(requests["keys"], np.uint8)
    keys = key_bytes.view(f"u{len(key_bytes) // len(counts)}")
    return _RequestEntries(
        keys,
        counts,
        _unpack_binary(requests["owners"], np.int64),
        _unpack_binary(requests["lanes"], _LANE),
    )


def _encode_responses(
    requests: pa.Table, owners: np.ndarray, windows: DistinctValues, results: np.ndarray
) -> pa.Table:
    """Encode the responses in request order. Only a window's smallest owner keeps the first-occurrence flag."""
    replies = windows.expand(results)
    if len(owners):
        replies[
            owners != windows.expand(windows.reduce(np.minimum, owners))
        ] %= _FIRST_OCCURRENCE_FLAG
    offsets = counts_to_offsets(
        pc.binary_length(requests["counts"]).to_numpy() // np.dtype(_COUNT).itemsize
    )
    return requests.select(["sender", "receiver"]).append_column(
        "replies", _pack_binary(replies, offsets)
    )


def _count_bucket_keys(requests: pa.Table) -> pa.Table:
    """Sum the counts per key for one bucket and return the responses."""
    entries = _decode_requests(requests)
    windows = DistinctValues(entries.keys)
    frequency = np.ceil(
        np.log2(windows.reduce(np.add, entries.counts.astype(np.float64)))
    ).astype(np.uint8)
    return _encode_responses(
        requests,
        entries.owners,
        windows,
        frequency | _FIRST_OCCURRENCE_FLAG if len(entries.owners) else frequency,
    )


def _group_by_lane_and_key(entries: _RequestEntries) -> DistinctValues:
    """Group entries by (lane, key), sorted by lane and then by key."""
    keys = DistinctValues(entries.keys)
    return DistinctValues(
        entries.lanes.astype(np.uint64) << 32
        | keys.expand(np.arange(len(keys.firsts), dtype=np.uint64))
    )


def _process_requests(requests: DataFrame, n_lanes: int = 1) -> DataFrame:
    """Return the responses. Receivers are buckets if ``n_lanes`` is 1, else relays for ``n_lanes`` buckets each."""
    by_receiver = requests.groupBy("receiver")
    if n_lanes == 1:
        return by_receiver.applyInArrow(_count_bucket_keys, _RESPONSE_SCHEMA)

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        entries = _decode_requests(relay_requests)
        relay = relay_requests["receiver"][0].as_py()
        windows = _group_by_lane_and_key(entries)
        # Counts saturate at about four billion, far beyond the point where the exact value matters.
        counts = np.minimum(
            windows.reduce(np.add, entries.counts.astype(np.uint64)),
            np.iinfo(_COUNT).max,
        )
        owners = (
            windows.reduce(np.minimum, entries.owners)
            if len(entries.owners)
            else entries.owners
        )
        buckets = relay - relay % n_lanes + entries.lanes[windows.firsts]
        return _encode_requests(
            relay,
            buckets,
            _RequestEntries(
                entries.keys[windows.firsts], counts.astype(_COUNT), owners
            ),
        )

    def forward_responses(relay_requests: pa.Table, responses: pa.Table) -> pa.Table:
        entries = _decode_requests(relay_requests)
        return _encode_responses(
            relay_requests,
            entries.owners,
            _group_by_lane_and_key(entries),
            _decode_responses(responses),
        )

    responses = _process_requests(
        by_receiver.applyInArrow(forward_requests, _REQUEST_SCHEMA)
    )
    return by_receiver.cogroup(responses.groupBy("sender")).applyInArrow(
        forward_responses, _RESPONSE_SCHEMA
    )


def _decode_responses(responses: pa.Table) -> np.ndarray:
    """Decode the responses to one sender, in request order."""
    return _unpack_binary(responses.sort_by("receiver")["replies"], np.uint8)


def estimate_text_bytes(texts: DataFrame) -> int:
    """Estimate the in-memory size of the rows in bytes. Returns 0 only for an empty DataFrame."""
    return (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)).first()[0]
        or 0
    )


def count_windows(
    texts: DataFrame,
    n_bytes: int,
    extract_windows: Callable[[pa.Table], tuple[pa.Table, WordWindows]],
    build_result: Callable[[pa.Table, WordWindows, WindowCounts], pa.Table],
    schema: str,
    mark_first_occurrences: bool = False,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Count windows across all blocks of ``texts`` and return the output of ``build_result`` for each block.

    ``extract_windows`` returns a block's rows, in an order of its choice, and their windows. Rows with the same
    ``doc_id`` share a block. With ``mark_first_occurrences`` the returned rows must be sorted by ``doc_id``; without
    it ``WindowCounts.is_first`` is all false.
    """
    n_blocks = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / block_bytes),
    )
    n_lanes = math.ceil(n_blocks / fan_out)

    def build_requests(block: pa.Table) -> pa.Table:
        rows, windows = extract_windows(block)
        distinct = DistinctValues(windows.fingerprint)
        buckets = (
            (windows.fingerprint[distinct.firsts] >> 32) * np.uint64(n_blocks) >> 32
        ).astype(_LANE)
        owners = (
            rows["doc_id"].to_numpy()[windows.row[distinct.firsts]]
            if mark_first_occurrences
            else np.empty(0, np.int64)
        )
        entries = _RequestEntries(
            windows.key[distinct.firsts], distinct.counts.astype(_COUNT), owners
        )
        sender = block["block"][0].as_py()
        if n_lanes == 1:
            return _encode_requests(sender, buckets, entries)
        lanes = buckets % n_lanes
        return _encode_requests(
            sender, buckets - lanes + sender % n_lanes, entries._replace(lanes=lanes)
        )

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        rows, windows = extract_windows(block)
        distinct = DistinctValues(windows.fingerprint)
        replies = _decode_responses(responses)
        is_first = np.zeros(len(windows.row), bool)
        is_first[distinct.firsts] = replies >= _FIRST_OCCURRENCE_FLAG
        return build_result(
            rows,
            windows,
            WindowCounts(distinct.expand(replies % _FIRST_OCCURRENCE_FLAG), is_first),
        )

    block_id = pmod(xxhash64(coalesce("doc_id", xxhash64("text"))), lit(n_blocks)).cast(
        "int"
    )
    blocks = texts.withColumn("block", block_id).groupBy("block")
    responses = _process_requests(
        blocks.applyInArrow(build_requests, _REQUEST_SCHEMA), n_lanes
    )
    return blocks.cogroup(responses.groupBy("sender")).applyInArrow(
        finalize_block, schema
    )
