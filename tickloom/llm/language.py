"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length, that two texts
share, normalized by the geometric mean of their n-gram counts. The Nyström approximation represents each text by its
kernel values against a small set of landmark texts. A one-vs-rest ridge regression is fitted on these features for
each language, so scoring a batch of texts takes two matrix multiplications.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    when,
)

from tickloom.llm.columns import lookup_number
from tickloom.llm.frames import (
    Workspace,
    hash_uniform,
    sampling_fraction,
    unique_column_name,
)
from tickloom.llm.tally import counts_to_offsets, run_boundaries
from tickloom.session import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"

_LETTER_CLASS = r"\p{L}"
# Width of the n-gram hash, which caps the model size at 128 KB per landmark.
_NGRAM_HASH_BITS = 20
# 32-bit golden ratio constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Batch sizes for texts, characters and n-gram columns.
_BATCH_ROWS = 256
_BATCH_CHARS = 1 << 18
_BATCH_COLUMNS = 8192


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[run_boundaries(values)[:-1]]


def _extract_ngram_hashes(texts: pa.Array, max_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, n-gram hash) pairs for one batch of texts, lowercased and space-padded."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), " ", ""
    )
    joined = "".join(padded.to_pylist())
    offsets = counts_to_offsets(pc.utf8_length(padded).to_numpy())
    row_bits = np.arange(len(texts), dtype=np.uint32) << _NGRAM_HASH_BITS
    pair_chunks = [np.empty(0, np.uint32)]
    for start in range(0, len(joined), _BATCH_CHARS):
        chars = np.frombuffer(
            joined[start : start + _BATCH_CHARS + max_n - 1].encode("utf-32-le"),
            np.uint32,
        )
        rows = np.repeat(row_bits, np.diff(np.clip(offsets - start, 0, len(chars))))
        hashes = np.ones(len(chars) + 1, np.uint32)
        for last_idx in range(min(max_n, len(chars))):
            hashes = (
                (hashes[:-1] ^ (hashes[:-1] >> 15)) * _HASH_MULTIPLIER
                + chars[last_idx:]
            ) * _HASH_MULTIPLIER
            same_row = rows[: len(hashes)] == rows[last_idx:]
            pair_chunks.append(
                _distinct(
                    (rows[last_idx:] | hashes >> (32 - _NGRAM_HASH_BITS))[same_row]
                )
            )
    pairs = _distinct(np.concatenate(pair_chunks))
    return pairs >> _NGRAM_HASH_BITS, pairs % (1 << _NGRAM_HASH_BITS)


def _iter_batches(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[start : start + _BATCH_ROWS]
        for start in range(0, len(texts), _BATCH_ROWS)
    )


class Landmarks:
    """Landmark texts stored as n-gram presence bitmaps."""

    def __init__(self, texts: pa.Array, max_n: int):
        ngram_sets = [
            _extract_ngram_hashes(texts[i : i + 1], max_n)[1] for i in range(len(texts))
        ]
        self._max_n = max_n
        self._vocabulary = _distinct(np.concatenate(ngram_sets))
        self._bits = np.stack(
            [np.packbits(np.isin(self._vocabulary, ngrams)) for ngrams in ngram_sets]
        )
        self._norms = np.sqrt([len(ngrams) for ngrams in ngram_sets])

    def __len__(self) -> int:
        return len(self._norms)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix, with one row per text and one column per landmark."""
        return np.concatenate(
            [np.empty((0, len(self))), *map(self._batch_kernel, _iter_batches(texts))]
        )

    def _batch_kernel(self, texts: pa.Array) -> np.ndarray:
        rows, ngrams = _extract_ngram_hashes(texts, self._max_n)
        norms = np.sqrt(np.bincount(rows, minlength=len(texts)))
        columns = np.minimum(
            np.searchsorted(self._vocabulary, ngrams), len(self._vocabulary) - 1
        )
        in_vocabulary = self._vocabulary[columns] == ngrams
        shared_counts = np.zeros((len(texts), len(self)), np.float32)
        for start in range(0, len(self._vocabulary), _BATCH_COLUMNS):
            landmarks = np.unpackbits(
                self._bits[:, start // 8 : (start + _BATCH_COLUMNS) // 8], axis=1
            )
            in_batch = (
                in_vocabulary & (columns >= start) & (columns < start + _BATCH_COLUMNS)
            )
            presence = np.zeros((len(texts), landmarks.shape[1]), np.float32)
            presence[rows[in_batch], columns[in_batch] - start] = 1
            shared_counts += presence @ landmarks.astype(np.float32).T
        return shared_counts / norms[:, None] / self._norms


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier. ``coefficients`` has one row per landmark and one column per language."""

    languages: tuple[str, ...] = ()
    landmarks: Landmarks | None = None
    coefficients: np.ndarray | None = None

    def prediction(self, text: Column) -> Column:
        """Return a struct of the top-scoring language (``lang_pred``) and its estimated probability (``score``)."""
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        labels = [*self.languages, UNDETERMINED]
        landmarks = self.landmarks
        coefficients = self.coefficients

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            raw_scores = landmarks.kernel(texts) @ coefficients
            is_valid = texts.is_valid().to_numpy(False)
            predictions = pa.array(labels).take(
                np.where(is_valid, raw_scores.argmax(axis=1), len(labels) - 1)
            )
            scores = np.where(is_valid, raw_scores.max(axis=1).clip(0, 1).round(6), 0.0)
            return pa.StructArray.from_arrays(
                [predictions, scores], ["lang_pred", "score"]
            )

        # Mark the UDF nondeterministic so that a downstream filter on its result does not evaluate it twice.
        return predict.asNondeterministic()(_sanitize_text(text))


def _sanitize_text(text: Column) -> Column:
    """Return the text as valid UTF-8, or null if it contains no letters."""
    return when(text.rlike(_LETTER_CLASS), make_valid_utf8(text))


def _sample_training_data(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts per language, with a deterministic pseudorandom ``rank``."""
    labelled = labelled.filter(col("lang").isNotNull())
    fractions = {
        lang: sampling_fraction(max_rows, count)
        for lang, count in labelled.groupBy("lang").count().collect()
    }
    sampled = labelled.filter(
        hash_uniform("doc_id", "text") < lookup_number(col("lang"), fractions, 0)
    )
    texts = (
        sampled.select("lang", _sanitize_text(col("text")).alias("text"))
        .dropna()
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(hash_uniform("text")))
    return texts.withColumn("rank", rank).filter(col("rank") <= max_rows)


def _normal_equations(
    sample: DataFrame, landmarks: Landmarks, languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``K'K`` and ``K'Y`` from per-partition sums, for kernel matrix ``K`` and one-hot labels ``Y``."""
    shape = len(landmarks), len(landmarks) + len(languages)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            kernel = landmarks.kernel(batch["text"])
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = sample.select("lang", "text").mapInArrow(
        compute_partial_sums, "cell long, value double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    gram, moments = np.hsplit(
        totals["value"].to_numpy().reshape(shape), [len(landmarks)]
    )
    return gram, moments


def fit_languages(
    labelled: DataFrame,
    max_rows_per_language: int = 2000,
    n_landmarks: int = 256,
    max_n: int = 3,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``, sampling at most ``max_rows_per_language`` rows per language.

    ``doc_id`` is used only for sampling. Landmarks are split evenly across languages, with at least one each.
    Rows with a null ``lang`` or no letters are ignored, and duplicate texts count once. If there are no usable
    rows, the result is an empty model with no languages.
    """
    with Workspace() as workspace:
        sample = workspace.save(_sample_training_data(labelled, max_rows_per_language))
        languages = sorted(
            row["lang"]
            for row in sample.filter(col("rank") == 1).select("lang").collect()
        )
        if not languages:
            return LanguageModel()
        landmark_rows = sample.filter(
            col("rank") <= max(n_landmarks // len(languages), 1)
        ).toArrow()
        texts = landmark_rows.sort_by([("lang", "ascending"), ("rank", "ascending")])[
            "text"
        ].combine_chunks()
        landmarks = Landmarks(texts, max_n)
        gram, moments = _normal_equations(sample, landmarks, languages)
    # Diagonal jitter keeps the system nonsingular when two landmarks have the same n-grams.
    penalty = ridge * landmarks.kernel(texts) + 1e-8 * np.eye(len(landmarks))
    return LanguageModel(
        tuple(languages), landmarks, np.linalg.solve(gram + penalty, moments)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1 to each row, based only on its full ``text``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty.
    Ties go to the language that sorts first. Identical texts get identical results, and no shuffle is needed.
    """
    tmp_col = unique_column_name("language", docs)
    scored = docs.withColumn(tmp_col, model.prediction(col("text")))
    return scored.withColumns(
        {field: col(tmp_col)[field] for field in ("lang_pred", "score")}
    ).drop(tmp_col)


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Filter to rows in one of the model's languages and set ``lang`` to the predicted language.

    Texts are dropped if they have no letters or score below ``min_score``, as text in an unseen script does.
    An empty model cannot classify, so it keeps every text that has letters and leaves ``lang`` unchanged.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER_CLASS))
    tmp_col = unique_column_name("language", docs)
    language = col(tmp_col)["lang_pred"]
    score = col(tmp_col)["score"]
    scored = docs.withColumn(tmp_col, model.prediction(col("text")))
    return (
        scored.filter((language != UNDETERMINED) & (score >= min_score))
        .withColumn("lang", language)
        .drop(tmp_col)
    )
