"""Quality classifier: Gaussian kernel ridge regression on document statistics, followed by calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel with a fixed number of columns.
Each partition accumulates its part of the normal equations, so the fit uses every labelled row while
collecting only one small matrix. The calibration is fitted on leave-one-out scores, which have a closed
form for ridge regression.
"""

from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.llm.arrays import (
    WordBatch,
    combine_hashes,
    flatten_bytes,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
)
from histmart.llm.calibration import Calibration
from histmart.llm.frames import (
    utf8_or_empty,
    make_text_udf,
    sum_over_partitions,
    with_struct_fields,
)
from histmart.llm.labels import deduplicate_labels
from histmart.operators.skew import lookup_join
from histmart.sources.scratch import scratch_scope, stage

_SENTENCE_PUNCTUATION = ".,;:'\"()-"
# Byte classes whose fractions are measured: uppercase, digits, newlines, sentence punctuation, other punctuation.
_BYTE_CLASSES = (
    ascii_uppercase,
    digits,
    "\n",
    _SENTENCE_PUNCTUATION,
    set(punctuation) - set(_SENTENCE_PUNCTUATION),
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(b) in chars
        ),
        0,
    )
    for b in range(256)
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6
# Duplicate words are counted within passages of this length; otherwise every long text would look repetitive.
_PASSAGE_WORDS = 128
# Lower bound on the standard deviation used to scale near-constant statistics.
_MIN_STDDEV = 0.02
# Raw scores are quantized to this many steps per unit for calibration.
_SCORE_STEPS = 256


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner products approximate a Gaussian kernel, followed by an intercept column.

    Statistics are clipped to the training range because the kernel does not extrapolate far beyond it.
    """

    lowest: np.ndarray
    highest: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics.clip(self.lowest, self.highest) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that the full text would be labelled 1.

        Null text is scored as empty. Identical texts get the same score, duplicate rows are kept, and
        empty input yields no rows. An existing ``score`` column is replaced; other columns are preserved
        and do not affect the score.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            raw_scores = (
                self.features(compute_document_statistics(texts)) @ self.weights
            )
            return pa.array(self.calibration(raw_scores).round(6))

        score = make_text_udf(docs.sparkSession, score_batch, "double")(
            utf8_or_empty(text_col)
        )
        return with_struct_fields(docs, F.struct(score.alias("score")))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    waves: int = 128,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a model on all ``docs`` whose id has a label of 0 or 1 in ``labels``.

    ``bandwidth`` is the kernel width in standard deviations of the statistics. Null ids, null labels and
    ids with conflicting labels are excluded. Documents are not deduplicated. If there is only one class,
    every score equals that label; with no labels, every score is 0.5.
    """
    spark = docs.sparkSession

    def compute_statistics_lists(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * _NUM_STATISTICS,
            compute_document_statistics(texts).ravel(),
        )

    def to_matrix(statistics_lists: pa.Array) -> np.ndarray:
        return statistics_lists.flatten().to_numpy().reshape(-1, _NUM_STATISTICS)

    statistics = make_text_udf(spark, compute_statistics_lists, "array<double>")(
        utf8_or_empty(text_col)
    )
    statistics_df = docs.select(
        F.col(id_col).alias("id"), statistics.alias("statistics")
    )
    with scratch_scope(spark):
        train_df = stage(
            lookup_join(
                statistics_df,
                deduplicate_labels(labels, id_col, label_col),
                ["id"],
                "inner",
            ).drop("id")
        )
        min_values, max_values, stddevs = _summarize_statistics(train_df)
        normal_samples = np.random.default_rng(seed).normal(
            size=(_NUM_STATISTICS, waves)
        )
        feature_map = FourierFeatures(
            min_values,
            max_values,
            normal_samples / (bandwidth * np.maximum(stddevs, _MIN_STDDEV))[:, None],
        )

        def accumulate_normal_equations(
            total: np.ndarray, batch: pa.RecordBatch
        ) -> None:
            features = feature_map(to_matrix(batch["statistics"]))
            total += features.T @ np.column_stack([features, batch["label"].to_numpy()])

        num_features = 2 * waves + 1
        normal_equations = sum_over_partitions(
            train_df, accumulate_normal_equations, (num_features, num_features + 1)
        )
        # Invert by eigendecomposition: this process has forked, and threaded LU hangs after a fork in some BLAS builds.
        inverse = np.linalg.pinv(
            normal_equations[:, :-1] + ridge * np.eye(num_features), hermitian=True
        )
        weights = inverse @ normal_equations[:, -1]

        @F.arrow_udf("double")
        def score_leave_one_out(
            statistics_lists: pa.Array, batch_labels: pa.Array
        ) -> pa.Array:
            features = feature_map(to_matrix(statistics_lists))
            leverage = (features @ inverse * features).sum(axis=1)
            scores = (features @ weights - leverage * batch_labels.to_numpy()) / (
                1 - leverage
            )
            return pa.array(np.round(scores.clip(-1, 2) * _SCORE_STEPS) / _SCORE_STEPS)

        scored_df = train_df.select(
            score_leave_one_out("statistics", "label").alias("score"), "label"
        )
        histogram = (
            scored_df.groupBy("score").agg(F.count("*"), F.sum("label")).collect()
        )
    return QualityModel(feature_map, weights, Calibration.fit(histogram))


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text: log1p of the word count and mean word length, then square roots of several fractions.

    The fractions measure each byte class, short words, consecutive duplicate words, duplicate words
    within a passage, and duplicate word trigrams.
    """
    num_docs = len(texts)
    data, byte_offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    class_counts = [
        np.diff(np.searchsorted(np.flatnonzero(byte_classes == class_id), byte_offsets))
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    ]

    words = WordBatch(texts)
    doc_indices = offsets_to_segment_ids(words.bounds)
    word_lengths = words.ends - words.starts
    word_counts = np.diff(words.bounds)
    hashes = words.hashes()
    doc_index_bits = num_docs.bit_length()

    def locate_duplicates(
        item_hashes: np.ndarray, item_doc_indices: np.ndarray
    ) -> np.ndarray:
        sorted_keys = np.sort(
            item_hashes.view(np.int64) << doc_index_bits | item_doc_indices
        )
        return sorted_keys[~is_run_start(sorted_keys)] & (1 << doc_index_bits) - 1

    in_same_doc = doc_indices[2:] == doc_indices[:-2]
    trigrams = combine_hashes(combine_hashes(hashes[:-2], hashes[1:-1]), hashes[2:])[
        in_same_doc
    ]
    doc_indices_by_statistic = (
        doc_indices[word_lengths <= 3],
        doc_indices[~is_run_start(hashes, doc_indices)],
        locate_duplicates(
            combine_hashes(
                hashes,
                (concat_ranges(0, word_counts) // _PASSAGE_WORDS).view(np.uint64),
            ),
            doc_indices,
        ),
        locate_duplicates(trigrams, doc_indices[2:][in_same_doc]),
    )
    safe_word_counts = np.maximum(word_counts, 1)
    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log1p(
                np.bincount(doc_indices, word_lengths, num_docs) / safe_word_counts
            ),
            *np.sqrt(class_counts / np.maximum(np.diff(byte_offsets), 1)),
            *(
                np.sqrt(np.bincount(indices, minlength=num_docs) / safe_word_counts)
                for indices in doc_indices_by_statistic
            ),
        ]
    )


def _summarize_statistics(train_df: DataFrame) -> np.ndarray:
    """Return the minimum, maximum and standard deviation of each statistic, or zeros for empty input."""
    columns = [F.col("statistics")[i] for i in range(_NUM_STATISTICS)]
    summary = train_df.select(
        [
            F.array([*map(agg_func, columns)])
            for agg_func in (F.min, F.max, F.stddev_pop)
        ]
    )
    return np.nan_to_num(np.array(summary.first(), float))
