"""Score toxicity by comparing how well a passage compresses with a toxic and a non-toxic dictionary.

Toxic texts consist mostly of ordinary words, so dictionaries trained only for coverage of each class are
nearly identical, and short accidental matches dominate the signal. Two techniques separate the classes.
Texts are encoded as fixed-width codes for their words and stems, so only whole words and stems match and
all have equal weight. Each zstandard dictionary is then built from its class's most discriminative codes.

Every window of a text is compressed with both dictionaries. The maximum bytes saved by the toxic
dictionary in any passage are converted to a probability, calibrated on out-of-fold examples.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histmart.llm.arrays import (
    TERM_TRANSLATION_TABLE,
    WordBatch,
    sizes_to_offsets,
    combine_hashes,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    iter_batch_slices,
)
from histmart.llm.calibration import Calibration
from histmart.llm.frames import (
    broadcast_if_small,
    utf8_or_empty,
    make_text_udf,
    with_struct_fields,
)
from histmart.llm.labels import deduplicate_labels
from histmart.operators.skew import lookup_join, top_n_per_key
from histmart.sources.scratch import scratch_scope, stage

WINDOW_WORDS = 32
PASSAGE_WINDOWS = 8

_STEM_BYTES = 6
_NUM_FOLDS = 4
# A code qualifies for a dictionary if the likelihood ratio of "100 times the odds in this class"
# to "equal odds in both classes" is at least 200.
_ODDS_FACTOR, _LEAST_EVIDENCE = 100, math.log(200)
# Use greedy matching at every position, and omit all optional frame headers.
_COMPRESSION_PARAMS = {
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 20,
    "hash_log": 17,
    "chain_log": 16,
    "search_log": 3,
    "min_match": 5,
    "write_content_size": 0,
}
# This suffix prevents a barely compressible window from being stored raw, which would hide a single match.
_PRIMER = bytes(48)
# Padding, because zstandard finds no matches at the very start or end of a dictionary.
_MARGIN = b"\xff" * 16


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def savings(self, texts: pa.Array) -> np.ndarray:
        """Return, per text, the maximum bytes the toxic dictionary saves over the non-toxic one in any passage."""
        words = WordBatch(texts, TERM_TRANSLATION_TABLE)
        codes = _encode_words(words)
        window_counts = -(-np.diff(words.bounds) // WINDOW_WORDS)
        window_offsets = sizes_to_offsets(window_counts)
        row_indices = offsets_to_segment_ids(window_offsets)
        starts = words.bounds[row_indices] + WINDOW_WORDS * concat_ranges(
            0, window_counts
        )
        ends = np.minimum(starts + WINDOW_WORDS, words.bounds[row_indices + 1])
        windows = [
            codes[start:end].tobytes() + _PRIMER
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        cumulative_savings = sizes_to_offsets(
            _compressed_lengths(windows, self.ordinary)
            - _compressed_lengths(windows, self.toxic)
        )

        passage_ends = np.minimum(
            np.arange(len(row_indices)) + PASSAGE_WINDOWS,
            window_offsets[row_indices + 1],
        )
        max_savings = np.zeros(len(texts), np.int64)
        np.maximum.at(
            max_savings,
            row_indices,
            cumulative_savings[passage_ends] - cumulative_savings[:-1],
        )
        return max_savings


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    calibration: Calibration

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that a text is toxic. A single toxic passage anywhere is sufficient.

        Null and empty texts score as non-toxic, and identical texts get the same score. Duplicate rows and
        other columns are preserved, but an existing ``score`` is overwritten. Empty input gives empty output.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.calibration(self.dictionaries.savings(texts)))

        score = make_text_udf(docs.sparkSession, score_batch, "double")(
            utf8_or_empty(text_col)
        )
        return with_struct_fields(docs, F.struct(score.alias("score")))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    dictionary_codes: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on all ``docs`` whose id has a label of 0 or 1 in ``labels``.

    Null ids, null labels and ids with conflicting labels are dropped. Duplicate rows, exact duplicate texts
    and most near-duplicates count once, so a heavily duplicated text cannot bias its ordinary words. With
    only one class every score equals that label, and with no labels it is 0.5.
    """
    spark = docs.sparkSession
    valid_labels = deduplicate_labels(labels, id_col, label_col)
    texts = docs.select(
        F.col(id_col).alias("id"), utf8_or_empty(text_col).alias("text")
    )
    labelled = lookup_join(
        texts, broadcast_if_small(valid_labels, valid_labels.count()), ["id"], "inner"
    )
    with_signatures = labelled.withColumn(
        "signature", make_text_udf(spark, _minhash_signatures, "long")("text")
    )
    deduplicated = top_n_per_key(
        with_signatures, ["label", "signature"], [F.asc("text")], 1
    )
    with scratch_scope(spark):
        examples = stage(
            deduplicated.select(
                "text", "label", F.pmod("signature", F.lit(_NUM_FOLDS)).alias("fold")
            )
        )
        *fold_dictionaries, final_dictionaries = _train_dictionaries(
            examples, dictionary_codes
        )

        @F.arrow_udf("long")
        def compute_out_of_fold_savings(batch: pa.Array, folds: pa.Array) -> pa.Array:
            savings = np.zeros(len(batch), np.int64)
            for fold, dictionaries in enumerate(fold_dictionaries):
                in_fold = folds.to_numpy() == fold
                savings[in_fold] = dictionaries.savings(batch.filter(in_fold))
            return pa.array(savings)

        scored = examples.select(
            compute_out_of_fold_savings("text", "fold").alias("savings"), "label"
        )
        histogram = (
            scored.groupBy("savings").agg(F.count("*"), F.sum("label")).collect()
        )
    return ToxicityModel(final_dictionaries, Calibration.fit(histogram))


def _train_dictionaries(
    examples: DataFrame, dictionary_codes: int
) -> list[CompressionDictionaries]:
    """Train one pair of dictionaries with each fold held out, then a final pair on all examples."""
    label_folds = [(label, fold) for label in (0, 1) for fold in range(_NUM_FOLDS)]
    count_cols = [f"holders_{label}_{fold}" for label, fold in label_folds]

    def count_partition_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"], 4 << 20)
        ):
            group_ids = (
                chunk["label"].to_numpy() * _NUM_FOLDS + chunk["fold"].to_numpy()
            )
            codes, counts = _count_document_frequencies(
                chunk["text"], group_ids, len(label_folds)
            )
            yield pa.record_batch([codes, *counts], ["code", *count_cols])

    doc_frequencies = examples.mapInArrow(
        count_partition_frequencies,
        ", ".join(f"{name} long" for name in ("code", *count_cols)),
    )
    doc_frequencies = doc_frequencies.groupBy("code").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    bytes_by_label = dict(
        examples.groupBy("label").agg(F.sum(F.length("text"))).collect()
    )

    def build_evidence_struct(label: int, held_out: int) -> Column:
        class_count, other_count = (
            sum(
                F.col(f"holders_{class_label}_{fold}")
                for fold in range(_NUM_FOLDS)
                if fold != held_out
            )
            for class_label in (label, 1 - label)
        )
        class_prior = (bytes_by_label.get(label, 0) + 1) / (
            sum(bytes_by_label.values()) + 2
        )
        log_likelihood_ratio = class_count * math.log(_ODDS_FACTOR) - (
            class_count + other_count
        ) * math.log1p((_ODDS_FACTOR - 1) * class_prior)
        return F.struct(
            F.lit(held_out).alias("left_out"),
            F.lit(label).alias("label"),
            log_likelihood_ratio.alias("evidence"),
        )

    dictionary_keys = [
        (held_out, label) for held_out in range(_NUM_FOLDS + 1) for label in (0, 1)
    ]
    scored_codes = doc_frequencies.select(
        "code",
        F.inline(
            F.array(
                [
                    build_evidence_struct(label, held_out)
                    for held_out, label in dictionary_keys
                ]
            )
        ),
    )
    discriminative_codes = scored_codes.filter(F.col("evidence") >= _LEAST_EVIDENCE)
    top_codes = top_n_per_key(
        discriminative_codes,
        ["left_out", "label"],
        [F.desc("evidence"), F.asc("code")],
        dictionary_codes,
    )
    code_lists = (
        top_codes.groupBy("left_out", "label")
        .agg(F.sort_array(F.collect_list("code")))
        .collect()
    )
    contents = {
        (held_out, label): np.array(codes, "<i8").tobytes()
        for held_out, label, codes in code_lists
    }
    return [
        CompressionDictionaries(
            *(contents.get((held_out, label), b"") for label in (0, 1))
        )
        for held_out in range(_NUM_FOLDS + 1)
    ]


def _encode_words(words: WordBatch) -> np.ndarray:
    """Encode each word as a row of two 8-byte hashes: one for the word and one for its stem."""
    return np.column_stack(
        [words.hashes(), combine_hashes(words.hashes(_STEM_BYTES), 1)]
    ).astype("<i8")


def _count_document_frequencies(
    texts: pa.Array, group_ids: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct codes in ``texts`` and their document frequencies in each group."""
    words = WordBatch(texts, TERM_TRANSLATION_TABLE)
    encoded = pa.array(_encode_words(words).ravel()).dictionary_encode()
    pairs = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * len(texts)
        + offsets_to_segment_ids(2 * words.bounds)
    )
    code_indices, row_indices = np.divmod(pairs[is_run_start(pairs)], len(texts))
    num_codes = len(encoded.dictionary)
    counts = np.bincount(
        group_ids[row_indices] * num_codes + code_indices,
        minlength=num_groups * num_codes,
    )
    return encoded.dictionary.to_numpy(), counts.reshape(num_groups, num_codes)


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Compute a MinHash over each text's word bigrams, pairing the first word with a zero placeholder."""
    words = WordBatch(texts, TERM_TRANSLATION_TABLE)
    hashes = words.hashes()
    row_indices = offsets_to_segment_ids(words.bounds)
    bigram_hashes = combine_hashes(
        hashes, np.where(is_run_start(row_indices), 0, np.roll(hashes, 1))
    )
    signatures = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(signatures, row_indices, bigram_hashes.view(np.int64))
    return pa.array(signatures)


def _compressed_lengths(windows: list[bytes], content: bytes) -> np.ndarray:
    """Return the compressed length of each window, using ``content`` as the dictionary."""
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        _MARGIN + content + _MARGIN, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))
