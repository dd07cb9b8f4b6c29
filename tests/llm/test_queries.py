"""Tests for the queries and the corpus pipeline against the stored test datasets."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from histmart.llm import queries, reference_sql
from histmart.llm.vocabulary import read_tokenizer
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm import test_simhash, test_substring_dedup
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, split_words


@pytest.fixture(scope="module")
def data_dir(data_root):
    """Return the path of the dataset with nulls and duplicates if it exists, otherwise sf0.01."""
    return (
        f"{data_root}/odd"
        if os.path.isdir(f"{data_root}/odd")
        else f"{data_root}/sf0.01"
    )


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return {
        row.doc_id: row.text or ""
        for row in queries.read_table(spark, data_dir, "documents").collect()
    }


@pytest.fixture(scope="module")
def ids(texts):
    encodings = Tokenizer.from_str(read_tokenizer()).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_vectors, reference_sql.NEAREST_VECTORS_SQL),
        (queries.url_verdicts, reference_sql.URL_VERDICTS_SQL),
        (queries.repeats_removed, reference_sql.SUBSTRING_DEDUP_SQL),
        (queries.quality_measures, reference_sql.QUALITY_COUNTS_SQL),
    ],
    ids=["vectors", "urls", "repeats", "quality"],
)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(
        query(spark, data_dir),
        statement,
        data_dir,
        is_partial=query is queries.quality_measures,
    )


def test_token_digests_match_tokenizers_library(spark, data_dir, texts, ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids[doc_id]),
            sha256_hex(",".join(map(str, ids[doc_id]))),
            sha256_hex(texts[doc_id]),
        )
        for doc_id in texts
    ]
    assert_same_rows(queries.token_round_trip(spark, data_dir), expected)


def test_chunk_checksums_match_token_ids(spark, data_dir, ids):
    chunks = queries.build_packed_chunks(spark, data_dir).collect()
    for chunk in chunks:
        token_ids = [*ids[chunk.doc_id], 0][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))
    total_tokens = sum(len(token_ids) + 1 for token_ids in ids.values())
    assert (
        sum(chunk.length for chunk in chunks)
        == total_tokens
        > 0.995 * 1024 * len({chunk.sequence_id for chunk in chunks})
    )


def test_components_match_brute_force(spark, data_dir, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in test_simhash.brute_force(
            texts.items(), 4
        )
    ]
    assert_same_rows(queries.near_duplicate_components(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.quality_scores, "quality", 0, 5),
        (queries.toxicity_scores, "toxic", 1, 3),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_root, tmp_path, query, label, fold, folds
):
    docs, labels = (
        queries.read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    held_out_labels = {
        row.doc_id: row[label]
        for row in labels.collect()
        if zlib.crc32(b"%d" % row.doc_id) % folds == fold
    }
    predictions = query(spark, f"{data_root}/sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        for row in predictions
    )
    for value in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == value
                    for row in predictions
                    if held_out_labels.get(row.doc_id) == value
                ]
            )
            > 0.85
        )

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label_expr = (
        f"if(crc32(string(doc_id)) % {folds} = {fold}, 1 - {label}, {label}) as {label}"
    )
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(query(spark, str(tmp_path)), predictions)


def test_each_pipeline_stage_processes_previous_stage_output(spark, data_dir):
    source_df = queries.read_table(spark, data_dir, "documents")
    clean_ids_df = (
        queries.read_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    sample = (
        source_df.join(clean_ids_df, "doc_id")
        .filter("lang = 'en' and length(text) > 3000")
        .orderBy("doc_id")
        .first()
    )
    shuffled_text = " ".join(random.Random(0).sample(sample.text.split(" "), 400))
    edge_case_rows = [(-1, shuffled_text, None, None, None)] * 2 + [
        (None, text, None, None, None) for text in EDGE_CASE_TEXTS
    ]
    docs = with_conflicting_columns(
        source_df.union(spark.createDataFrame(edge_case_rows, source_df.schema)),
        "score",
        "kept",
        "n_words",
    )

    stage_outputs = []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        result_df = run_stage(spark, docs, data_dir)
        assert result_df.dtypes == docs.dtypes
        stage_outputs.append(result_df.collect())
        docs = spark.createDataFrame(stage_outputs[-1], result_df.schema)
    after_rules, after_classifier, after_simhash, after_substring_dedup = (
        [(row.doc_id, row.text) for row in rows] for rows in stage_outputs
    )

    long_clean_rows = (
        source_df.join(clean_ids_df, "doc_id")
        .filter(r"size(split(trim(text), '\\s+')) >= 20")
        .collect()
    )
    assert (
        np.mean([row.doc_id in dict(after_classifier) for row in long_clean_rows])
        > 0.99
    )
    assert (
        set(after_classifier) <= set(after_rules)
        and after_classifier.count((-1, shuffled_text)) == 2
    )
    canonical_ids = {
        component_id
        for *_, component_id in test_simhash.brute_force(after_classifier, 4)
    }
    assert_same_rows(
        after_simhash, {row for row in after_classifier if row[0] in canonical_ids}
    )
    expected = [
        (doc_id, words)
        for doc_id, *_, words in test_substring_dedup.brute_force(after_simhash, 20)
    ]
    assert_same_rows(
        [(doc_id, split_words(text)) for doc_id, text in after_substring_dedup],
        expected,
    )
    assert all(
        row.n_chars == len(row.text)
        for row in set(stage_outputs[3]) - set(stage_outputs[2])
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs, data_dir).collect()
    } == canonical_ids


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
