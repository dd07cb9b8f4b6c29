import random

import numpy as np
import pytest

from histmart.llm import recompression, substring_dedup
from histmart.llm.arrays import combine_hashes
from histmart.llm.substring_dedup import remove_duplicate_substrings
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def brute_force(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def outcome(docs, window=20):
    rows = remove_duplicate_substrings(docs, window).collect()
    assert all(
        sum(end - start for start, end in row.removed_spans) == row.n_removed
        for row in rows
    )
    return [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.kept_text))
        for row in rows
    ]


def generate_overlapping_texts(seed):
    """Generate rows mixing new prose, variable-length excerpts of one source, runs, periodic patterns and binary noise."""
    rng = random.Random(seed)
    source_words = generate_prose(rng, 400).split()
    generators = [
        lambda size: generate_prose(rng, size).split(),
        lambda size: source_words[(start := rng.randrange(400)) : start + size],
        lambda size: rng.choices("xyz", k=rng.randint(1, 4)) * size,
        lambda size: rng.choices("01", k=size),
    ]
    texts = [
        " ".join(
            word
            for _ in range(8)
            for word in rng.choice(generators)(rng.randint(1, 70))
        )
        for _ in range(120)
    ]
    texts += texts[:10] + EDGE_CASE_TEXTS
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("window", [1, 5, 20, 50])
def test_deduplication_matches_brute_force(spark, window):
    rows = generate_overlapping_texts(window)
    assert_same_rows(
        outcome(documents(spark, rows, 7), window), brute_force(rows, window)
    )


def test_finds_all_duplicates_when_task_processes_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_ROWS_AT_ONCE", 1)
    long_text = generate_prose(random.Random(0), 200_000)
    rows = [
        (1, long_text),
        (2, "fresh start " + long_text[-900:]),
        (3, long_text[700_000:700_400]),
        (4, long_text),
    ]
    assert_same_rows(outcome(documents(spark, rows, 1)), brute_force(rows, 20))


@pytest.mark.parametrize("alphabet", [1, 2, 3, 1000])
@pytest.mark.parametrize("window", [2, 7, 20, 64])
def test_equal_windows_have_equal_anchors_regardless_of_context(alphabet, window):
    rng = np.random.default_rng(window)
    passages = [
        np.repeat(rng.integers(alphabet, size=80), rng.choice([1, 1, 1, 4], 80))
        for _ in range(20)
    ]
    passages += [
        np.tile(passage[:period], 40) for period, passage in enumerate(passages[:6], 2)
    ]
    excerpts = [
        passages[i][start : start + window + 9]
        for i, start in rng.integers(26, size=(4000, 2))
    ]
    word_hashes = combine_hashes(np.concatenate(excerpts).astype(np.uint64), 7)
    anchor_hashes, starts = recompression.find_window_anchors(word_hashes, window)
    anchor_by_window = {}
    for pos, anchor in enumerate(zip(anchor_hashes, starts - np.arange(len(starts)))):
        assert (
            anchor_by_window.setdefault(
                word_hashes[pos : pos + window].tobytes(), anchor
            )
            == anchor
        )


def test_prose_has_far_fewer_anchors_than_windows():
    _, starts = recompression.find_window_anchors(
        combine_hashes(np.arange(20_000, dtype=np.uint64), 0), 20
    )
    assert len(set(starts)) < len(starts) / 6


def test_preserves_whitespace_in_retained_text(spark):
    rows = [
        (1, " a b c \n"),
        (2, "x\n a b\tc  y\n"),
        (3, "z\n\na b c\n"),
        (4, " a b c "),
    ]
    result_df = remove_duplicate_substrings(documents(spark, rows), 3).select(
        "doc_id", "kept_text", "removed_spans"
    )
    assert_same_rows(
        result_df,
        [
            (1, " a b c \n", []),
            (2, "x\n y\n", [(1, 4)]),
            (3, "z", [(1, 4)]),
            (4, "", [(0, 3)]),
        ],
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = (
        [(1, "a b c")] * 9
        + [(2, "a b c d")] * 9
        + [(None, "a b c e"), (3, "p q r s"), (3, "p q r t")]
    )
    result = outcome(documents(spark, rows), 3)
    expected = (
        [(1, 3, 0, list("abc"))] * 9 + [(2, 4, 3, ["d"])] * 9 + [(None, 4, 3, ["e"])]
    )
    assert_same_rows([row for row in result if row[0] != 3], expected)
    assert sorted(row[2] for row in result if row[0] == 3) == [0, 3]


def test_extra_columns_and_empty_tables(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b"), (2, "a b")]),
        "doc",
        "tie",
        "_stretches",
        "n_removed",
    )
    result_df = remove_duplicate_substrings(docs, 2).select(
        "doc", "_stretches", "n_removed"
    )
    assert_same_rows(result_df, [("extra", "extra", n) for n in (0, 2)])
    assert outcome(docs.limit(0)) == []
