import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from histmart.llm import golay
from histmart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force(rows, max_distance):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, fingerprints[doc_id], min(groups[doc_id])) for doc_id in fingerprints
    ]


def test_every_word_has_one_or_six_nearby_codewords():
    rows, indices = golay.find_nearby_codewords(np.arange(0, 1 << 23, 97))
    assert set(np.bincount(rows)) == {1, 6} and set(indices) == set(range(4096))


def test_fingerprints_within_hamming_distance_four_share_a_key():
    patterns = [
        sum(1 << bit for bit in bits)
        for count in range(5)
        for bits in combinations(range(64), count)
    ]
    rng = np.random.default_rng(0)
    for error_masks in np.array_split(
        np.array(patterns, np.uint64).view(np.int64), 200
    ):
        fingerprints = rng.integers(-(2**63), 2**63, len(error_masks))
        key_sets = map(golay.fuzzy_keys, (fingerprints, fingerprints ^ error_masks))
        row_keys = np.sort(
            np.concatenate([rows << 40 | keys for rows, keys in key_sets])
        )
        assert np.bincount(
            row_keys[1:][row_keys[1:] == row_keys[:-1]] >> 40,
            minlength=len(error_masks),
        ).all()


@pytest.mark.parametrize("max_distance, bucket_rows", [(4, 512), (4, 6), (2, 40)])
def test_groups_match_brute_force(spark, max_distance, bucket_rows):
    rng = random.Random(bucket_rows)
    texts = [*EDGE_CASE_TEXTS, "TWO words"]
    # Each text differs from the previous one by a word, so near-duplicate pairs form chains with gaps.
    for size in (60, 200, 900):
        words = generate_prose(rng, size).split()
        for step in range(70):
            words[rng.randrange(size)] = f"edit{step}"
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    result_rows = find_near_duplicate_groups(
        documents(spark, rows), 4, max_distance, bucket_rows
    ).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result_rows
    ]
    assert_same_rows(unsigned_rows, brute_force(rows, max_distance))


def test_keeps_one_row_per_group(spark):
    rows = [(5, "a b c d e")] * 3 + [(9, "A b c  d e"), (None, "a b c d e")]
    rows += [(None, "x"), (None, "X"), (2, None), (1, "")]
    docs = with_conflicting_columns(
        documents(spark, rows), "doc", "_doc", "first", "rank_no", "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.selectExpr("doc_id", "lower(text)"),
        [(5, "a b c d e"), (None, "x"), (1, "")],
    )
    groups_df = find_near_duplicate_groups(docs).select("component_id", "doc")
    assert_same_rows(
        groups_df,
        [(component_id, "extra") for component_id in (5, 5, 5, 5, 5, None, None, 1, 1)],
    )


def test_empty_tables_and_unsupported_max_distance(spark):
    docs = documents(spark, [])
    assert (
        find_near_duplicate_groups(docs).collect()
        == drop_near_duplicates(docs).collect()
        == []
    )
    with pytest.raises(ValueError):
        find_near_duplicate_groups(docs, max_distance=5)
