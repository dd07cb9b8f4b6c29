"""Near-duplicate detection using SimHash fingerprints joined on Golay-code keys.

Fingerprints are deduplicated first, so exact copies add no further work. They are then bucketed by fuzzy
key, and Hamming distances are verified within each bucket. A skewed bucket is salted into groups, and
each pair of groups gets its own bucket, so no task receives an oversized bucket and no edge is lost.
Each bucket emits a spanning forest of its edges rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.llm.arrays import WordBatch, concat_ranges, find_run_offsets
from histmart.llm.frames import (
    broadcast_if_small,
    utf8_or_empty,
    document_key,
    make_text_udf,
    unique_column_name,
    with_lookup_columns,
)
from histmart.llm.golay import MAX_DISTANCE, fuzzy_keys
from histmart.operators.components import connected_components
from histmart.operators.skew import lookup_join, top_n_per_key
from histmart.runtime import repartition_across_cores
from histmart.sources.scratch import stage

HASH_SEED = 42

_LOWERCASE_TABLE = bytes(range(256)).lower()
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
# Expected number of rows that skew detection samples from a bucket right at the size threshold.
_SAMPLES_PER_BUCKET = 16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each document's ``fingerprint`` (a signed long) and the ``component_id`` of its group.

    A fingerprint bit is set if it is set in over half the XXH64 hashes of the full text's shingles, with
    A-Z lowercased. A text shorter than ``shingle_words`` is one shingle. Documents are linked if their Hamming
    distance is at most ``max_distance``, and ``component_id`` is the minimum id in the connected component.

    Null and blank texts have fingerprint 0 and are linked as usual. Rows with a null id are included,
    and a group of only such rows has a null ``component_id``. Duplicate rows are preserved, and empty input
    gives empty output. Other columns pass through unless a result column replaces them.
    """
    members = _assign_groups(
        docs, shingle_words, max_distance, bucket_rows, id_col, text_col
    )
    results = members.select(
        "doc", "tie", "fingerprint", F.col("first.id").alias("component_id")
    )
    return with_lookup_columns(
        docs, dict(zip(("doc", "tie"), document_key(id_col, text_col))), results
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by :func:`find_near_duplicate_groups`.

    The row with the minimum id is kept. Null ids sort last, and ties are broken by row hash.
    """
    members = _assign_groups(
        docs, shingle_words, max_distance, bucket_rows, id_col, text_col
    )
    key_cols = {
        unique_column_name(docs, name): expr
        for name, expr in zip(("doc", "tie"), document_key(id_col, text_col))
    }
    canonical_keys = (
        members.filter("doc = first.doc and tie = first.tie")
        .select("doc", "tie")
        .toDF(*key_cols)
    )
    row_hash_col = unique_column_name(docs, "draw")
    keyed = docs.withColumns(
        key_cols | {row_hash_col: F.xxhash64(F.struct("*").cast("string"))}
    )
    deduplicated = keyed.select(*key_cols, row_hash_col, F.struct("*").alias("row"))
    deduplicated = top_n_per_key(deduplicated, list(key_cols), [F.asc(row_hash_col)], 1)
    return (
        deduplicated.join(canonical_keys, list(key_cols), "left_semi")
        .select("row.*")
        .drop(*key_cols, row_hash_col)
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash fingerprint of each UTF-8 text in a batch."""
    words = WordBatch(texts, _LOWERCASE_TABLE)
    data, offsets = words.single_spaced()
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, words.bounds[text_indices + 1])
    digest = xxhash.xxh64_intdigest
    spans = zip(offsets[starts].data, (offsets[ends] - 1).data)
    hashes = np.fromiter(
        (digest(data[start:end], HASH_SEED) for start, end in spans), "<u8", len(starts)
    )

    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    histograms = (
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts))
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    )


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    bucket_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each distinct document's key (doc, tie), its fingerprint and its group's canonical document (``first``)."""
    if shingle_words < 1 or bucket_rows < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingle_words and bucket_rows must be positive, and max_distance 0 to {MAX_DISTANCE}"
        )
    doc_key, tiebreaker = document_key(id_col, text_col)
    key_struct = F.struct(
        doc_key.alias("doc"),
        tiebreaker.alias("tie"),
        F.col(id_col).cast("long").alias("id"),
    )
    fingerprint_udf = make_text_udf(
        docs.sparkSession, partial(fingerprints, shingle_words=shingle_words), "long"
    )
    members = stage(
        docs.select(
            key_struct.alias("own"),
            fingerprint_udf(utf8_or_empty(text_col)).alias("fingerprint"),
        ).distinct()
    )

    components = connected_components(
        _build_edges(
            members.select("fingerprint").distinct(), max_distance, bucket_rows
        )
    )
    members = lookup_join(
        members, components.toDF("fingerprint", "component"), ["fingerprint"]
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    canonical_keys = members.groupBy("component").agg(F.min("own").alias("first"))
    return lookup_join(members, canonical_keys, ["component"]).select(
        "own.doc", "own.tie", "fingerprint", "first"
    )


def _build_edges(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Build a reduced set of fingerprint edges with the same connected components as the full similarity graph."""
    # Sampling only affects load balancing: a bucket whose size is misestimated still finds all its edges.
    stride = max(bucket_rows // _SAMPLES_PER_BUCKET, 1)
    sample_counts = (
        _add_bucket_keys(
            distinct_fingerprints.filter(
                F.pmod(F.hash("fingerprint"), F.lit(stride)) == 0
            )
        )
        .groupBy("key")
        .count()
    )
    n_groups = F.ceil(F.col("count") * stride / bucket_rows)
    skewed_keys = stage(
        sample_counts.select("key", n_groups.alias("groups")).filter("groups > 1")
    )

    keyed = lookup_join(
        _add_bucket_keys(repartition_across_cores(distinct_fingerprints)),
        broadcast_if_small(skewed_keys, skewed_keys.count()),
        ["key"],
    )
    salted = keyed.fillna({"groups": 1}).selectExpr(
        "key",
        "fingerprint",
        "pmod(xxhash64(fingerprint), groups) as own",
        "explode(sequence(0, groups - 1)) as other",
    )
    buckets = salted.selectExpr(
        "xxhash64(key, least(own, other), greatest(own, other)) as bucket",
        "fingerprint",
    )
    sorted_buckets = buckets.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_buckets.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance),
        "node long, neighbour long",
    )


def _add_bucket_keys(distinct_fingerprints: DataFrame) -> DataFrame:
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, keys = fuzzy_keys(batch["fingerprint"].to_numpy())
            yield pa.record_batch(
                {"key": keys, "fingerprint": batch["fingerprint"].take(indices)}
            )

    return distinct_fingerprints.mapInArrow(add_keys, "key long, fingerprint long")


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join sorted rows within each bucket. Buffer each batch's last bucket, as it may continue in the next."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _build_spanning_forest(*complete, max_distance)
    yield _build_spanning_forest(*pending, max_distance)


def _build_spanning_forest(
    buckets: np.ndarray, simhashes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link each fingerprint to the minimum of its connected component, using only edges within these buckets."""
    offsets = find_run_offsets(buckets)
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
    bits = simhashes.view(np.uint64)
    indices = np.arange(len(buckets))
    edges = [np.empty((2, 0), np.int64)]
    for gap in range(1, np.diff(offsets).max(initial=0)):
        indices = indices[indices + gap < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + gap]) <= max_distance
        ]
        edges.append([simhashes[matches], simhashes[matches + gap]])

    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.record_batch({"node": nodes, "neighbour": nodes[roots]}).filter(
        nodes != nodes[roots]
    )
