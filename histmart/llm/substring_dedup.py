"""Remove substrings that occur earlier in the corpus, detected through shared recompression symbols.

1. Recompression assigns each word window an anchor symbol shared by all identical windows. Consecutive
   windows with the same anchor form a *span*, and spans are shuffled instead of individual windows.
2. Spans are grouped by anchor. A span identical to an earlier one is a duplicate in full. Of the rest,
   a span is new if no different span shares its anchor, and is otherwise a *candidate*.
3. The windows of the candidate spans are verified individually.

Both comparisons rely on 128 bits of hashes. Before each shuffle, a task deduplicates locally and sends
only one row per key to that key's group. A passage shared by a third of all documents therefore causes
no more skew than a key in an aggregation with a map-side combine.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histmart.llm.arrays import (
    WordBatch,
    combine_hashes,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    iter_batch_slices,
)
from histmart.llm.frames import (
    utf8_or_empty,
    document_key,
    limit_arrow_batch_size,
    unique_column_name,
    with_struct_fields,
    with_lookup_columns,
)
from histmart.llm.recompression import (
    MAX_WINDOW,
    find_window_anchors,
    compute_window_fingerprints,
)

# A span is ``count`` consecutive windows, starting at word ``start``, in the document keyed by (doc, tie).
# ``repeats`` means an identical span occurs earlier; ``varies`` means a different span shares the anchor.
_SPAN_SCHEMA = "anchor long, fingerprint long, doc long, tie long, start int, count int, repeats boolean, varies boolean"
_SPAN_DTYPE = np.dtype(
    {
        "names": [
            "anchor",
            "fingerprint",
            "doc",
            "tie",
            "start",
            "count",
            "repeats",
            "varies",
        ],
        "formats": ["i8", "i8", "i8", "i8", "i4", "i4", "?", "?"],
    }
)
_RESULT_SCHEMA = "kept_text binary, n_words long, n_removed long, removed_spans array<struct<start long, end long>>"
# Number of spans a task buffers before deduplicating them, which bounds its memory use.
_ROWS_AT_ONCE = 1 << 19


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the input.

    Earlier means in a document with a smaller integer id, or at an earlier position in the same document.
    Returns each input row with ``kept_text``, ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based
    word indices, end exclusive). Whitespace in the remaining text is preserved.

    Null texts are treated as empty, and texts shorter than one window are unchanged. Texts are never
    truncated. Null ids sort last, and different texts with the same id are ordered by their hash. Rows with
    the same id and text count as one document and get the same result. Empty input gives empty output.
    Other columns are preserved unless a result column overwrites them.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must lie between 1 and {MAX_WINDOW}")
    limit_arrow_batch_size(docs.sparkSession)
    doc_key = dict(zip(("doc", "tie"), document_key(id_col, text_col)))
    spans_col = unique_column_name(docs, "stretches")

    def join_spans_to_docs(spans: DataFrame) -> DataFrame:
        doc_spans = F.collect_set(F.struct("start", "count", "repeats"))
        return with_lookup_columns(
            docs, doc_key, spans.groupBy(*doc_key).agg(doc_spans.alias(spans_col))
        )

    doc_cols = [
        *(col.alias(name) for name, col in doc_key.items()),
        utf8_or_empty(text_col).alias("text"),
    ]
    spans = _flag_duplicate_spans(
        docs.select(*doc_cols), partial(_stretches, window=window)
    )
    candidates = join_spans_to_docs(spans.filter("repeats or varies")).select(
        *doc_cols, F.col(spans_col).alias("stretches")
    )
    windows = _flag_duplicate_spans(
        candidates.filter("stretches is not null"),
        partial(_windows_to_verify, window=window),
    )

    @F.arrow_udf(_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[rows], repeats[rows], window)
                for rows in iter_batch_slices(texts)
            ]
        )

    result = with_struct_fields(
        join_spans_to_docs(windows.filter("repeats")),
        remove_spans_udf(utf8_or_empty(text_col), F.col(spans_col)),
    )
    return result.drop(spans_col).withColumn(
        "kept_text", F.col("kept_text").cast("string")
    )


def _flag_duplicate_spans(
    texts: DataFrame, extract_spans: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Extract spans from ``texts`` and set ``repeats`` and ``varies`` by comparing spans with the same anchor."""

    def flag_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            buffer.append(extract_spans(chunk))
            if sum(map(len, buffer)) >= _ROWS_AT_ONCE:
                yield from _flag_local_duplicates(buffer)
        if buffer:
            yield from _flag_local_duplicates(buffer)

    anchor_window = Window.partitionBy("anchor").orderBy(
        "fingerprint", "doc", "tie", "start"
    )
    unbounded_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matches_prev = {
        name: F.lag(name).over(anchor_window).eqNullSafe(F.col(name))
        for name in ("fingerprint", "doc", "tie", "start")
    }
    return texts.mapInArrow(flag_partition, _SPAN_SCHEMA).withColumns(
        {
            "repeats": F.col("repeats")
            | matches_prev["fingerprint"]
            & ~(matches_prev["doc"] & matches_prev["tie"] & matches_prev["start"]),
            "varies": F.max("varies").over(unbounded_window)
            | (
                F.min("fingerprint").over(unbounded_window)
                != F.max("fingerprint").over(unbounded_window)
            ),
        }
    )


def _flag_local_duplicates(buffer: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Flag duplicate spans in ``buffer`` and clear it. Only one span per anchor keeps it as its shuffle key."""
    spans = np.concatenate(buffer)
    buffer.clear()
    order = np.flatnonzero(~spans["repeats"])
    sort_keys = ("anchor", "fingerprint", "doc", "tie", "start")
    order = order[np.lexsort([spans[name][order] for name in reversed(sort_keys)])]
    order = order[is_run_start(*(spans[name][order] for name in sort_keys))]
    is_first = is_run_start(spans["anchor"][order], spans["fingerprint"][order])
    spans["repeats"][order[~is_first]] = True

    distinct_spans = spans[order[is_first]]
    shares_prev_anchor = ~is_run_start(distinct_spans["anchor"])
    distinct_spans["varies"] = shares_prev_anchor | np.roll(shares_prev_anchor, -1)
    distinct_spans["anchor"][shares_prev_anchor] ^= distinct_spans["fingerprint"][
        shares_prev_anchor
    ]
    for flagged in (distinct_spans, _merge_adjacent_spans(spans[spans["repeats"]])):
        yield from pa.table(
            {name: flagged[name] for name in _SPAN_DTYPE.names}
        ).to_batches(1 << 16)


def _merge_adjacent_spans(repeats: np.ndarray) -> np.ndarray:
    """Merge adjacent duplicate spans. They need no further comparison, so they are shuffled by document."""
    cumulative_gaps = repeats["start"] - (
        np.cumsum(repeats["count"]) - repeats["count"]
    )
    run_starts = np.flatnonzero(
        is_run_start(repeats["doc"], repeats["tie"], cumulative_gaps)
    )
    merged = repeats[run_starts]
    merged["count"] = np.add.reduceat(repeats["count"], run_starts)
    merged["anchor"], merged["fingerprint"] = merged["doc"] ^ merged["tie"], 0
    return merged


def _build_spans(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns: np.ndarray | int
) -> np.ndarray:
    """Build span records for the documents at ``row_indices`` in ``batch``."""
    spans = np.zeros(len(row_indices), _SPAN_DTYPE)
    for name, values in (
        {key: batch[key].to_numpy()[row_indices] for key in ("doc", "tie")} | columns
    ).items():
        spans[name] = values
    return spans


def _flatten_spans(span_lists: pa.Array) -> list[np.ndarray]:
    """Flatten a column of span lists into row indices, starts, counts and duplicate flags."""
    row_indices = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0)
    )
    return [
        row_indices,
        *(
            field.to_numpy(zero_copy_only=False)
            for field in span_lists.flatten().flatten()
        ),
    ]


def _stretches(batch: pa.RecordBatch, window: int) -> np.ndarray:
    words = WordBatch(batch["text"])
    hashes = words.hashes()
    window_counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], window_counts)
    anchors, anchor_starts = find_window_anchors(hashes, window)
    span_offsets = find_run_offsets(
        anchor_starts[window_starts], anchors[window_starts]
    )
    span_starts = window_starts[span_offsets[:-1]]
    row_indices = np.searchsorted(words.bounds, span_starts, "right") - 1
    return _build_spans(
        batch,
        row_indices,
        anchor=anchors[span_starts],
        fingerprint=np.add.reduceat(
            compute_window_fingerprints(combine_hashes(hashes, 1), window)[
                window_starts
            ],
            span_offsets[:-1],
        ),
        start=span_starts - words.bounds[row_indices],
        count=np.diff(span_offsets),
    )


def _windows_to_verify(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Expand candidate spans into windows keyed by two independent fingerprints. Known duplicates pass through."""
    row_indices, starts, counts, is_duplicate = _flatten_spans(batch["stretches"])
    duplicates = _build_spans(
        batch,
        row_indices[is_duplicate],
        start=starts[is_duplicate],
        count=counts[is_duplicate],
        repeats=True,
    )
    duplicates = duplicates[
        np.lexsort((starts[is_duplicate], row_indices[is_duplicate]))
    ]
    row_indices = np.repeat(row_indices[~is_duplicate], counts[~is_duplicate])
    starts = concat_ranges(starts[~is_duplicate], counts[~is_duplicate])
    words = WordBatch(batch["text"])
    hashes = words.hashes()
    window_starts = words.bounds[row_indices] + starts
    anchor, fingerprint = (
        compute_window_fingerprints(combine_hashes(hashes, seed), window)[window_starts]
        for seed in (1, 2)
    )
    return np.append(
        duplicates,
        _build_spans(
            batch,
            row_indices,
            anchor=anchor,
            fingerprint=fingerprint,
            start=starts,
            count=1,
        ),
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array, window: int) -> pa.Array:
    words = WordBatch(texts)
    row_indices, starts, counts, _ = _flatten_spans(repeats)
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[
        concat_ranges(words.bounds[row_indices] + starts, counts + window - 1)
    ] = True
    row_indices = offsets_to_segment_ids(words.bounds)
    run_offsets = find_run_offsets(is_removed, row_indices)
    span_starts = run_offsets[:-1][is_removed[run_offsets[:-1]]]
    span_ends = run_offsets[1:][is_removed[run_offsets[:-1]]]
    row_indices = row_indices[span_starts]

    # Remove each span's trailing whitespace too, or its leading whitespace if the span ends the text.
    at_text_start = span_starts == words.bounds[row_indices]
    at_text_end = span_ends == words.bounds[row_indices + 1]
    prev_word_ends = np.where(
        at_text_start, words.text_starts[row_indices], words.ends[span_starts - 1]
    )
    cut_starts = np.where(at_text_end, prev_word_ends, words.starts[span_starts])
    cut_ends = np.where(
        at_text_end,
        words.text_starts[row_indices + 1] - 1,
        words.starts.take(span_ends, mode="clip"),
    )
    span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    segment_starts = np.insert(
        cut_ends, span_offsets[:-1], words.text_starts[:-1]
    ).tolist()
    segment_ends = np.insert(
        cut_starts, span_offsets[1:], words.text_starts[1:] - 1
    ).tolist()
    kept_segments = pa.array(
        [words.data[start:stop] for start, stop in zip(segment_starts, segment_ends)],
        pa.binary(),
    )
    kept_segments = pa.ListArray.from_arrays(
        span_offsets + np.arange(len(texts) + 1), kept_segments
    )

    spans = pa.StructArray.from_arrays(
        [
            span_starts - words.bounds[row_indices],
            span_ends - words.bounds[row_indices],
        ],
        ["start", "end"],
    )
    return pa.record_batch(
        {
            "kept_text": pc.binary_join(kept_segments, b""),
            "n_words": np.diff(words.bounds),
            "n_removed": np.bincount(
                row_indices, span_ends - span_starts, len(texts)
            ).astype(np.int64),
            "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
        }
    ).to_struct_array()
