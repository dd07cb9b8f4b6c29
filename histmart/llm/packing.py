"""Pack documents into training sequences so that related documents share a context window.

One pass computes document frequencies over the whole corpus. Documents are then partitioned into
equal-sized shards by the MinHash of their terms, which tends to colocate similar documents. Each shard
builds a BM25 index. The first document in a window is its seed, and the seed's highest-scoring unused
neighbours fill the window; if they run out, the next unused document becomes the seed. The last document
is split at the window boundary, and its remainder seeds the next window. As a result, only the last
sequence of a shard needs padding.
"""

import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    iter_batch_slices,
)
from histmart.llm.bm25 import (
    NUM_TERM_BUCKETS,
    CorpusStatistics,
    InvertedIndex,
    Postings,
    TermBatch,
)
from histmart.llm.frames import utf8_or_empty, cache_per_worker, sum_over_partitions
from histmart.llm.vocabulary import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    Vocabulary,
    read_tokenizer,
)

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary, score double"
# MinHash values are bucketed into this many topics, and the size of each topic is measured.
_NUM_TOPICS = 1 << 16
# Per-document overhead added to the text size. This bounds the number of documents per shard.
_DOCUMENT_BYTES = 256


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 1024,
    separator_id: int = 0,
    tokenizer_path: str | None = None,
    shard_bytes: int = 4 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack each document's tokens, followed by a separator, into sequences of ``sequence_length``.

    Returns one row per chunk: ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at
    ``start``, are placed at ``offset`` in ``sequence_id``. ``ids`` stores them as little-endian uint32
    values. ``score`` is the document's BM25 score against its seed, or null for a seed. Sequence ids are
    not contiguous.

    Null or empty text yields only a separator, and long texts span as many sequences as needed. Every row
    is packed, including duplicates and rows with a null id. Score ties are broken by the smaller id. Empty
    input yields no chunks, and other columns are ignored. Packing is deterministic for the same input
    partitions.
    """
    if sequence_length < 1 or not _DOCUMENT_BYTES <= shard_bytes <= 1 << 27:
        raise ValueError(
            "sequence_length must be positive, and shard_bytes between 256 bytes and 128 MB"
        )
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        utf8_or_empty(text_col).alias("text"),
    )
    totals = sum_over_partitions(
        texts.select("text"),
        _accumulate_corpus_stats,
        (2 + NUM_TERM_BUCKETS + _NUM_TOPICS,),
    )
    corpus_counts, doc_frequencies, topic_bytes = _split_totals(totals)
    get_corpus_stats = cache_per_worker(
        spark, CorpusStatistics, *corpus_counts, doc_frequencies
    )
    get_encoder = cache_per_worker(
        spark, _build_encoder, *_build_encoder_tables(read_tokenizer(tokenizer_path))
    )
    topic_starts = np.cumsum(topic_bytes) - topic_bytes

    # Topics occupy consecutive byte ranges that are split into equal shards, so a skewed topic spans many shards.
    @F.arrow_udf("long")
    def assign_shards(batch: pa.Array, random_values: pa.Array) -> pa.Array:
        topics = np.concatenate(
            [
                _assign_topics(TermBatch(batch[row_slice]))
                for row_slice in iter_batch_slices(batch)
            ]
        )
        byte_offsets = (
            topic_starts[topics] + random_values.to_numpy() * topic_bytes[topics]
        )
        return pa.array((byte_offsets // shard_bytes).astype(np.int64))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        shard_texts = shard["text"].combine_chunks()
        separator = np.uint32(separator_id)
        ids = [
            np.append(get_encoder()(text), separator)
            for text in shard_texts.to_pylist()
        ]
        order, scores = _compute_packing_order(
            InvertedIndex(shard_texts, get_corpus_stats()),
            list(map(len, ids)),
            sequence_length,
        )
        first_sequence_id = shard["shard"][0].as_py() << 32
        return _split_into_chunks(
            shard["doc_id"].take(order),
            [ids[i] for i in order],
            scores,
            sequence_length,
            first_sequence_id,
        )

    # Sort first so that a retried task assigns the same random value to each row.
    salted_df = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "draw", F.rand(0)
    )
    sharded_df = salted_df.select(
        "doc_id", "text", assign_shards("text", "draw").alias("shard")
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, _CHUNK_SCHEMA)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate the chunks of each ``sequence_id`` into unpadded ``ids``, with their ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _split_totals(totals: np.ndarray) -> list[np.ndarray]:
    """Split ``totals`` into document and term counts, document frequencies, and bytes per topic."""
    return np.split(totals, [2, 2 + NUM_TERM_BUCKETS])


def _accumulate_corpus_stats(totals: np.ndarray, batch: pa.RecordBatch) -> None:
    corpus_counts, doc_frequencies, topic_bytes = _split_totals(totals)
    for texts in (
        batch["text"][row_slice] for row_slice in iter_batch_slices(batch["text"])
    ):
        postings = Postings(texts)
        corpus_counts += len(texts), postings.lengths.sum()
        np.add.at(doc_frequencies, postings.terms % NUM_TERM_BUCKETS, 1.0)
        np.add.at(
            topic_bytes,
            _assign_topics(postings),
            np.diff(flatten_bytes(texts)[1]) + float(_DOCUMENT_BYTES),
        )


def _assign_topics(terms: TermBatch) -> np.ndarray:
    return terms.min_hashes() % _NUM_TOPICS


def _build_encoder_tables(
    tokenizer: str,
) -> tuple[pa.Table, dict[str, int], np.ndarray]:
    """Build the arguments for :func:`_build_encoder` in a compact form, since each worker keeps them in memory."""
    vocabulary = Vocabulary(tokenizer)
    ranks = vocabulary.reachable_ranks()
    return (
        pa.table({"token": [vocabulary.tokens[rank] for rank in ranks], "rank": ranks}),
        {
            token: rank
            for rank, token in enumerate(vocabulary.added, len(vocabulary.ids))
        },
        np.array([*vocabulary.ids, *vocabulary.added.values()], np.uint32),
    )


def _build_encoder(
    ranks: pa.Table, added: dict[str, int], id_of_rank: np.ndarray
) -> Callable[[bytes], np.ndarray]:
    """Build a tiktoken encoder that returns the same ids as the tokenizers library but is several times faster.

    The word pattern uses a lookahead only to split the last whitespace character from a run before a word.
    Pre-splitting the text at those positions avoids tiktoken's slow regex engine and its limit on long runs.
    """
    mergeable_ranks = dict(zip(*ranks.to_pydict().values()))
    pattern = WORD_PATTERN.replace(r"\s+(?!\S)|", "")
    encoding = tiktoken.Encoding(
        "packing",
        pat_str=pattern,
        mergeable_ranks=mergeable_ranks,
        special_tokens=added,
    )
    not_added_token = "".join(f"(?!{re.escape(token)})" for token in added)
    find_run_ends = re.compile(
        f"[{WHITESPACE_CHARS}][{WHITESPACE_CHARS}]{not_added_token}[^{WHITESPACE_CHARS}]"
    ).finditer

    def encode(data: bytes) -> np.ndarray:
        text = data.decode(errors="replace")
        split_points = (
            0,
            *(match.start() + 1 for match in find_run_ends(text)),
            len(text),
        )
        parts = [
            encoding.encode_to_numpy(text[start:end], allowed_special="all")
            for start, end in pairwise(split_points)
        ]
        return id_of_rank[np.concatenate(parts)]

    return encode


def _compute_packing_order(
    index: InvertedIndex, doc_lengths: list[int], sequence_length: int
) -> tuple[list[int], np.ndarray]:
    """Return the packing order of a shard's documents and the score each was selected with (0 for a seed)."""
    used_mask = np.zeros(len(doc_lengths))
    order, selection_scores = [], []
    remaining, scores = sequence_length, used_mask
    while len(order) < len(doc_lengths):
        best = int(scores.argmax())
        order.append(best)
        selection_scores.append(scores[best])
        is_seed = scores[best] == 0 or doc_lengths[best] > remaining
        used_mask[best] = scores[best] = -np.inf
        remaining = (remaining - doc_lengths[best]) % sequence_length or sequence_length
        if remaining == sequence_length:
            scores = used_mask
        elif is_seed:
            scores = index.scores(best) + used_mask
    return order, np.array(selection_scores)


def _split_into_chunks(
    doc_ids: pa.Array,
    ids: list[np.ndarray],
    scores: np.ndarray,
    sequence_length: int,
    first_sequence_id: int,
) -> pa.Table:
    """Split the concatenated documents into chunks at sequence boundaries."""
    doc_offsets = sizes_to_offsets(list(map(len, ids)))
    split_points = np.union1d(
        doc_offsets, np.arange(0, doc_offsets[-1], sequence_length)
    )
    doc_indices = np.searchsorted(doc_offsets, split_points[:-1], "right") - 1
    sequence_indices, offsets = np.divmod(split_points[:-1], sequence_length)
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": split_points[:-1] - doc_offsets[doc_indices],
            "length": np.diff(split_points),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": offsets,
            "ids": to_binary_array(np.concatenate(ids, dtype="<u4"), split_points),
            "score": pa.array(
                scores[doc_indices], mask=(offsets == 0) | (scores[doc_indices] == 0)
            ),
        }
    )
