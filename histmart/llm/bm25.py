"""BM25 scoring over one shard of documents, using corpus-wide statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from histmart.llm.arrays import (
    TERM_TRANSLATION_TABLE,
    WordBatch,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)

# Terms are hashed into this many buckets, which bounds the size of the document frequency table.
NUM_TERM_BUCKETS = 1 << 20
# Standard BM25 parameters: k1 (term frequency saturation) and b (document length normalisation).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

# Each posting is packed into one int64 for sorting: the term hash above this many bits of document index.
_DOCUMENT_BITS = 20
# Terms in at least this fraction of a shard's documents use a dense weight row instead of a posting list.
_DENSE_TERM_THRESHOLD = 1 / 16


class TermBatch:
    """The hashed terms of a batch of texts, in order. ``lengths`` holds the number of terms in each text."""

    def __init__(self, texts: pa.Array):
        words = WordBatch(texts, TERM_TRANSLATION_TABLE)
        self.lengths = np.diff(words.bounds)
        self._bounds = words.bounds
        self._shifted = words.hashes().view(np.int64) << _DOCUMENT_BITS

    def min_hashes(self) -> np.ndarray:
        """Return the minimum term hash of each text, or -1 if it has no terms."""
        min_hashes = np.full(len(self.lengths), -1)
        has_terms = self.lengths > 0
        min_hashes[has_terms] = (
            np.minimum.reduceat(self._shifted, self._bounds[:-1][has_terms])
            >> _DOCUMENT_BITS
        )
        return min_hashes


class Postings(TermBatch):
    """One posting per distinct (term, document) pair, sorted by term."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        packed = np.sort(self._shifted | offsets_to_segment_ids(self._bounds))
        offsets = find_run_offsets(packed)
        self.terms, self.documents = np.divmod(
            packed[offsets[:-1]], 1 << _DOCUMENT_BITS
        )
        self.counts = np.diff(offsets)


@dataclass(frozen=True)
class CorpusStatistics:
    """The corpus's document count, total term count and document frequency per term bucket."""

    documents: float
    terms: float
    frequencies: np.ndarray

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency (IDF) of each term."""
        doc_freqs = np.minimum(
            self.frequencies[terms % NUM_TERM_BUCKETS], self.documents
        )
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))


class InvertedIndex:
    """Computes exact BM25 scores within a shard, using all distinct terms of one document as the query."""

    def __init__(self, texts: pa.Array, corpus_stats: CorpusStatistics):
        postings = Postings(texts)
        self._bounds = find_run_offsets(postings.terms)
        self._documents = postings.documents
        self._sizes = np.diff(self._bounds)
        term_ids = offsets_to_segment_ids(self._bounds)
        relative_lengths = (
            postings.lengths * corpus_stats.documents / max(corpus_stats.terms, 1)
        )
        length_norms = SATURATION * (
            1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_lengths
        )
        tf_weights = (
            postings.counts
            * (SATURATION + 1)
            / (postings.counts + length_norms[self._documents])
        )
        self._weights = (
            corpus_stats.rarity(postings.terms[self._bounds[:-1]])[term_ids]
            * tf_weights
        )

        is_dense = self._sizes >= max(_DENSE_TERM_THRESHOLD * len(texts), 2)
        term_to_row = np.cumsum(is_dense) - 1
        dense_idx = np.flatnonzero(is_dense[term_ids])
        self._dense_rows = np.zeros((is_dense.sum(), len(texts)), np.float32)
        self._dense_rows[
            term_to_row[term_ids[dense_idx]], self._documents[dense_idx]
        ] = self._weights[dense_idx]
        # Skip terms that occur in only one document, since they cannot match any other.
        sparse_idx = np.flatnonzero((~is_dense & (self._sizes > 1))[term_ids])
        self._rows_of = _group_by_document(
            term_to_row[term_ids[dense_idx]], self._documents[dense_idx], len(texts)
        )
        self._lists_of = _group_by_document(
            term_ids[sparse_idx], self._documents[sparse_idx], len(texts)
        )

    def scores(self, query_doc_id: int) -> np.ndarray:
        """Score every document against document ``query_doc_id``. The query's own score is not meaningful."""
        term_ids = self._lists_of[query_doc_id]
        posting_idx = concat_ranges(self._bounds[term_ids], self._sizes[term_ids])
        sparse_scores = np.bincount(
            self._documents[posting_idx],
            self._weights[posting_idx],
            len(self._lists_of),
        )
        return sparse_scores + self._dense_rows[self._rows_of[query_doc_id]].sum(axis=0)


def _group_by_document(
    values: np.ndarray, doc_ids: np.ndarray, num_docs: int
) -> list[np.ndarray]:
    order = np.argsort(doc_ids.astype(np.min_scalar_type(num_docs)), kind="stable")
    return np.split(
        values[order], sizes_to_offsets(np.bincount(doc_ids, minlength=num_docs))[1:-1]
    )
