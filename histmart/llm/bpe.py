"""Byte-level BPE using longest matches, a compatibility check and backtracking instead of replaying merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*,
meaning that the pair is the encoding of its own bytes. At each position, the encoder takes the longest
token found by an Aho-Corasick automaton, tries shorter ones until one is compatible with the previous
token, and backtracks if none is. Each position is reached at most once, so the running time is linear
in the text length (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.llm.arrays import sizes_to_offsets, flatten_bytes, concat_ranges
from histmart.llm.frames import (
    utf8_or_empty,
    limit_arrow_batch_size,
    make_text_udf,
    cache_per_worker,
    with_struct_fields,
)
from histmart.llm.vocabulary import BatchEncoder, Vocabulary, read_tokenizer

# The compatibility cache is populated lazily and cleared when it reaches this many pairs.
_MAX_PAIRS = 1 << 18


def encode(
    docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``ids``, the token ids of each full text, using a byte-level BPE file from the tokenizers library.

    As in that library, added tokens are recognized in the text. No tokens are prepended or appended.
    Null or empty text yields no ids, and invalid UTF-8 is treated as U+FFFD. Rows are encoded
    independently, including duplicates, and empty input yields no rows. An existing ``ids`` column is
    replaced; other columns are preserved.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _build_batch_encoder, read_tokenizer(tokenizer_path)
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder().encode(texts)
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))

    ids = make_text_udf(
        docs.sparkSession, encode_batch, "array<int>", slice_bytes=4 << 20
    )(utf8_or_empty(text_col))
    return with_struct_fields(docs, F.struct(ids.alias("ids")))


def decode(
    docs: DataFrame, tokenizer_path: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from each row's token ids, including special tokens.

    Null and unknown ids are skipped, a null list yields an empty string, and invalid UTF-8 is replaced
    with U+FFFD. Rows are decoded independently. An existing ``decoded`` column is replaced; other
    columns are preserved.
    """
    limit_arrow_batch_size(docs.sparkSession)
    token_bytes = pa.array(
        Vocabulary(read_tokenizer(tokenizer_path)).spellings(), pa.binary()
    )
    get_offset_table = cache_per_worker(
        docs.sparkSession, OffsetTable, *flatten_bytes(token_bytes)
    )

    @F.arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return get_offset_table().decode(ids)

    return with_struct_fields(
        docs, F.struct(decode_batch(F.col(ids_col)).alias("decoded"))
    )


class BacktrackingEncoder:
    """BPE encoder for single words. Tokens are indexed by rank, the order in which BPE creates them."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._sizes = [len(token) for token in vocabulary.tokens]
        self._compatible: dict[int, bool] = {}
        ranks = {vocabulary.tokens[rank]: rank for rank in vocabulary.reachable_ranks()}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._longest_prefix: list[int | None] = [None] * len(self._sizes)
        for token, rank in ranks.items():
            self._automaton.add_word(token.decode("latin-1"), rank)
            prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
            self._longest_prefix[rank] = next(
                (ranks[prefix] for prefix in prefixes if prefix in ranks), None
            )
        self._automaton.make_automaton()

    def encode(self, word: bytes) -> list[int]:
        data = word.decode("latin-1")
        sizes = self._sizes
        cache = self._compatible
        vocab_size = len(self._sizes)
        longest_match = [0] * len(data)
        # Matches are ordered by end position, so the longest match at each start is written last.
        for end_index, rank in self._automaton.iter(data):
            longest_match[end_index + 1 - sizes[rank]] = rank

        token_ranks: list[int] = []
        position, candidate = 0, longest_match[0]
        while True:
            is_compatible = not token_ranks or cache.get(
                pair_key := token_ranks[-1] * vocab_size + candidate
            )
            if is_compatible is None:
                if len(cache) >= _MAX_PAIRS:
                    cache.clear()
                is_compatible = cache[pair_key] = self._vocabulary.compatible(
                    token_ranks[-1], candidate
                )
            if is_compatible:
                token_ranks.append(candidate)
                position += sizes[candidate]
                if position == len(data):
                    return [self._vocabulary.ids[rank] for rank in token_ranks]
                candidate = longest_match[position]
            else:
                while self._longest_prefix[candidate] is None:
                    candidate = token_ranks.pop()
                    position -= sizes[candidate]
                candidate = self._longest_prefix[candidate]


class OffsetTable:
    """Lookup table for decoding ids: token ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._data, self._offsets = data, offsets
        self._sizes = np.append(np.diff(offsets), 0)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._sizes) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data = self._data[concat_ranges(self._offsets[ids], self._sizes[ids])].tobytes()
        text_offsets = sizes_to_offsets(self._sizes[ids])[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        return pa.array(
            [
                data[start:end].decode(errors="replace")
                for start, end in pairwise(text_offsets)
            ],
            pa.string(),
        )


def _build_batch_encoder(tokenizer: str) -> BatchEncoder:
    vocabulary = Vocabulary(tokenizer)
    return BatchEncoder(vocabulary.added, BacktrackingEncoder(vocabulary).encode)
