import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from histmart.llm.bm25 import (
    LENGTH_WEIGHT,
    SATURATION,
    NUM_TERM_BUCKETS,
    CorpusStatistics,
    InvertedIndex,
    Postings,
)
from histmart.llm.packing import assemble_sequences, pack_documents
from histmart.llm.vocabulary import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def unpack_token_ids(pieces):
    return np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()


def generate_topic_texts(rng, count):
    """Generate (doc_id, text) rows. The last digit of the id selects one of ten topic vocabularies."""
    return [
        (
            n,
            " ".join(
                f"t{n % 10}w{rng.randrange(25)}" for _ in range(rng.randint(8, 30))
            ),
        )
        for n in range(count)
    ]


def build_bm25_scorer(texts):
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(term for counts in term_freqs for term in counts)
    idf = {
        term: math.log1p((len(texts) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_doc_length = sum(counts.total() for counts in term_freqs) / len(texts)

    def score(query_id, doc_id):
        length_norm = SATURATION * (
            1
            - LENGTH_WEIGHT
            + LENGTH_WEIGHT * term_freqs[doc_id].total() / avg_doc_length
        )
        shared_terms = {
            term: n
            for term, n in term_freqs[doc_id].items()
            if term in term_freqs[query_id]
        }
        return sum(
            idf[term] * n * (SATURATION + 1) / (n + length_norm)
            for term, n in shared_terms.items()
        )

    return score


@pytest.mark.parametrize("length, shard_bytes", [(1024, 4 << 20), (100, 20_000)])
def test_packs_each_token_exactly_once_and_fills_sequences(spark, length, shard_bytes):
    rng = random.Random(length)
    texts = [generate_prose(rng, rng.randint(1, 400)) for _ in range(80)]
    texts += [*texts[:5], *EDGE_CASE_TEXTS, "a<|endoftext|>b", " " * 1_100_000 + "x"]
    whitespace_chars = [char for char in map(chr, range(0x3001)) if char.isspace()]
    fragments = [
        "\n",
        "\n",
        " ",
        "\xa0",
        "\u180e",
        "\u200b",
        "a",
        "7",
        "'s",
        "!",
        "<|endoftext|>",
    ]
    texts += [
        "".join(rng.choices([space, space, *fragments], k=400))
        for space in whitespace_chars
    ]
    pieces = pack_documents(
        documents(spark, enumerate(texts)), length, shard_bytes=shard_bytes
    ).collect()

    tokenizer = Tokenizer.from_str(read_tokenizer())
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        doc_pieces, expected = pieces_by_doc[doc_id], tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids + [0]
        assert unpack_token_ids(doc_pieces) == expected and {
            piece.doc_tokens for piece in doc_pieces
        } == {len(expected)}
        assert [piece.start for piece in doc_pieces] + [len(expected)] == [
            0,
            *accumulate(piece.length for piece in doc_pieces),
        ]

    partial_sequences_per_shard = Counter()
    for sequence_id, sequence_pieces in group_pieces(
        pieces, "sequence_id", "offset"
    ).items():
        *offsets, total = 0, *accumulate(piece.length for piece in sequence_pieces)
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total <= length
        partial_sequences_per_shard[sequence_id >> 32] += total < length
    assert max(partial_sequences_per_shard.values()) <= 1


def test_sequences_pack_highest_scoring_unused_neighbours_of_seed(spark):
    rows = generate_topic_texts(random.Random(0), 300)
    pieces = pack_documents(documents(spark, rows), 256, shard_bytes=40_000).collect()
    score = build_bm25_scorer([text for _, text in rows])
    unused_by_shard = defaultdict(set)
    same_topic = []
    for piece in pieces:
        unused_by_shard[piece.sequence_id >> 32].add(piece.doc_id)
    assert len(unused_by_shard) > 1
    for sequence_id, (seed, *neighbours) in sorted(
        group_pieces(pieces, "sequence_id", "offset").items()
    ):
        candidates = unused_by_shard[sequence_id >> 32]
        candidates.discard(seed.doc_id)
        for piece in neighbours:
            assert (piece.score or 0) == pytest.approx(
                score(seed.doc_id, piece.doc_id), rel=1e-5
            )
            assert (piece.score or 0) == pytest.approx(
                max(score(seed.doc_id, doc_id) for doc_id in candidates), rel=1e-5
            )
            candidates.remove(piece.doc_id)
            same_topic.append(piece.doc_id % 10 == seed.doc_id % 10)
            seed = piece if piece.score is None else seed
    assert np.mean(same_topic) > 0.8


def test_sparse_and_dense_term_scores_sum_to_bm25():
    rng = random.Random(3)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(40))
        for _ in range(200)
    ]
    batch = pa.array(texts).cast(pa.binary())
    doc_freqs = np.bincount(
        Postings(batch).terms % NUM_TERM_BUCKETS, minlength=NUM_TERM_BUCKETS
    )
    scores = InvertedIndex(batch, CorpusStatistics(200, 8000, doc_freqs)).scores(0)
    reference_scorer = build_bm25_scorer(texts)
    assert scores[1:] == pytest.approx(
        [reference_scorer(0, doc_id) for doc_id in range(1, 200)], rel=1e-5
    )


def test_heavily_duplicated_rows_are_distributed_across_shards(spark):
    docs = with_conflicting_columns(
        documents(spark, [(7, "the same")] * 900 + [(None, "the same")] * 100),
        "shard",
        "draw",
        "ids",
    )
    pieces = pack_documents(docs, 9, shard_bytes=26_400)
    sequences = assemble_sequences(pieces).collect()
    assert Counter(doc_id for row in sequences for doc_id in row.doc_ids) == {
        7: 900,
        None: 100,
    }
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences)
    assert (
        max(
            Counter(
                row.sequence_id >> 32 for row in sequences for _ in row.doc_ids
            ).values()
        )
        < 150
    )
    assert pack_documents(docs.limit(0)).collect() == []
