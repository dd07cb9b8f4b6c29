import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from histmart.llm import bpe
from histmart.llm.vocabulary import BatchEncoder, Vocabulary, read_tokenizer
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x85",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
    "the",
    "aaa",
    "12",
    "é",
    "…",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder() -> BatchEncoder:
    vocabulary = Vocabulary(read_tokenizer())
    return BatchEncoder(vocabulary.added, bpe.BacktrackingEncoder(vocabulary).encode)


def assert_same_encoding(encoder, reference_tokenizer, texts):
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(_FRAGMENTS) | strategies.text()).map(
            "".join
        )
    )
)
def test_encode_matches_reference_for_arbitrary_text(encoder, library, texts):
    assert_same_encoding(encoder, library, texts)


def test_encode_matches_reference_across_unicode_planes(encoder, library):
    code_points = [*range(0x600), *range(0x600, 0xD800, 7), *range(0xE000, 0x34000, 13)]
    assert_same_encoding(
        encoder,
        library,
        [f"{chr(code)}'s a{chr(code)} \n{chr(code)}\n\n1" for code in code_points],
    )


def test_encodes_long_words_that_require_backtracking(encoder, library):
    rng = random.Random(1)
    words = [
        "".join(rng.choices(alphabet, k=100_000))
        for alphabet in ("a", "ab", "ethn", "-=", "01", " \n")
    ]
    assert_same_encoding(encoder, library, words)


def test_unreachable_token_is_never_emitted():
    # In this synthetic vocabulary "bc" is merged first, so the "ab" + "c" merge never applies.
    config = json.loads(read_tokenizer())
    byte_tokens = {
        token: id_ for token, id_ in config["model"]["vocab"].items() if len(token) == 1
    }
    config["model"] |= {
        "vocab": byte_tokens | {"bc": 258, "ab": 257, "abc": 256},
        "merges": ["b c", "a b", "ab c"],
    }
    tokenizer_json = json.dumps(config | {"added_tokens": []})
    custom_encoder = BatchEncoder(
        {}, bpe.BacktrackingEncoder(Vocabulary(tokenizer_json)).encode
    )
    assert_same_encoding(
        custom_encoder, Tokenizer.from_str(tokenizer_json), ["abc", "ababcab abc"]
    )


def test_round_trip_in_spark(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "x <|endoftext|>y",
        generate_prose(random.Random(0), 20_000),
        "one",
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "ids", "decoded"
    )
    expected = [
        (library.encode(text or "", add_special_tokens=False).ids, text or "", "extra")
        for text in texts
    ]
    assert_same_rows(
        bpe.decode(bpe.encode(docs)).select("ids", "decoded", "_fields"), expected
    )
    assert bpe.decode(bpe.encode(docs.limit(0))).collect() == []


def test_decode_matches_reference_for_arbitrary_ids(spark, library):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(id_limit) for _ in range(rng.randrange(30))]
        for id_limit in (256, 50_257, 60_000) * 60
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in (*id_lists, [50_256], None, [None, -4, 64])],
        "ids array<int>",
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "<|endoftext|>",
        "",
        "a",
    ]
    assert [row.decoded for row in bpe.decode(df).collect()] == expected


def test_rejects_unsupported_tokenizers(tmp_path):
    path = tmp_path / "lower_case.json"
    path.write_text(
        json.dumps(json.loads(read_tokenizer()) | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        read_tokenizer(str(path))
