"""Byte-level BPE vocabularies and pre-tokenization of texts into words."""

import json
import os
import re
from array import array
from collections.abc import Callable
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

from histmart.llm.arrays import to_binary_array, flatten_bytes, is_whitespace

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The pre-tokenization pattern for byte-level BPE.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The characters that pattern treats as whitespace, for use inside a character class.
WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Up to this code point, all Unicode versions of the last ten years agree on letters, digits and whitespace.
_MAX_STABLE_CHAR = chr(0x52F)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Encoder cache limits: the number of text pieces and the size of each piece.
_MAX_CACHED_PIECES = 1 << 19
_MAX_CACHED_PIECE_BYTES = 32


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file, by default the one in ``$TOKENIZER_DIR``. It must be plain byte-level BPE."""
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        ),
        *(re.search(r"\s", token["content"]) for token in config["added_tokens"]),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return content


class Vocabulary:
    """Tokens ordered by rank: the 256 byte tokens, then one token per merge, formed from its two ``parts``."""

    def __init__(self, tokenizer: str):
        config = json.loads(tokenizer)
        self._id_of: dict[str, int] = config["model"]["vocab"]
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        self.tokens = [bytes([byte]) for byte in range(256)]
        self.parts = [(byte, byte) for byte in range(256)]
        token_to_rank = dict(_build_char_to_byte_map())
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left + right in token_to_rank
                or left not in token_to_rank
                or right not in token_to_rank
            ):
                raise ValueError(
                    f"the merge {merge} does not form a new token of two earlier ones"
                )
            token_to_rank[left + right] = len(self.tokens)
            self.parts.append((token_to_rank[left], token_to_rank[right]))
            self.tokens.append(
                self.tokens[token_to_rank[left]] + self.tokens[token_to_rank[right]]
            )
        self.ids = [self._id_of[token] for token in token_to_rank]
        self._merged = {self.parts[rank]: rank for rank in range(256, len(self.parts))}

    def compatible(
        self, left: int, right: int, rank_limit: float = float("inf")
    ) -> bool:
        """Return whether BPE forms two adjacent tokens with no merge below ``rank_limit`` crossing their boundary.

        Merges next to the boundary are undone in reverse order. No pair spanning the boundary may have a
        merge that would apply before either of its tokens is consumed by another merge.
        """
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self.parts[left][1]
            else:
                # Merges of equal rank apply left to right, so the one across the boundary would apply first.
                rank_limit = right + 1
                right = self.parts[right][0]
        return False

    def reachable_ranks(self) -> list[int]:
        """Return the ranks of tokens whose bytes encode to the token itself. No other token occurs in any encoding."""
        reachable = set(range(256))
        for (left, right), rank in self._merged.items():
            if (
                left in reachable
                and right in reachable
                and self.compatible(left, right, rank)
            ):
                reachable.add(rank)
        return sorted(reachable)

    def spellings(self) -> list[bytes]:
        """Return the bytes for each token id, or empty bytes for an unused id."""
        char_to_byte = _build_char_to_byte_map()
        id_to_bytes = {id_: content.encode() for content, id_ in self.added.items()}
        for token, id_ in self._id_of.items():
            id_to_bytes[id_] = (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
        return [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)]


class BatchEncoder:
    """Encodes batches of texts, given a function that encodes one word.

    Texts are split at the start of each whitespace run, which is always a word boundary. Each distinct
    piece in a batch is encoded once, and frequent pieces are cached for later batches.
    """

    def __init__(
        self, added_tokens: dict[str, int], encode_word: Callable[[bytes], list[int]]
    ):
        self._added = added_tokens
        self._encode_word = encode_word
        self._has_plain_added = any(map(str.isalpha, added_tokens))
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._split_at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._settled_words = regex.compile(WORD_PATTERN).findall
        self._any_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``texts`` as a flat uint32 array, and each text's offsets into it."""
        data, text_offsets = flatten_bytes(texts)
        is_space = is_whitespace(data)
        split_points = np.flatnonzero(is_space[1:] > is_space[:-1]) + 1
        after_multibyte_space = (data[split_points - 1] >= 0x80) & np.isin(
            data[split_points - 2], _MULTIBYTE_SPACE_BYTES
        )
        split_points = np.sort(
            np.append(split_points[~after_multibyte_space], text_offsets), kind="stable"
        )
        pieces = to_binary_array(data, split_points).dictionary_encode()

        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = [
            ids or self._encode_piece(piece)
            for piece, ids in zip(distinct, map(self._cache.get, distinct))
        ]
        if len(self._cache) >= _MAX_CACHED_PIECES:
            self._cache.clear()
        is_short = (
            np.diff(flatten_bytes(pieces.dictionary)[1]) <= _MAX_CACHED_PIECE_BYTES
        )
        self._cache.update(
            compress(
                zip(distinct, encoded),
                (is_short & (np.bincount(pieces.indices) > 1)).tolist(),
            )
        )

        ids, piece_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        return (
            ids.view(np.uint32),
            piece_offsets[np.searchsorted(split_points, text_offsets)] // 4,
        )

    def _encode_piece(self, piece: bytes) -> bytes:
        if piece.removeprefix(b" ").isalpha() and not self._has_plain_added:
            return array("I", self._encode_word(piece)).tobytes()
        ids = array("I")
        for part in self._split_at_added(piece.decode(errors="replace")):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word in self._words(part):
                    ids.fromlist(self._encode_word(word.encode()))
        return ids.tobytes()

    def _words(self, text: str) -> list[str]:
        if text.isascii() or max(text) <= _MAX_STABLE_CHAR:
            return self._settled_words(text)
        return [text[start:end] for _, (start, end) in self._any_words(text)]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map tokenizer file characters to bytes. Printable bytes represent themselves; the rest use U+0100 onwards."""
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {
        chr(256 + unprintable.index(byte) if byte in unprintable else byte): byte
        for byte in range(256)
    }
