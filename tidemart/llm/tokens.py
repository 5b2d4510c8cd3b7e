"""Batch-encode texts as token ids using a ``tokenizers`` definition file."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from tidemart.llm.arrays import SPACE, get_bytes_and_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_MAX_RUN_LENGTH = 4096


class Encoder:
    """Produces the same ids as ``Tokenizer.encode`` without adding special tokens.

    Plain byte-level vocabularies use ``tiktoken``, which returns the same ids several times faster.
    It cannot handle very long runs without a word boundary, so those texts fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._quick = _to_tiktoken_encoding(json.loads(definition))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids packed as little-endian uint32 values."""
        fallback_rows = _find_texts_with_long_runs(texts)
        return [
            self._ids(text, row in fallback_rows).astype(TOKEN_ID_DTYPE).tobytes()
            for row, text in enumerate(texts.to_pylist())
        ]

    def _ids(self, text: str, has_long_run: bool) -> np.ndarray:
        if has_long_run or self._quick is None:
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids)
        return self._quick.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return an encoder that is cached per Python worker and reused across its tasks."""
    return Encoder(definition)


def _find_texts_with_long_runs(texts: pa.Array) -> set[int]:
    data, offsets = get_bytes_and_offsets(texts)
    is_visible = np.arange(256) > SPACE
    is_visible[_UNICODE_SPACE_LEAD_BYTES] = False
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == SPACE) & is_visible[data[1:]]
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    return set(
        (
            np.searchsorted(
                offsets, starts[:-1][np.diff(starts) > _MAX_RUN_LENGTH], "right"
            )
            - 1
        ).tolist()
    )


def _to_tiktoken_encoding(config: dict) -> Encoding | None:
    """Convert a plain byte-level BPE tokenizer with ids in merge order to ``tiktoken``; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_features = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        ),
        *(
            a["content"] in b["content"]
            for a in added_tokens
            for b in added_tokens
            if a is not b
        ),
    ]
    if any(unsupported_features) or (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    ) != ("BPE", "ByteLevel", True):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return None
    # The vocabulary maps printable bytes to themselves and all other bytes to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    tokens = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merge_ids)
    )
    return Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks={
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in tokens
        },
        special_tokens={token["content"]: token["id"] for token in added_tokens},
    )
