"""Broadcast tokenizer files to the executors and encode texts with a ``tokenizers`` JSON file."""

import json
import os
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# The regex that a byte-level pre-tokenizer uses to split text before BPE merges.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that a byte-level vocabulary stores unescaped; the others map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# tiktoken's regex engine overflows its stack on an unbroken run of about a million characters.
_MAX_TIKTOKEN_TEXT_LENGTH = 200_000


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's contents so that executors don't need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class Encoder:
    """Encodes text to the same ids as ``tokenizers``, without added special tokens, truncation or padding.

    Plain byte-level BPE runs on ``tiktoken`` with the same vocabulary, which produces the same ids much faster.
    """

    def __init__(self, tokenizer_json: bytes):
        self._definition = tokenizer_json.decode()
        self._ranked = _to_tiktoken_encoding(json.loads(tokenizer_json))

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if self._ranked is not None and len(text) <= _MAX_TIKTOKEN_TEXT_LENGTH:
            return self._ranked.encode_to_numpy(text, allowed_special="all")
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


@lru_cache(maxsize=2)
def load_encoder(tokenizer_json: bytes) -> Encoder:
    return Encoder(tokenizer_json)


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    if not _is_plain_byte_level(config):
        return None
    escaped_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = dict(enumerate(escaped_bytes, start=256))
    specials = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in specials
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=specials,
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer only splits on the standard byte-level regex and merges in token id order."""
    model = config["model"]
    pre_tok = config.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pre_tok.get("type") != "ByteLevel"
        or not pre_tok.get("use_regex", True)
    ):
        return False
    unsupported_options = [
        config.get("normalizer"),
        pre_tok.get("add_prefix_space"),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported_options) and merged_ids == list(
        range(256, 256 + len(merged_ids))
    )
