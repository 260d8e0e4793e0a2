"""Load byte-level BPE vocabularies from ``tokenizers`` and ``tiktoken`` files."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merge rules of a byte-level BPE tokenizer."""

    tokens: list[bytes]
    """Token bytes, indexed by token id."""
    merges: np.ndarray
    """Rows of (left id, right id, merged id, rank). The pair with the lowest rank is merged first."""
    special: dict[bytes, int]
    """Special tokens, which are extracted before pre-tokenization and each map to a single id."""
    whole_slices: bool
    """Whether a slice (pre-token) that is already in the vocabulary is emitted directly, skipping merges."""

    def byte_ids(self) -> np.ndarray:
        """Return the token id of each of the 256 byte values."""
        byte_to_id = {
            token[0]: token_id
            for token_id, token in enumerate(self.tokens)
            if len(token) == 1
        }
        return np.array([byte_to_id[byte] for byte in range(256)], np.int64)


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Resolve the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return (
        Path(name)
        if os.path.isabs(name)
        else Path(folder or os.environ["TOKENIZER_DIR"], name)
    )


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Read the ``.json`` or ``.tiktoken`` file at :func:`vocabulary_path`."""
    path = vocabulary_path(name, folder)
    if path.suffix == ".json":
        return _build_from_json(json.loads(path.read_bytes()))
    if path.suffix == ".tiktoken":
        lines = (line.split() for line in path.read_bytes().splitlines() if line)
        return _build_from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )
    raise ValueError(f"{name} is neither a .json nor a .tiktoken vocabulary")


def _build_from_ranks(ranks: dict[bytes, int]) -> Vocabulary:
    """Build a vocabulary from tiktoken ranks, where any two tokens can merge if their concatenation is a token."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], token_id, token_id)
        for token, token_id in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return Vocabulary(
        _order_tokens_by_id(ranks),
        np.array(merges, np.int64).reshape(-1, 4),
        {},
        whole_slices=True,
    )


def _build_from_json(config: dict) -> Vocabulary:
    _require_plain_byte_level(config)
    model = config["model"]
    symbol_to_byte = _build_symbol_to_byte_map()
    vocab = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (vocab[left], vocab[right], vocab[left + right], rank)
        for rank, (left, right) in enumerate(pairs)
    ]
    special = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    ids = {
        bytes(map(symbol_to_byte.__getitem__, symbols)): token_id
        for symbols, token_id in vocab.items()
        if symbols.encode() not in special
    }
    return Vocabulary(
        _order_tokens_by_id(ids | special),
        np.array(merges, np.int64).reshape(-1, 4),
        special,
        whole_slices=False,
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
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
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        *(
            char.isspace()
            for token in config["added_tokens"]
            for char in token["content"]
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map .json symbols to bytes. Printable Latin-1 bytes represent themselves; the rest are numbered from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + n): byte for n, byte in enumerate(non_printable)
    }


def _order_tokens_by_id(ids: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ids.values()) + 1)
    for token, token_id in ids.items():
        tokens[token_id] = token
    return tokens
