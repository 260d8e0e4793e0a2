"""A common interface over different tokenizer families, exposing the bytes of each token."""

import re
from dataclasses import replace
from functools import cached_property
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from marquee.llm.arrays import lengths_to_bounds, from_ragged, to_ragged
from marquee.llm.bpe import ID_TYPE, Encoder, SliceCache
from marquee.llm.vocabulary import Vocabulary, load_vocabulary, vocabulary_path

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"


class Tokeniser(Protocol):
    """Encodes texts that begin with a space. Special token strings are treated as plain text."""

    tokens: list[bytes]
    """Token bytes, indexed by token id."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""


def load_tokeniser(name: str, folder: str | None = None) -> Tokeniser:
    """Load a SentencePiece ``.model``, or any file supported by :func:`~marquee.llm.vocabulary.load_vocabulary`."""
    path = vocabulary_path(name, folder)
    if path.suffix == ".model":
        return SentencePieceTokeniser(path.read_bytes())
    return ByteBpeTokeniser(load_vocabulary(name, folder))


class ByteBpeTokeniser(Encoder):
    """Byte-level BPE tokenizer."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__(replace(vocabulary, special={}))
        self.tokens = vocabulary.tokens


class SentencePieceTokeniser:
    """Tokenizer for SentencePiece models that add a prefix space and whose pieces never cross a word boundary.

    These models encode each word and its leading spaces independently, so results are cached per word
    on each worker and SentencePiece is only called on a cache miss.
    """

    def __init__(self, model: bytes, cache_bits: int = 19) -> None:
        self._model, self._cache_bits = model, cache_bits
        processor = SentencePieceProcessor(model_proto=model)
        self.tokens = [
            _piece_to_bytes(processor, piece_id)
            for piece_id in range(processor.vocab_size())
        ]
        adds_prefix_space = self.tokens[processor.encode("a")[0]].startswith(b" ")
        if not adds_prefix_space or any(
            re.search(rb"[^ ] ", token) for token in self.tokens
        ):
            raise ValueError(
                "only sentencepiece models that add a space and split at spaces are supported"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        data, text_bounds = to_ragged(texts)
        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_bounds] = True
        word_bounds = np.flatnonzero(is_word_start)
        ids, ids_per_word = self._cache.ids(from_ragged(data, word_bounds))
        return (
            ids,
            lengths_to_bounds(ids_per_word)[np.searchsorted(word_bounds, text_bounds)],
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _cache(self) -> SliceCache:
        return SliceCache(self._encode_words, self._cache_bits)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # SentencePiece adds the prefix space itself, except when the input is empty.
        encoded = self._processor.encode(
            [word[1:].decode() for word in words.to_pylist()], num_threads=1
        )
        encoded = [
            ids or [self._processor.piece_to_id(_SPACE_MARKER)] for ids in encoded
        ]
        lengths = np.fromiter(map(len, encoded), np.int64)
        return from_ragged(
            np.fromiter(chain.from_iterable(encoded), ID_TYPE),
            lengths_to_bounds(lengths),
        )


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    return (
        bytes([int(piece[1:-1], 16)])
        if processor.is_byte(piece_id)
        else piece.replace(_SPACE_MARKER, " ").encode()
    )
