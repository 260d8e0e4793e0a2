"""Exact token counts from a tokeniser compiled into finite-state transducers, without producing token ids.

Two deterministic transducers are cascaded. The one in :mod:`~marquee.llm.splitting` marks slice
boundaries. :class:`CountingTransducer` reads the bytes of a slice, and each of its transitions
emits the change in token count caused by that byte.

Neither processes its input sequentially. The input is split into chunks, each chunk becomes a map
from entry state to exit state and count, and a prefix scan composes the maps. As a result, a
million-byte slice takes as few array operations as a page of words.
"""

from array import array
from dataclasses import replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.arrays import (
    IntHashTable,
    blocks,
    lengths_to_bounds,
    parts,
    prefix_scan,
    concat_ranges,
    to_ragged,
)
from marquee.llm.bpe import ID_TYPE, BpeMerger
from marquee.llm.splitting import PreTokeniser
from marquee.llm.vocabulary import Vocabulary
from marquee.llm.workers import map_blocks

_START_STATE = 0
_ROOT_NODE = 0
_NONE = -1


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column to ``docs``, overwriting any existing column of that name.

    Special tokens count as one token each. Null and empty texts have a count of 0, and texts are never
    truncated. Rows are counted independently, without a shuffle: duplicate rows are preserved, other
    columns pass through unchanged, and empty input produces empty output.
    """
    return docs.withColumn(
        "n_tokens", map_blocks(docs, text, TokenCounter(vocabulary), "long")
    )


class CountingTransducer:
    """A deterministic transducer that maps the bytes of a slice to its token count.

    A token sequence is the encoding of its bytes if and only if no two adjacent tokens would have been
    merged across their boundary (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization
    DFA", 2024). An NFA can guess the boundaries by traversing the token trie and tracking the previous
    token. This class is its subset construction: a state lists the active hypotheses, each as a trie node,
    the previous token, and the token count before that boundary minus the count emitted so far. After every
    byte, exactly one hypothesis completes a token, which determines the count. A transition emits 0 or
    less when its byte causes tokens to merge.

    A vocabulary has far more states than a corpus visits, so transitions are compiled lazily.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        left, right, merged, rank = vocabulary.merges.T
        self._rank_of_pair = dict(zip((left << 32 | right).tolist(), rank.tolist()))
        merge_by_token = np.full((3, len(vocabulary.tokens)), _NONE)
        merge_by_token[:, merged] = left, right, rank
        self._left, self._right, self._rank = (
            array("i", row) for row in merge_by_token.tolist()
        )
        self._build_trie(vocabulary)
        self.reset()

    def __len__(self) -> int:
        """Return the number of compiled transitions."""
        return len(self._transitions)

    def reset(self) -> None:
        """Clear the transition cache, invalidating existing state ids."""
        self._states = [array("i", [_ROOT_NODE, _NONE, 0]).tobytes()]
        self._numbers = {self._states[_START_STATE]: _START_STATE}
        self._transitions = IntHashTable()

    def run(
        self,
        states: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process chunks of ``data`` in lockstep from their entry states and return the exit states and counts."""
        states, counts = states.copy(), np.zeros(len(states), np.int64)
        active = np.arange(len(states))
        for step in range(lengths.max(initial=0)):
            active = active[lengths[active] > step]
            transitions = self._moves(states[active] << 8 | data[starts[active] + step])
            states[active] = transitions & 0xFFFFFFFF
            counts[active] += transitions >> 32
        return states, counts

    def _moves(self, keys: np.ndarray) -> np.ndarray:
        """Map ``state << 8 | byte`` keys to ``count << 32 | next_state`` transitions, compiling on a cache miss."""
        transitions = self._transitions.get(keys)
        missing = np.flatnonzero(transitions == IntHashTable.MISSING)
        if len(missing):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            compiled = np.array(
                [self._compile(key >> 8, key & 0xFF) for key in new_keys.tolist()]
            )
            self._transitions.put(new_keys, compiled)
            transitions[missing] = compiled[inverse]
        return transitions

    def _compile(self, state: int, byte: int) -> int:
        fields = iter(array("i", self._states[state]))
        active, completed_token, emitted = [], _NONE, 0
        for node, prev_token, count_offset in zip(fields, fields, fields):
            if child := self._children.get(node << 8 | byte):
                token = self._token_at[child]
                if (
                    completed_token == _NONE
                    and token != _NONE
                    and self._stay_apart(prev_token, token)
                ):
                    completed_token, emitted = token, count_offset + 1
                if self._has_children[child]:
                    active += child, prev_token, count_offset
        active[2::3] = [count_offset - emitted for count_offset in active[2::3]]
        hypotheses = array("i", [*active, _ROOT_NODE, completed_token, 0]).tobytes()
        next_state = self._numbers.setdefault(hypotheses, len(self._states))
        if next_state == len(self._states):
            self._states.append(hypotheses)
        return emitted << 32 | next_state

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo two tokens' merges in reverse order and check that no merge across their boundary applies earlier."""
        rank_limit = len(self._rank_of_pair)
        while left != _NONE:
            if self._rank_of_pair.get(left << 32 | right, rank_limit) < rank_limit:
                return False
            if self._rank[right] >= max(self._rank[left], 0):
                # Merges of equal rank are applied left to right.
                rank_limit = self._rank[right] + 1
                right = self._left[right]
            else:
                rank_limit = self._rank[left]
                left = self._right[left]
        return True

    def _build_trie(self, vocabulary: Vocabulary) -> None:
        """Build a trie of the tokens reachable by merging, i.e. those that encode to themselves."""
        merger = BpeMerger(replace(vocabulary, special={}))
        _, bounds = to_ragged(
            merger.merge(pa.array(vocabulary.tokens, pa.large_binary()))
        )
        self._children, self._token_at, self._has_children = (
            {},
            array("i", [_NONE]),
            bytearray(1),
        )
        for token in np.flatnonzero(np.diff(bounds) == ID_TYPE.itemsize).tolist():
            node = _ROOT_NODE
            for byte in vocabulary.tokens[token]:
                self._has_children[node] = True
                node = self._children.setdefault(node << 8 | byte, len(self._token_at))
                if node == len(self._token_at):
                    self._token_at.append(_NONE)
                    self._has_children.append(False)
            self._token_at[node] = token


class TokenCounter:
    """Counts the tokens in blocks of texts.

    ``max_transitions`` bounds worker memory: once exceeded, the transition cache is cleared before the next block.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        chunk_bytes: int = 16,
        max_transitions: int = 900_000,
    ) -> None:
        left, right, merged, rank = vocabulary.merges.T
        token_ranks = np.full(len(vocabulary.tokens), _NONE)
        token_ranks[merged] = rank
        is_ordered = (
            (token_ranks[merged] == rank)
            & (token_ranks[left] < rank)
            & (token_ranks[right] < rank)
        )
        if vocabulary.whole_slices or not is_ordered.all():
            raise ValueError(
                "counting needs a list of merges that makes each token once, from earlier tokens"
            )
        self._vocabulary = vocabulary
        self._chunk_bytes = chunk_bytes
        self._max_transitions = max_transitions
        self._splitter = PreTokeniser(vocabulary.special)

    def __call__(self, texts: pa.Array) -> pa.Array:
        segments, text_bounds = parts(texts)
        counts = [
            count for block in blocks(segments) for count in self._count_block(block)
        ]
        return pa.array(
            np.diff(lengths_to_bounds(np.array(counts, np.int64))[text_bounds])
        )

    @cached_property
    def _transducer(self) -> CountingTransducer:
        return CountingTransducer(self._vocabulary)

    def _count_block(self, texts: pa.Array) -> np.ndarray:
        if len(self._transducer) > self._max_transitions:
            self._transducer.reset()
        slices, text_bounds = self._splitter.split(texts)
        encoded = slices.dictionary_encode()
        counts = self._count_slices(encoded.dictionary)
        for special_token in self._vocabulary.special:
            if (index := encoded.dictionary.index(special_token).as_py()) >= 0:
                counts[index] = 1
        return np.diff(
            lengths_to_bounds(counts[encoded.indices.to_numpy()])[text_bounds]
        )

    def _count_slices(self, slices: pa.Array) -> np.ndarray:
        data, bounds = to_ragged(slices)
        n_chunks = -(-np.diff(bounds) // self._chunk_bytes)
        starts = np.repeat(bounds[:-1], n_chunks) + self._chunk_bytes * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        remaining = np.repeat(bounds[1:], n_chunks) - starts
        maps = self._chunk_maps(
            data,
            starts,
            np.minimum(remaining, self._chunk_bytes),
            remaining > self._chunk_bytes,
        )
        cumulative_counts = np.append(0, prefix_scan(maps, _compose)[:, 0, 1])
        return np.diff(cumulative_counts[lengths_to_bounds(n_chunks)])

    def _chunk_maps(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        has_next: np.ndarray,
    ) -> np.ndarray:
        """Map each entry state of each chunk to the next chunk's entry index and the emitted count.

        A map only needs to cover its chunk's reachable entry states. Entry 0 is the start state, which
        the transducer returns to at the end of a slice. The rest are the previous chunk's exit states.
        There are few of these, because runs from different states converge quickly.
        """
        entry_states = np.full((len(starts), 1), _START_STATE)
        chunks, columns = np.arange(len(starts)), []
        while len(chunks) or not columns:
            column = np.zeros((len(starts), 2), np.int64)
            exit_states, column[chunks, 1] = self._transducer.run(
                entry_states[chunks, -1], data, starts[chunks], lengths[chunks]
            )
            chunks, exit_states = (
                chunks[has_next[chunks]],
                exit_states[has_next[chunks]],
            )
            unseen = ~(entry_states[chunks + 1] == exit_states[:, None]).any(axis=1)
            entry_states = np.pad(entry_states, ((0, 0), (0, 1)), constant_values=_NONE)
            entry_states[chunks[unseen] + 1, -1] = exit_states[unseen]
            column[chunks, 0] = (
                entry_states[chunks + 1] == exit_states[:, None]
            ).argmax(axis=1)
            columns.append(column)
            chunks = chunks[unseen] + 1
        return np.stack(columns, axis=1)


def _compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compose the maps of adjacent chunk ranges pairwise, applying ``first`` then ``second`` and summing counts."""
    n_maps, n_entries, _ = first.shape
    composed = second.reshape(-1, 2).take(
        first[:, :, 0] + n_entries * np.arange(n_maps)[:, None], axis=0
    )
    composed[:, :, 1] += first[:, :, 1]
    return composed
