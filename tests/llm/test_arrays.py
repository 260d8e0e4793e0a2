"""Test the array utilities against their plain Python equivalents."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from marquee.llm.arrays import (
    BLOCK_BYTES,
    IntHashTable,
    blocks,
    parts,
    prefix_scan,
    concat_ranges,
)


@given(st.lists(st.text(max_size=2), max_size=40))
def test_prefix_scan_preserves_order_for_non_commutative_operations(items):
    assert prefix_scan(np.array(items, object), np.add).tolist() == list(
        accumulate(items)
    )


def test_hash_table_preserves_entries_on_resize():
    keys = np.random.default_rng(0).choice(2**40, 30_000, replace=False)
    table = IntHashTable()
    for batch in np.array_split(keys[:20_000], 9):
        table.put(batch, -batch)
    assert len(table) == 20_000
    assert (table.get(keys[:20_000]) == -keys[:20_000]).all()
    assert (table.get(keys[20_000:]) == IntHashTable.MISSING).all()


def test_concat_ranges_handles_empty_ranges():
    assert concat_ranges(np.array([5, 9, 2]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        2,
        3,
        4,
    ]


def test_blocks_contain_each_value_once_without_splitting():
    values = pa.array(
        [b"skipped", b"", b"a" * (2 * BLOCK_BYTES), b"b", b"", b"c" * BLOCK_BYTES, b"d"]
    )[1:]
    assert [len(block) for block in blocks(values)] == [2, 3, 1]
    assert pa.concat_arrays(list(blocks(values))) == values
    assert not list(blocks(values[:0]))


def test_long_texts_split_only_between_word_and_whitespace():
    block = BLOCK_BYTES * "a"
    chunks, bounds = parts(
        pa.array(["", f"{block}\xa0 é  {block}.\nb", f"{block}{block}", "a b"])
    )
    assert bounds.tolist() == [0, 1, 4, 5, 6]
    assert chunks[1:4].cast(pa.string()).to_pylist() == [
        f"{block}\xa0 é",
        f"  {block}.",
        "\nb",
    ]
