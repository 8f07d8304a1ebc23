"""Exact top-k search by inner product on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

Each block of rows is stored as one bitmap per attribute and bit position. Scores are summed on
those bitmaps with AND, OR and XOR, 64 rows per machine word. The top rows are then selected from
the most significant bit downward, without decoding the other rows' scores.

A *bit-sliced integer* is an array whose first axis indexes its bits, least significant first.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, desc, floor, lit, transform

from tallyhouse.llm import vectors
from tallyhouse.llm.tasks import ship_library

_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_BLOCK_SCHEMA = "block int, dims int, ids binary, lowest binary, slices binary"

# Keeping squared norms below this limit ensures that inner products fit in 64 bits.
_MAX_SQUARED_NORM = 9e18

# Queries are batched so that their bitmaps for one bit position fill about this many machine words.
_WORDS_PER_BATCH = 1 << 17


class BitSlicedIndex(NamedTuple):
    """An index of vectors quantised by ``scale``. ``table`` has one row of bitmaps per block."""

    table: DataFrame
    blocks: int
    scale: float


def build_index(
    rows: DataFrame,
    scale: float = 64,
    key: str = "vec_id",
    vector_col: str = "embedding",
    block_components: int = vectors.BLOCK_COMPONENTS,
) -> BitSlicedIndex:
    """Build a bit-sliced index, quantising each vector component ``x`` to ``floor(scale * x)``.

    A row is dropped if its key is null, or if its vector is null or empty, has a null or non-finite
    component, or has a norm large enough to overflow a score. Other columns are ignored.
    """
    ship_library(rows.sparkSession)
    quantised_df = _quantise_vectors(rows, scale, key, vector_col)
    num_blocks = vectors.get_block_count(quantised_df, block_components)
    by_block = vectors.assign_blocks(quantised_df, num_blocks).groupBy("block", "dims")
    return BitSlicedIndex(
        by_block.applyInArrow(_bit_slice_block, _BLOCK_SCHEMA), num_blocks, scale
    )


def top_k(
    index: BitSlicedIndex,
    queries: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are quantised and filtered like indexed rows. Candidates are rows with the query's
    dimension and a different key; if there are fewer than ``k``, all are returned. Ties are broken
    by the smaller key. Duplicate rows are separate candidates, and queries with the same key share
    one ranking. The result is empty if the index is empty or there are no queries.
    """

    def search_block(block: pa.Table, query_table: pa.Table) -> pa.Table:
        ids, min_values, slices = (
            np.frombuffer(block[name][0].as_buffer(), dtype)
            for name, dtype in (("ids", "<i8"), ("lowest", "<i8"), ("slices", "<u8"))
        )
        signed_slices = _with_complements(
            slices.reshape(-1, len(min_values), -(-len(ids) // 64))
        )
        query_ids = query_table["id"].to_numpy()
        weights = vectors.column_to_matrix(query_table, "vector", np.int64)
        results = []
        batch_size = max(
            _WORDS_PER_BATCH // (len(min_values) * signed_slices.shape[2]), 1
        )
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(query_table), batch_size)
        ):
            sums = _weighted_sums(signed_slices, weights[batch])
            query_idx, row_idx = _select_top_k_rows(
                sums, _to_bitmaps(ids != query_ids[batch, None]), k
            )
            # Attributes are stored relative to their minimum, and complements to their upper bound.
            offsets = np.where(
                weights[batch] < 0,
                min_values + (1 << len(signed_slices)) - 1,
                min_values,
            )
            scores = (
                _decode_sums(sums, query_idx, row_idx)
                + (weights[batch] * offsets).sum(axis=1)[query_idx]
            )
            results.append(
                pa.table(
                    [query_ids[batch][query_idx], ids[row_idx], scores], _MATCH_SCHEMA
                )
            )
        return pa.concat_tables(results).combine_chunks()

    query_df = _quantise_vectors(queries, index.scale, key, vector_col).distinct()
    matches_df = vectors.search_blocks(
        index.table, index.blocks, query_df, search_block, _MATCH_SCHEMA
    )
    return vectors.merge_top_k(matches_df, desc("score"), k)


def _quantise_vectors(
    df: DataFrame, scale: float, key: str, vector_col: str
) -> DataFrame:
    squared_norm = aggregate(
        "vector",
        lit(0.0),
        lambda acc, x: acc + (F.abs(x.cast("double") * scale) + 1) ** 2,
    )
    valid_df = vectors.filter_finite_vectors(df, key, vector_col).where(
        squared_norm < _MAX_SQUARED_NORM
    )
    quantised_col = transform("vector", lambda x: floor(x.cast("double") * scale))
    return valid_df.withColumn("vector", quantised_col)


def _bit_slice_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    values = vectors.column_to_matrix(rows, "vector", np.int64)
    min_values = values.min(axis=0)
    deltas = (values - min_values).T
    bit_positions = range(max(int(deltas.max()).bit_length(), 1))
    slices = np.stack([_to_bitmaps(deltas >> bit & 1) for bit in bit_positions])
    payload = {"ids": rows["id"].to_numpy(), "lowest": min_values, "slices": slices}
    keys = {name: rows[name][:1] for name in ("block", "dims")}
    return pa.table(keys | {name: [array.tobytes()] for name, array in payload.items()})


def _to_bitmaps(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and row index of every set bit, sorted by bitmap and then row."""
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    bits = np.unpackbits(
        bitmaps[bitmap_idx, word_idx].view(np.uint8), bitorder="little"
    )
    entry_idx, bit_idx = np.divmod(np.flatnonzero(bits), 64)
    return bitmap_idx[entry_idx], 64 * word_idx[entry_idx] + bit_idx


def _with_complements(slices: np.ndarray) -> np.ndarray:
    """Append the attributes' complements, for negative weights, and one all-zero attribute."""
    return np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)


def _ripple_carry_add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced integers using a ripple-carry adder on whole bitmaps."""
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    total = np.empty((len(longer) + 1, *longer.shape[1:]), np.uint64)
    carry = total[-1]
    carry[...] = 0
    for bit, bit_slice in enumerate(longer):
        partial = bit_slice ^ shorter[bit] if bit < len(shorter) else bit_slice
        np.bitwise_xor(partial, carry, out=total[bit])
        carry &= partial
        if bit < len(shorter):
            carry |= bit_slice & shorter[bit]
    return total


def _weighted_sums(signed_slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each query's bit-sliced weighted sum of the attributes, up to a constant offset.

    Uses shift-and-add: for each weight bit, most significant first, the running sum is doubled and
    the attributes whose weight has that bit set are added by pairwise tree reduction.
    """
    dims = weights.shape[1]
    magnitudes = np.abs(weights)
    attributes = np.arange(dims) + dims * (weights < 0)
    zero = np.zeros((1, len(weights), signed_slices.shape[2]), np.uint64)
    sums = zero
    for bit in reversed(range(int(magnitudes.max()).bit_length())):
        has_bit = magnitudes >> bit & 1
        selected = np.sort(np.where(has_bit, attributes, 2 * dims), axis=1)
        terms = signed_slices.take(selected[:, : has_bit.sum(axis=1).max()].T, axis=1)
        sums = np.concatenate([zero, sums])
        while count := terms.shape[1]:
            if count % 2:
                sums = _ripple_carry_add(sums, terms[:, -1])
                sums = sums if sums[-1].any() else sums[:-1]
            terms = _ripple_carry_add(
                terms[:, : count // 2], terms[:, count // 2 : count // 2 * 2]
            )
    return sums


def _select_top_k_rows(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query and row indices of each query's ``k`` candidates with the highest sums.

    ``selected`` rows are known to be in the top k, and ``tied`` rows equal the k-th best in all
    bits so far. Rows still tied after the last bit fill the remaining slots in ID order.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in sums[::-1]:
        tentative = selected | tied & bit_slice
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
    remaining_slots = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64)
    query_idx, row_idx = _find_set_bits(tied)
    in_top_k = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        < remaining_slots[query_idx]
    )
    return tuple(
        map(
            np.concatenate,
            zip(_find_set_bits(selected), (query_idx[in_top_k], row_idx[in_top_k])),
        )
    )


def _decode_sums(
    sums: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Decode the bit-sliced sums at the given query and row indices, modulo 2**64."""
    bits = sums[:64, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64) & 1
    return (
        (bits << np.arange(len(bits), dtype=np.uint64)[:, None])
        .sum(axis=0)
        .view(np.int64)
    )
