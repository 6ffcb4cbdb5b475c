"""Executor-side operations on blocks of the Jaccard join's document-by-n-gram incidence matrix."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paytally.llm.batches import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    positions_within_groups,
    run_starts,
    iter_text_slices,
)
from paytally.llm.words import HASH_MULTIPLIER, split_words

# Columns that contribute to more than this many cells of a tile are multiplied as dense panels.
_SPARSE_CELLS = 256
_PANEL_COLUMNS = 2048


def count_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each ``(key, text)`` batch by key, adding the row count per key as ``copies``."""
    for batch in batches:
        key_codes = batch["key"].dictionary_encode().indices.to_numpy()
        _, first_indices, copies = np.unique(
            key_codes, return_index=True, return_counts=True
        )
        for start in range(0, len(first_indices), 500):
            chunk = slice(start, start + 500)
            yield batch.take(first_indices[chunk]).append_column(
                "copies", pa.array(copies[chunk])
            )


@dataclass(frozen=True)
class Incidence:
    """Incidence matrix operations for a given n-gram width, similarity threshold and number of column blocks."""

    width: int
    threshold: Fraction
    column_blocks: int

    def _entries(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hash and row index of each nonzero entry in a row block, sorted by hash."""
        ngrams, rows, row_offset = [], [], 0
        for texts in iter_text_slices(block["text"].combine_chunks()):
            words = split_words(pc.ascii_lower(texts))
            hashes, ngram_starts = words.ngrams(self.width, keep_short=True)
            ngrams.append(hashes)
            rows.append((words.owners[ngram_starts] + row_offset).astype(np.int32))
            row_offset += len(texts)
        ngrams = np.concatenate(ngrams)
        rows = np.concatenate(rows)
        order = np.argsort(ngrams, kind="stable")
        ngrams, rows = ngrams[order], rows[order]
        unique_indices = run_starts(ngrams, rows)
        return ngrams[unique_indices], rows[unique_indices]

    def column_counts(self, block: pa.Table) -> pa.Table:
        """Compute a row block's column sums, packed into one output row per column block.

        Columns are identified by a 32-bit hash within their block. Collisions do not affect the join result:
        they can only overestimate a sum, and sums are used only to order columns and prune singletons.
        """
        ngrams = self._entries(block)[0]
        starts = run_starts(ngrams)
        columns = ngrams[starts]
        counts = np.diff(starts, append=len(ngrams))
        column_blocks = (
            (columns >> np.uint64(32)) * np.uint64(self.column_blocks) >> np.uint64(32)
        ).astype(np.int64)
        block_offsets = np.append(run_starts(column_blocks), len(columns))
        return pa.table(
            {
                "column_block": column_blocks[block_offsets[:-1]],
                "row_block": np.full(len(block_offsets) - 1, block["block"][0].as_py()),
                "columns": to_binary_array(columns.astype(np.uint32), block_offsets),
                "counts": to_binary_array(
                    np.minimum(counts, 2**16 - 1).astype(np.uint16), block_offsets
                ),
            }
        )

    def column_frequencies(self, partial_counts: pa.Table) -> pa.Table:
        """Sum a column block's partial counts. For each row block, return one byte per column: ``4 * log2(total)``."""
        data, offsets = flatten_bytes(partial_counts["columns"].combine_chunks())
        counts = flatten_bytes(partial_counts["counts"].combine_chunks())[0].view(
            np.uint16
        )
        order = np.argsort(data.view(np.uint32))
        starts = run_starts(data.view(np.uint32)[order])
        sums = np.add.reduceat(counts[order], starts, dtype=np.int64)
        frequencies = np.empty(len(order), np.uint8)
        frequencies[order] = np.repeat(
            (4 * np.log2(sums)).astype(np.uint8), np.diff(starts, append=len(order))
        )
        block_keys = partial_counts.select(["row_block", "column_block"])
        return block_keys.append_column(
            "frequencies", to_binary_array(frequencies, offsets // 4)
        )

    def sparse_rows(self, block: pa.Table, block_frequencies: pa.Table) -> pa.Table:
        """Return each row's ``size`` and, if it shares enough to reach the threshold, its shared n-grams.

        A match requires an overlap of ``threshold * size``. With n-grams sorted rarest first, any matching row
        must therefore contain one from the ``probes`` prefix. The ``anchor`` is a MinHash of the middle of the
        row, which avoids rare edits and common boilerplate, so a cluster of near-duplicates has few anchors.
        """
        ngrams, rows = self._entries(block)
        sizes = np.bincount(rows, minlength=len(block))
        min_overlaps = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        column_frequencies = flatten_bytes(
            block_frequencies.sort_by("column_block")["frequencies"].combine_chunks()
        )[0]
        frequencies = np.repeat(
            column_frequencies, np.diff(run_starts(ngrams), append=len(ngrams))
        )
        shared_counts = np.bincount(rows[frequencies > 0], minlength=len(block))
        shared_counts[shared_counts < min_overlaps] = 0
        shared_indices = np.flatnonzero((frequencies > 0) & (shared_counts > 0)[rows])
        ngrams = ngrams[
            shared_indices[
                np.lexsort((frequencies[shared_indices], rows[shared_indices]))
            ]
        ].view(np.int64)

        row_indices = np.repeat(np.arange(len(block)), shared_counts)
        positions = positions_within_groups(shared_counts)
        prefix_lengths = np.where(
            shared_counts > 0, shared_counts - min_overlaps + 1, 0
        )
        in_middle = (positions >= shared_counts[row_indices] // 4) & (
            positions <= shared_counts[row_indices] // 2
        )
        anchors = np.full(len(block), np.iinfo(np.int64).max)
        np.minimum.at(
            anchors,
            row_indices[in_middle],
            (ngrams[in_middle].view(np.uint64) * HASH_MULTIPLIER).view(np.int64),
        )
        return pa.table(
            {
                "key": block["key"],
                "copies": block["copies"],
                "size": sizes,
                "shared": shared_counts,
                "anchor": pa.array(anchors, mask=shared_counts == 0),
                "probes": pa.ListArray.from_arrays(
                    counts_to_offsets(prefix_lengths),
                    ngrams[positions < prefix_lengths[row_indices]],
                ),
                "ngrams": to_binary_array(ngrams, counts_to_offsets(shared_counts)),
            }
        )

    def tile_links(self, tile: pa.Table) -> pa.Table:
        """Compute overlaps between two bands, or within one band, and link pairs that meet the Jaccard threshold.

        Returns one row per linked text rather than per pair, with its number of ``links`` in this tile,
        counting duplicates, and the ``root`` key of its connected component within the tile.
        """
        tile = tile.sort_by([("band", "ascending"), ("key", "ascending")])
        sizes, copies, bands = (
            tile[name].to_numpy() for name in ("size", "copies", "band")
        )
        data, offsets = flatten_bytes(tile["ngrams"].combine_chunks())
        columns = pa.array(data.view(np.int64)).dictionary_encode().indices.to_numpy()
        rows = np.repeat(np.arange(len(tile), dtype=np.int32), np.diff(offsets) // 8)
        left = np.flatnonzero(bands == bands[0])
        right = np.flatnonzero(bands == bands[-1])
        in_left = rows <= left[-1]
        in_right = rows >= right[0]
        overlaps = sparse_product(
            (rows[in_left], columns[in_left]),
            (rows[in_right] - right[0], columns[in_right]),
            (len(left), len(right)),
        )
        union_sizes = sizes[left, None] + sizes[right] - overlaps
        meets_threshold = (
            overlaps * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )
        has_both_bands = (
            bands[0] == tile["low_band"][0].as_py()
            and bands[-1] == tile["high_band"][0].as_py()
        )
        src, dst = np.nonzero(
            meets_threshold & (left[:, None] < right) & has_both_bands
        )
        dst = dst + right[0]
        link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        roots = tile["key"].take(_component_roots(len(tile), src, dst))
        return pa.table(
            {"key": tile["key"], "root": roots, "links": link_counts.astype(np.int64)}
        ).filter(link_counts > 0)


def sparse_product(
    left: tuple[np.ndarray, np.ndarray],
    right: tuple[np.ndarray, np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute ``left @ right.T`` for two binary matrices in coordinate (COO) format, given as ``(rows, columns)``.

    Columns are processed in panels, using outer products for sparse columns and BLAS for dense ones.
    """
    num_columns = max(left[1].max(), right[1].max()) + 1
    column_counts = [
        np.bincount(columns, minlength=num_columns) for _, columns in (left, right)
    ]
    column_offsets = [counts_to_offsets(counts) for counts in column_counts]
    rows_by_column = [rows[np.argsort(columns)] for rows, columns in (left, right)]

    def gather_entries(side: int, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = column_counts[side][columns]
        rows = rows_by_column[side][
            np.repeat(column_offsets[side][columns], counts)
            + positions_within_groups(counts)
        ]
        return rows, np.repeat(np.arange(len(columns)), counts)

    def split_into_panels(column_mask: np.ndarray) -> list[np.ndarray]:
        columns = np.flatnonzero(column_mask)
        return [
            columns[start : start + _PANEL_COLUMNS]
            for start in range(0, len(columns), _PANEL_COLUMNS)
        ]

    product = np.zeros(shape, np.int64)
    cell_counts = column_counts[0] * column_counts[1]
    for panel in split_into_panels((cell_counts > 0) & (cell_counts <= _SPARSE_CELLS)):
        left_rows, panel_indices = gather_entries(0, panel)
        right_rows, left_indices = gather_entries(1, panel[panel_indices])
        np.add.at(
            product.reshape(-1),
            left_rows[left_indices].astype(np.int64) * shape[1] + right_rows,
            1,
        )
    for panel in split_into_panels(cell_counts > _SPARSE_CELLS):
        dense = [np.zeros((num_rows, len(panel)), np.float32) for num_rows in shape]
        for side in (0, 1):
            dense[side][gather_entries(side, panel)] = 1
        product += (dense[0] @ dense[1].T).astype(np.int64)
    return product


def _component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given the edges ``(src, dst)``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
