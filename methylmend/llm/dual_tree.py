"""Dual-tree maximum inner product search over two sets of non-negative sparse vectors.

Each set is indexed as a tree whose nodes store the element-wise maximum of their descendants. The
inner product of two nodes is therefore an upper bound on the score of any item-document pair under
them. If that bound is below the lowest k-th best score among those items, all the pairs are pruned.
For a single item and document, the bound is the exact score (based on Ram and Gray, 2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from methylmend.llm.shard_search import TopK

DOCUMENT_FAN_OUT, ITEM_FAN_OUT = 8, 4


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format.

    Row i is the slice ``starts[i]:starts[i + 1]`` of ``terms`` and the integer ``values``.
    """

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sizes(
        cls, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray
    ) -> SparseRows:
        starts = np.zeros(len(sizes) + 1, np.int64)
        np.cumsum(sizes, dtype=np.int64, out=starts[1:])
        return cls(starts, terms, values)

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def row_of_entry(self) -> np.ndarray:
        return np.arange(len(self)).repeat(self.starts[1:] - self.starts[:-1])

    def take(self, row_indices: np.ndarray) -> SparseRows:
        starts = self.starts[row_indices]
        sizes = self.starts[row_indices + 1] - starts
        entries = (starts + sizes - sizes.cumsum()).repeat(sizes)
        entries += np.arange(len(entries))
        return SparseRows.of_sizes(sizes, self.terms[entries], self.values[entries])

    def between(self, start: int, stop: int) -> SparseRows:
        starts = self.starts[start : stop + 1]
        entries = slice(starts[0], starts[-1])
        return SparseRows(starts - starts[0], self.terms[entries], self.values[entries])

    def maxima(self, fan_out: int) -> SparseRows:
        """Reduce each group of ``fan_out`` consecutive rows to its element-wise maximum."""
        keys = (self.row_of_entry // fan_out) << 32 | self.terms
        order = np.argsort(keys)
        offsets = np.flatnonzero(np.diff(keys[order], prepend=-1))
        keys = keys[order[offsets]]
        values = np.maximum.reduceat(self.values[order], offsets)
        return SparseRows.of_sizes(np.bincount(keys >> 32), keys & 0xFFFFFFFF, values)


class MaximaTree:
    """A tree of element-wise maxima whose leaves (level 0) are the non-empty rows, in ``order``.

    Term IDs are assigned by descending frequency. Rows are sorted by their lowest term ID, which
    separates languages and topics, and then by their highest, which clusters duplicates.
    """

    def __init__(self, rows: SparseRows, fan_out: int) -> None:
        nonempty = np.flatnonzero(np.diff(rows.starts))
        keys = [
            op.reduceat(rows.terms, rows.starts[nonempty])
            for op in (np.maximum, np.minimum)
        ]
        self.fan_out = fan_out
        self.order = nonempty[np.lexsort(keys)]
        self.levels = [rows.take(self.order)]
        while len(self.levels) == 1 or len(self.levels[-1]) > 1:
            self.levels.append(self.levels[-1].maxima(fan_out))

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        child_indices = (
            nodes[:, None] * self.fan_out + np.arange(self.fan_out)
        ).ravel()
        return child_indices[child_indices < len(self.levels[level - 1])]


class DocumentTree:
    """A reusable search index over one or more non-empty documents."""

    def __init__(self, ids: np.ndarray, rows: SparseRows) -> None:
        self._vocabulary, vocab_idx, doc_freq = np.unique(
            rows.terms, return_inverse=True, return_counts=True
        )
        self._numbers = np.argsort(np.argsort(-doc_freq, kind="stable"))
        encoded = SparseRows(rows.starts, self._numbers[vocab_idx], rows.values)
        self._tree = MaximaTree(encoded, DOCUMENT_FAN_OUT)
        self._ids = ids[self._tree.order]

    def search(self, items: SparseRows, top_k: TopK) -> int:
        """Update ``top_k`` with each item's positive scores; return the number of pairs scored."""
        vocab_idx = np.searchsorted(self._vocabulary[:-1], items.terms)
        shared = self._vocabulary[vocab_idx] == items.terms
        if not shared.any():
            return 0
        sizes = np.bincount(items.row_of_entry[shared], minlength=len(items))
        encoded = SparseRows.of_sizes(
            sizes, self._numbers[vocab_idx[shared]], items.values[shared]
        )
        item_tree = MaximaTree(encoded, ITEM_FAN_OUT)
        traversal = _DualTreeTraversal(
            item_tree, self._tree, self._ids, len(self._vocabulary), top_k
        )
        root = np.zeros(1, np.int64)
        return traversal.visit(
            len(item_tree.levels) - 1, root, len(self._tree.levels) - 1, 0
        )


class _DualTreeTraversal:
    """Branch-and-bound traversal that tracks the candidate item nodes for each document node."""

    def __init__(
        self,
        items: MaximaTree,
        documents: MaximaTree,
        ids: np.ndarray,
        n_terms: int,
        top_k: TopK,
    ) -> None:
        self._items = items
        self._documents = documents
        self._ids = ids
        self._best = top_k
        self._dense = np.zeros((documents.fan_out, n_terms), np.int64)

    def visit(
        self, item_level: int, item_nodes: np.ndarray, level: int, node: int
    ) -> int:
        start = node * self._documents.fan_out
        children = self._documents.levels[level - 1].between(
            start, start + len(self._dense)
        )
        dense_indices = children.row_of_entry, children.terms
        self._dense[dense_indices] = children.values
        while True:
            bounds = self._bounds(item_level, item_nodes)
            is_candidate = bounds >= self._weakest(item_level, item_nodes)
            # Reach the item leaves one level before the document leaves.
            if item_level <= max(0, level - 2) or not is_candidate.any():
                break
            item_nodes = self._items.children(
                item_level, item_nodes[is_candidate.any(axis=0)]
            )
            item_level -= 1
        self._dense[dense_indices] = 0

        if level == 1:
            child, item = np.nonzero(is_candidate)
            item_indices = self._items.order[item_nodes[item]]
            self._best.admit(
                item_indices, self._ids[start + child], bounds[child, item]
            )
            return len(item_nodes) * len(children)
        return sum(
            self.visit(
                item_level, item_nodes[is_candidate[child]], level - 1, start + child
            )
            for child in np.argsort(-bounds.sum(axis=1, dtype=float))
            if is_candidate[child].any()
        )

    def _bounds(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Compute upper bounds on scores for the current document node.

        The result has one row per child of that node and one column per item node.
        """
        items = self._items.levels[level].take(nodes)
        products = self._dense.take(items.terms, axis=1)
        products *= items.values
        return np.add.reduceat(products, items.starts[:-1], axis=1)

    def _weakest(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the lowest top-k score threshold among the items under each node."""
        order = self._items.order
        if not level:
            return np.maximum(self._best.bars[order[nodes]], 1)
        offsets = np.arange(0, len(order), self._items.fan_out**level)
        return np.maximum(
            np.minimum.reduceat(self._best.bars[order], offsets)[nodes], 1
        )
