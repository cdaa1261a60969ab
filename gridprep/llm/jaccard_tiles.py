"""Filter and verify candidate pairs within a tile, a bounded group of shingle sets."""

import numpy as np
import pyarrow as pa

EDGE_SCHEMA = "a long, b long, n_common long, n_union long"


class Tile:
    """Sets with their ``shared`` shingles and one prefix per ordering, sorted by fraction of exclusive shingles."""

    def __init__(self, table: pa.Table, percent: int):
        table = table.sort_by("oddness")
        self._percent = percent
        self._keys, self._sizes, self._components = (
            table[name].to_numpy().astype(np.int64)
            for name in ("set_key", "size", "component")
        )
        self._prefixes = [
            _OverlapCounter(table[name])
            for name in table.column_names
            if name.startswith("prefix_")
        ]
        self._shared = _OverlapCounter(table["shared"])

    def all_links(self) -> pa.Table:
        """Return an edge for every pair that meets the similarity threshold, with the smaller key first."""
        return self._table(
            np.vstack(
                [self._verified(i, self._comparable(i)) for i in range(len(self._keys))]
            )
        )

    def spanning_links(self) -> pa.Table:
        """Return only the edges that merge two components.

        Each set is compared with earlier sets from other components in exponentially growing batches.
        In a near-duplicate group the first comparison matches, which eliminates the remaining candidates.
        """
        components, edges = self._components, []
        for i in range(len(self._keys)):
            candidates, batch_size = self._comparable(i), 1
            while len(
                candidates := candidates[components[candidates] != components[i]]
            ):
                for edge in self._verified(i, candidates[:batch_size]):
                    if (other_component := components[edge[1]]) != components[i]:
                        edges.append(edge)
                        components[components == components[i]] = other_component
                candidates = candidates[batch_size:]
                batch_size = 8 * batch_size
        return self._table(edges)

    def _comparable(self, i: int) -> np.ndarray:
        """Return the indices of earlier sets that pass the length filter for set ``i``."""
        size = self._sizes[i]
        earlier_sizes = self._sizes[:i]
        return np.flatnonzero(
            100 * np.minimum(earlier_sizes, size)
            >= self._percent * np.maximum(earlier_sizes, size)
        )

    def _verified(self, i: int, candidates: np.ndarray) -> np.ndarray:
        """Return (i, j, n_common, n_union) for each candidate j that passes all prefix filters and the threshold."""
        for prefix in self._prefixes:
            candidates = candidates[prefix.count(i, candidates) > 0]
        n_common = self._shared.count(i, candidates)
        n_union = self._sizes[i] + self._sizes[candidates] - n_common
        pairs = np.column_stack(
            [np.full(len(candidates), i), candidates, n_common, n_union]
        )
        return pairs[100 * n_common >= self._percent * n_union]

    def _table(self, edges: np.ndarray | list[np.ndarray]) -> pa.Table:
        i, j, n_common, n_union = np.array(edges, np.int64).reshape(-1, 4).T
        return pa.table(
            [*np.sort([self._keys[i], self._keys[j]], axis=0), n_common, n_union],
            ["a", "b", "n_common", "n_union"],
        )


class _OverlapCounter:
    """Computes intersection sizes between one list and others in a column. All lists must be non-empty."""

    def __init__(self, lists: pa.ChunkedArray):
        lists = lists.combine_chunks()
        items = lists.flatten().dictionary_encode()
        self._items = items.indices.to_numpy()
        self._marks = np.zeros(len(items.dictionary), np.int8)
        self._lengths = lists.value_lengths().to_numpy()
        self._starts = np.cumsum(self._lengths) - self._lengths

    def count(self, query: int, candidates: np.ndarray) -> np.ndarray:
        query_items = self._items[
            self._starts[query] : self._starts[query] + self._lengths[query]
        ]
        lengths = self._lengths[candidates]
        starts = np.cumsum(lengths) - lengths
        offsets = np.repeat(self._starts[candidates] - starts, lengths)
        self._marks[query_items] = 1
        n_common = np.add.reduceat(
            self._marks[self._items[offsets + np.arange(len(offsets))]],
            starts,
            dtype=np.int64,
        )
        self._marks[query_items] = 0
        return n_common
