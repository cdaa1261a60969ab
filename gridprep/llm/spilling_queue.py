"""An external-memory priority queue that spills sorted runs to files."""

import functools
import heapq
import itertools
import pickle
import uuid
from collections.abc import Iterator

from pyarrow import fs

from gridprep.sources.filesystem import open_filesystem

# Number of items per spill file read, and maximum number of open runs before they are merged into one.
BLOCK_ITEMS = 1024
MOST_RUNS = 64


class SpillingQueue:
    """A min-priority queue of tuples, holding at most twice ``capacity`` items plus one block per file in memory.

    When full, the queue spills its largest half to a sorted file under ``folder``. Each file is deleted
    once it has been read. Items are sorted in bulk; only those pushed during a drain go through a heap.
    """

    def __init__(self, folder: str, capacity: int):
        self._folder = folder
        self._capacity = capacity
        self._items: list[tuple] = []
        self._add = self._items.append
        self._runs: list[tuple[tuple, int, Iterator[tuple]]] = []

    def push(self, item: tuple) -> None:
        """Add an item. Safe to call while the queue is being drained."""
        self._add(item)
        if len(self._items) > self._capacity:
            self._spill()

    def drain(self) -> Iterator[tuple]:
        """Pop and yield the smallest item until the queue is empty."""
        heap, runs = self._items, self._runs
        self._add_run(_drain_reversed(sorted(heap, reverse=True)))
        heap.clear()
        self._add = functools.partial(heapq.heappush, heap)
        while heap or runs:
            if not runs or (heap and heap[0] < runs[0][0]):
                yield heapq.heappop(heap)
                continue
            item, run_id, run = runs[0]
            if (next_item := next(run, None)) is None:
                heapq.heappop(runs)
            else:
                heapq.heapreplace(runs, (next_item, run_id, run))
            yield item

    def _spill(self) -> None:
        self._items.sort()
        items = self._items[self._capacity // 2 :]
        del self._items[self._capacity // 2 :]
        if len(self._runs) >= MOST_RUNS:
            items = heapq.merge(
                items, *(itertools.chain([head], run) for head, _, run in self._runs)
            )
            self._runs.clear()
        files, folder = open_filesystem(self._folder)
        files.create_dir(folder)
        path = f"{folder}/run-{uuid.uuid4().hex}"
        with files.open_output_stream(path) as stream:
            for block in itertools.chain(itertools.batched(items, BLOCK_ITEMS), [()]):
                pickle.dump(block, stream)
        self._add_run(_read_and_delete(files, path))

    def _add_run(self, run: Iterator[tuple]) -> None:
        if (head := next(run, None)) is not None:
            heapq.heappush(self._runs, (head, id(run), run))


def _drain_reversed(items: list[tuple]) -> Iterator[tuple]:
    while items:
        yield items.pop()


def _read_and_delete(files: fs.FileSystem, path: str) -> Iterator[tuple]:
    try:
        with files.open_input_stream(path) as stream:
            while block := pickle.load(stream):
                yield from block
    finally:
        files.delete_file(path)
