"""A minimal acyclic transducer that maps words to their token ids.

Words that end alike share states. Each transition carries a number, and the numbers along a
word add up to the word's place in a table of id lists. Everything lies in one block of 32-bit
integers that is memory-mapped and read in place, so all workers of a machine share one copy; many words are looked up at once, byte by byte.
"""

from __future__ import annotations

import mmap

import numpy as np


def compile_words(entries: dict[bytes, list[int]]) -> bytes:
    """The transducer of ``entries`` (word: ids) as one block; words may not be empty."""
    states: list[dict[int, int]] = [{}]
    finals = [False]
    register: dict[tuple, int] = {}
    words = sorted(entries)
    path = [0]  # states of the word before, by length

    def settle(keep: int, word: bytes) -> None:
        """Merge the states behind the first ``keep`` bytes with equal ones."""
        while len(path) > keep + 1:
            state = path.pop()
            key = finals[state], *states[state].items()
            known = register.setdefault(key, state)
            states[path[-1]][word[len(path) - 1]] = known

    before = b""
    for word in words:
        same = 0
        while same < min(len(word), len(before)) and word[same] == before[same]:
            same += 1
        settle(same, before)
        for byte in word[same:]:
            states.append({})
            finals.append(False)
            states[path[-1]][byte] = len(states) - 1
            path.append(len(states) - 1)
        finals[path[-1]] = True
        before = word
    settle(0, before)

    number, order, todo = {0: 0}, [0], [0]
    while todo:
        for target in states[todo.pop()].values():
            if target not in number:
                number[target] = len(order)
                order.append(target)
                todo.append(target)
    sizes: dict[int, int] = {}  # words that can follow a state

    def size(state: int) -> int:
        if state not in sizes:
            sizes[state] = finals[state] + sum(size(t) for t in states[state].values())
        return sizes[state]

    edges = []
    for state in order:
        skipped = int(finals[state])
        for byte, target in sorted(states[state].items()):
            edges.append((number[state] << 8 | byte, number[target], skipped))
            skipped += size(target)
    edges.sort()
    keys, targets, steps = np.array(edges, np.uint32).reshape(-1, 3).T
    lists = [entries[word] for word in words]
    starts = np.cumsum([0, *map(len, lists)])
    parts = [keys, targets, steps, [finals[s] for s in order], starts, [i for ids in lists for i in ids]]
    arrays = [np.asarray(p, np.uint32) for p in parts]
    return np.concatenate([np.array([len(a) for a in arrays], np.uint32), *arrays]).tobytes()


def map_file(path: str) -> mmap.mmap:
    """The content of a file, read-only and shared with other processes."""
    with open(path, "rb") as file:
        return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)


class Transducer:
    """Looks words up in a block made by ``compile_words``."""

    def __init__(self, block: bytes | mmap.mmap):
        whole = np.frombuffer(block, np.uint32)
        ends = np.cumsum([6, *whole[:6]])
        self.keys, self.targets, self.steps, self.finals, self.starts, self.ids = (
            whole[a:b] for a, b in zip(ends[:-1], ends[1:]))

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Ids of every word as little-endian 32-bit integers; None for words it doesn't hold."""
        found: list[bytes | None] = [None] * len(words)
        if not len(self.keys):
            return found
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        first = np.cumsum(lengths) - lengths
        at = np.flatnonzero(lengths)
        state, place = np.zeros(len(at), np.uint32), np.zeros(len(at), np.int64)
        depth = 0
        while len(at):
            done = lengths[at] == depth
            hit = done & (self.finals[state] > 0)
            for i, slot in zip(at[hit].tolist(), place[hit].tolist()):
                found[i] = self.ids[self.starts[slot]:self.starts[slot + 1]].tobytes()
            at, state, place = at[~done], state[~done], place[~done]
            key = state << np.uint32(8) | text[first[at] + depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            at, edge, place = at[known], edge[known], place[known]
            state, place = self.targets[edge], place + self.steps[edge]
            depth += 1
        return found
