"""A minimal acyclic transducer: a sorted vocabulary in compact form that gives each term's ordinal."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Sequence

import numpy as np


class Transducer:
    """Maps the terms that it was built from to 0, 1, 2, ... in their byte order.

    Terms share their beginnings and endings. Every edge carries the number of terms that sort before
    those that pass through it, so the sum along a path, and of the terms that end on it, is the ordinal.
    """

    def __init__(self, terms: Iterable[bytes]):
        """Build from distinct terms in ascending byte order."""
        known: dict[tuple, int] = {}  # finished states by what follows them
        ends: list[bool] = []
        sizes: list[int] = []
        edges: list[tuple[tuple[int, int], ...]] = []
        path: list[list] = [[False, []]]  # states of the last term: whether it ends there, and edges so far
        before = b""

        def finish(depth: int) -> None:
            """Merge the states of the last term below `depth` with equal ones."""
            while len(path) > depth + 1:
                end, own = path.pop()
                state = self._state(known, ends, sizes, edges, end, tuple(own))
                path[-1][1].append((before[len(path) - 1], state))

        self.size = 0
        for term in terms:
            shared = next((i for i, (a, b) in enumerate(zip(before, term)) if a != b), min(len(before), len(term)))
            finish(shared)
            path += [[False, []] for _ in term[shared:]]
            path[-1][0] = True
            before = term
            self.size += 1
        finish(0)
        self.root = self._state(known, ends, sizes, edges, path[0][0], tuple(path[0][1]))
        self.ends = np.array(ends, bool)
        keys, targets, skips = [], [], []
        for state, own in enumerate(edges):
            skip = int(ends[state])
            for label, target in own:
                keys.append(state << 8 | label)
                targets.append(target)
                skips.append(skip)
                skip += sizes[target]
        self.keys = np.array(keys, np.int64)  # state and byte of each edge, ascending
        self.targets, self.skips = np.array(targets, np.int32), np.array(skips, np.int32)

    @staticmethod
    def _state(known: dict, ends: list, sizes: list, edges: list, end: bool, own: tuple) -> int:
        """The state with these edges, made if there is none yet."""
        state = known.setdefault((end, own), len(ends))
        if state == len(ends):
            ends.append(end)
            sizes.append(int(end) + sum(sizes[target] for _, target in own))
            edges.append(own)
        return state

    def ordinals(self, terms: Sequence[bytes]) -> np.ndarray:
        """The ordinal of every term, -1 for those that the transducer doesn't hold."""
        found = np.full(len(terms), -1, np.int64)
        if not len(self.keys):
            return found
        data = np.frombuffer(b"".join(terms), np.uint8)
        size = np.fromiter(map(len, terms), np.int64, len(terms))
        start = np.cumsum(size) - size
        at, state, total = np.arange(len(terms)), np.full(len(terms), self.root, np.int64), np.zeros(len(terms), np.int64)
        step = 0
        while len(at):
            done = size[at] == step
            ended = done & self.ends[state]
            found[at[ended]] = total[ended]
            at, state, total = at[~done], state[~done], total[~done]
            key = state << 8 | data[start[at] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[edge] == key
            at, edge, total = at[on], edge[on], total[on]
            state, total = self.targets[edge].astype(np.int64), total + self.skips[edge]
            step += 1
        return found

    def dump(self) -> bytes:
        return pickle.dumps((self.size, self.root, self.ends, self.keys, self.targets, self.skips))

    @classmethod
    def load(cls, data: bytes) -> Transducer:
        made = cls.__new__(cls)
        made.size, made.root, made.ends, made.keys, made.targets, made.skips = pickle.loads(data)
        return made
