"""A sorted vocabulary as a minimal acyclic transducer: reading a term yields its rank.

Terms share states for common beginnings and, since equal states are merged, for common endings.
Every transition carries how many terms sort before those behind it, so the sum along a term's path
is its place in the vocabulary.
"""

from __future__ import annotations

import io

import numpy as np

from skysentry.llm.textarrays import mixed


class Transducer:
    """Ranks of the terms it was built from, in byte order; -1 for any other string."""

    def __init__(self, transitions: np.ndarray, targets: np.ndarray, skipped: np.ndarray, final: np.ndarray, start: int):
        self._transitions, self._targets, self._skipped, self._final, self._start = transitions, targets, skipped, final, start

    @classmethod
    def build(cls, terms: list[bytes]) -> Transducer:
        """From distinct non-empty terms in byte order."""
        lengths = np.array([len(t) for t in terms], dtype=np.int64)
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(terms), dtype=np.uint8)
        # New states of a term begin where it departs from the one before it.
        shared = np.zeros(len(terms), dtype=np.int64)
        alive = np.arange(1, len(terms))
        depth = 0
        while len(alive):
            alive = alive[(lengths[alive] > depth) & (lengths[alive - 1] > depth)]
            alive = alive[data[starts[alive] + depth] == data[starts[alive - 1] + depth]]
            depth += 1
            shared[alive] = depth
        # States by depth, the deepest first: equal endings have equal marks and become one state.
        levels = int(lengths.max(initial=0))
        below_term = below_mark = below_count = None  # first term, mark and size of the states one level deeper
        kept: dict[str, list[np.ndarray]] = {name: [] for name in ("mark", "final", "from", "byte", "to", "skipped")}
        for depth in range(levels, -1, -1):
            first = np.flatnonzero((shared < depth) & (lengths >= depth)) if depth else np.zeros(1, dtype=np.int64)
            final = lengths[first] == depth if len(terms) else np.zeros(1, dtype=bool)
            mark, count = final.astype(np.uint64) + np.uint64(1), final.astype(np.int64)
            if below_term is not None and len(below_term):
                parent = np.searchsorted(first, below_term, "right") - 1
                byte = data[starts[below_term] + depth]
                np.add.at(mark, parent, mixed(below_mark * np.uint64(0x9E3779B97F4A7C15) + byte.astype(np.uint64) + np.uint64(1)))
                np.add.at(count, parent, below_count)
                # Terms before a transition: the one that ends here and those behind smaller bytes.
                before = np.cumsum(below_count) - below_count
                group = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
                before -= np.repeat(before[group], np.diff(np.append(group, len(parent))))
                mark = mixed(mark)
                for name, values in (("from", mark[parent]), ("byte", byte), ("to", below_mark), ("skipped", before + final[parent])):
                    kept[name].append(values)
            else:
                mark = mixed(mark)
            kept["mark"].append(mark)
            kept["final"].append(final)
            below_term, below_mark, below_count = first, mark, count
        states, place = np.unique(np.concatenate(kept["mark"]), return_index=True)
        final = np.concatenate(kept["final"])[place]
        if not kept["from"]:
            none = np.zeros(0, dtype=np.int64)
            return cls(none, none.astype(np.int32), none, final, 0)
        number = np.searchsorted(states, np.concatenate(kept["from"]))
        transitions, place = np.unique(number * 256 + np.concatenate(kept["byte"]), return_index=True)
        targets = np.searchsorted(states, np.concatenate(kept["to"])[place]).astype(np.int32)
        return cls(transitions, targets, np.concatenate(kept["skipped"])[place], final, int(np.searchsorted(states, below_mark[0])))

    @property
    def states(self) -> int:
        return len(self._final)

    def ranks(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Rank of each byte range, all read one byte at a time together."""
        found = np.zeros(len(starts), dtype=np.int64)
        state = np.full(len(starts), self._start, dtype=np.int64)
        reading, depth = np.arange(len(starts)), 0
        while True:
            done = ends[reading] - starts[reading] == depth
            ended = reading[done]
            found[ended[~self._final[state[ended]]]] = -1
            reading = reading[~done]
            if not len(reading):
                return found
            wanted = state[reading] * 256 + data[starts[reading] + depth]
            place = np.minimum(np.searchsorted(self._transitions, wanted), max(0, len(self._transitions) - 1))
            known = self._transitions[place] == wanted if len(self._transitions) else np.zeros(len(wanted), dtype=bool)
            found[reading[~known]] = -1
            reading, place = reading[known], place[known]
            state[reading] = self._targets[place]
            found[reading] += self._skipped[place]
            depth += 1

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez_compressed(out, transitions=self._transitions, targets=self._targets, skipped=self._skipped, final=self._final, start=self._start)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Transducer:
        saved = np.load(io.BytesIO(content))
        return cls(saved["transitions"], saved["targets"], saved["skipped"], saved["final"], int(saved["start"]))
