"""Phrase counts in a shallow trie over word ids with hash containers as leaves.

A phrase of up to three words is one number, its word ids one after the
other, so every prefix of words is a range of numbers. A leaf covers such a
range and holds its phrases and counts in an open hash table. A leaf that
fills up bursts into two, parted between two first words, or between two
second words if all its phrases start alike.
"""

from __future__ import annotations

import numpy as np

from aerotrace.llm.text_batches import mixed

ID_BITS = 21
MOST_IDS = (1 << ID_BITS) - 1


class Container:
    """An open hash table of positive numbers and their counts; 0 marks a free slot."""

    def __init__(self, bits: int = 12):
        self.keys = np.zeros(1 << bits, np.int64)
        self.counts = np.zeros(1 << bits, np.int64)
        self.used = 0
        self.seen = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add to the counts of ``keys``, none of which may stand there twice."""
        if 2 * (self.used + len(keys)) > len(self.keys):
            own = self.entries()
            self.__init__(int(2 * (self.used + len(keys))).bit_length())
            self._place(*own)
        self._place(keys, counts)

    def _place(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.seen += int(counts.sum())
        slots = (mixed(keys.view(np.uint64)) & np.uint64(len(self.keys) - 1)).astype(np.int64)
        while len(keys):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = keys[free]
            # Of several keys that want one free slot, one has it now; the others look further.
            here = self.keys[slots] == keys
            self.counts[slots[here]] += counts[here]
            self.used += int((here & free).sum())
            keys, counts, slots = keys[~here], counts[~here], (slots[~here] + 1) % len(self.keys)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        full = np.flatnonzero(self.keys)
        return self.keys[full], self.counts[full]

    def ordered(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = self.entries()
        order = np.argsort(keys)
        return keys[order], counts[order]


class HatTrie:
    """Counts of phrases; ``burst`` is the most that a leaf holds if it can be parted."""

    def __init__(self, burst: int = 1 << 15):
        self.burst = burst
        self.bounds = np.zeros(1, np.int64)
        self.leaves = [Container()]

    def __len__(self) -> int:
        return sum(leaf.used for leaf in self.leaves)

    def add(self, phrases: np.ndarray) -> None:
        keys, counts = np.unique(phrases, return_counts=True)
        cuts = np.append(np.searchsorted(keys, self.bounds), len(keys))
        for i in range(len(self.leaves) - 1, -1, -1):
            a, b = cuts[i], cuts[i + 1]
            if a < b:
                self.leaves[i].add(keys[a:b], counts[a:b])
                self._burst(i)

    def _burst(self, i: int) -> None:
        if self.leaves[i].used <= self.burst:
            return
        keys, counts = self.leaves[i].ordered()
        middle = int(keys[len(keys) // 2])
        for rest in (2 * ID_BITS, ID_BITS, 0):
            bound = middle >> rest << rest
            if bound > keys[0]:
                break
        cut = int(np.searchsorted(keys, bound))
        parts = [Container(), Container()]
        parts[0].add(keys[:cut], counts[:cut])
        parts[1].add(keys[cut:], counts[cut:])
        self.leaves[i:i + 1] = parts
        self.bounds = np.insert(self.bounds, i + 1, bound)
        self._burst(i + 1)
        self._burst(i)

    def cut_down(self, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Empty whole leaves until ``most`` phrases are left, and return what they held, in order.

        Leaves whose phrases seldom came again go first.
        """
        left = len(self)
        runs = []
        for i in sorted(range(len(self.leaves)), key=lambda i: self.leaves[i].seen / max(1, self.leaves[i].used)):
            if left <= most:
                break
            if self.leaves[i].used:
                left -= self.leaves[i].used
                runs.append(self.leaves[i].ordered())
                self.leaves[i] = Container()
        return runs
