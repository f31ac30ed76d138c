"""Secrets in texts, found by one automaton for all rules.

The regular expressions of all rules are compiled together: to a
nondeterministic automaton, by subset construction to a deterministic one,
and by minimisation to the smallest transition array. One pass over the bytes
then tells which rules can match where. Bytes that lead back to the start
from every state cannot be part of any match, so texts are cut there into
lanes, and the pass runs over thousands of lanes side by side.

Lanes where a rule has come to a match (few, in ordinary text) are read again
with that rule's expression, which settles the exact span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as sign
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerotrace.llm.text_batches import text_slices

LANE_BYTES = 1024
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of a group in it.

    Matches are taken from left to right without overlap; those whose group
    is too short are dropped afterwards.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
         least=12, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least=15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


class _States:
    """A nondeterministic automaton: moves on sets of bytes, and free moves."""

    def __init__(self):
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def new(self) -> int:
        self.moves.append(None)
        self.free.append([])
        return len(self.moves) - 1

    def read(self, state: int, signs: frozenset[int]) -> int:
        end = self.new()
        self.moves[state] = (signs, end)
        return end

    def add(self, start: int, tree, flags: int) -> int:
        """Add a parsed expression after ``start``; returns the state after it."""
        for kind, value in tree:
            here = self.new()
            self.free[start].append(here)
            if kind in (sign.LITERAL, sign.IN):
                start = self.read(here, _signs([(kind, value)] if kind is sign.LITERAL else value, flags))
            elif kind is sign.SUBPATTERN:
                start = self.add(here, value[3], (flags | value[1]) & ~value[2])
            elif kind is sign.BRANCH:
                start = self.new()
                for way in value[1]:
                    self.free[self.add(here, way, flags)].append(start)
            elif kind is sign.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    here = self.add(here, inner, flags)
                start = self.new()
                self.free[here].append(start)
                if most is sign.MAXREPEAT:
                    self.free[self.add(start, inner, flags)].append(start)
                else:
                    for _ in range(most - least):
                        here = self.add(here, inner, flags)
                        self.free[here].append(start)
            else:
                raise ValueError(f"rules cannot use {kind}")
        return start

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for other in self.free[todo.pop()]:
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return frozenset(seen)


def _signs(items, flags: int) -> frozenset[int]:
    out: set[int] = set()
    for kind, value in items:
        if kind is sign.LITERAL:
            out.add(value)
        elif kind is sign.RANGE:
            out.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"rules cannot use {kind} in a set")
    if flags & re.IGNORECASE:
        out |= {ord(c) for b in out if b < 128 for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(out)


class Automaton:
    """The smallest deterministic automaton that finds all rules at once.

    ``step[state, sign_class[byte]]`` is the next state, ``found[state]`` the
    rules (as bits) that have a match ending here, state 0 the start, and
    ``breaks[byte]`` whether the byte leads to the start from everywhere.
    """

    def __init__(self, rules: Sequence[Rule]):
        states = _States()
        begin, ends = states.new(), {}
        for number, rule in enumerate(rules):
            first = states.new()
            states.free[begin].append(first)
            ends[states.add(first, _parser.parse(rule.pattern), 0)] = 1 << number
        sets = {m[0] for m in states.moves if m}
        classes: dict[tuple[bool, ...], int] = {}
        self.sign_class = np.array([classes.setdefault(tuple(b in s for s in sets), len(classes))
                                    for b in range(256)], np.int64)
        sample = [int(np.flatnonzero(self.sign_class == c)[0]) for c in range(len(classes))]

        start = states.closure({begin})
        known, todo, rows = {start: 0}, [start], []
        while todo:
            now = todo.pop(0)
            row = []
            for byte in sample:
                after = {m[1] for s in now if (m := states.moves[s]) and byte in m[0]}
                after = states.closure(after) | start
                if after not in known:
                    known[after] = len(known)
                    todo.append(after)
                row.append(known[after])
            rows.append(row)
        step = np.array(rows)
        found = np.array([sum(bit for end, bit in ends.items() if end in s) for s in known])
        self.step, self.found = _smallest(step, found)
        self.breaks = (self.step == 0).all(axis=0)[self.sign_class]


def _smallest(step: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no continuation tells apart; the start stays state 0."""
    _, label = np.unique(found, return_inverse=True)
    while True:
        view = np.column_stack((label, label[step]))
        _, first, finer = np.unique(view, axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if len(first) == label.max() + 1:
            break
        label = finer
    order = np.argsort(first)  # by the first state of each class, so the start comes first
    place = np.argsort(order)
    return place[finer[step[first[order]]]], found[first[order]]


def _lanes(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of lanes: texts, cut after breaking bytes about every ``LANE_BYTES``."""
    stops = np.flatnonzero(breaks[data]) + 1
    part = stops // LANE_BYTES
    cuts = stops[1:][part[1:] != part[:-1]] if len(stops) else stops
    edges = np.unique(np.concatenate((offsets, cuts)))
    return edges[:-1], edges[1:]


def _scan(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, machine: Automaton) -> np.ndarray:
    """Rules (as bits) with a match in each lane."""
    order = np.argsort(starts - ends, kind="stable")
    at, lengths = starts[order], (ends - starts)[order]
    width = machine.step.shape[1]
    step = (machine.step * width).ravel()
    found = np.repeat(machine.found, width)[::width]
    signs = machine.sign_class[data]
    state = np.zeros(len(at), np.int64)
    seen = np.zeros(len(at), np.int64)
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    for t, n in enumerate(active.tolist()):
        now = step[state[:n] + signs[at[:n] + t]]
        state[:n] = now
        seen[:n] |= found[now // width]
    out = np.empty_like(seen)
    out[order] = seen
    return out


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """doc_id and spans: an array of (kind, start, end) for every whole text.

    Positions count code points, the end is exclusive, and spans are in the
    order of start, then of the rules. Every row gives one row; a null or
    empty text has no spans. Other columns are ignored.
    """
    rules = tuple(rules)
    machine = Automaton(rules)
    exact = [re.compile(r.pattern.encode()) for r in rules]
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, limit=SLICE_BYTES):
            starts, ends = _lanes(data, offsets, machine.breaks)
            seen = _scan(data, starts, ends, machine)
            spans: list[list[tuple]] = [[] for _ in range(len(batch))]
            hits = np.flatnonzero(seen)
            rows = np.searchsorted(offsets, starts[hits], "right") - 1
            for lane, row in zip(hits.tolist(), rows.tolist()):
                start = int(starts[lane])
                raw = data[start:ends[lane]].tobytes()
                before = None
                for number, rule in enumerate(rules):
                    if seen[lane] >> number & 1:
                        for m in exact[number].finditer(raw):
                            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                                if before is None:
                                    before = _code_points(data[offsets[row]:start])
                                a = before + _code_points(data[start:start + m.start()])
                                spans[row].append((a, number, a + m.end() - m.start()))
            out = [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in sorted(s)] for s in spans]
            yield pa.record_batch([batch.column("doc_id"), pa.array(out, pa.list_(kind))], ["doc_id", "spans"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "spans array<struct<kind: string, start: int, end: int>>")


def _code_points(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))
