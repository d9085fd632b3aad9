"""Several regular expressions compiled into one minimal deterministic automaton over bytes.

Patterns are read with Python's own regex parser, turned into position sets (one position
per character class, with the positions that may follow it), made deterministic by subset
construction over all patterns together and minimised by partition refinement. The result is
one flat transition array, so a text is scanned for every pattern in a single byte pass.

The pass is vectorised: the bytes are cut into equal lanes that advance together, each from
the start state. Lanes that should have begun in another state are then run again until they
fall in with the recorded states, which repeats until every lane begins where its predecessor
ended. The states are therefore exactly those of a byte-by-byte scan.
"""

from __future__ import annotations

from re import _constants as sre
from re import _parser as parser

import numpy as np

# A byte that no UTF-8 text contains; put between texts, it returns to the start state.
BREAK = 0xFF


class Positions:
    """The positions of one pattern: the bytes each accepts, which may come first, last and
    after one another."""

    def __init__(self, pattern: str):
        self.accepts: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        parsed = parser.parse(pattern)
        nullable, first, last = self._sequence(list(parsed), bool(parsed.state.flags & sre.SRE_FLAG_IGNORECASE))
        if nullable:
            raise ValueError(f"pattern {pattern!r} matches the empty text")
        self.first, self.last = frozenset(first), frozenset(last)

    def reversed_follow(self) -> list[set[int]]:
        before: list[set[int]] = [set() for _ in self.follow]
        for p, after in enumerate(self.follow):
            for q in after:
                before[q].add(p)
        return before

    def _position(self, accepted: set[int], fold: bool):
        if fold:
            accepted = accepted | {ord(chr(b).swapcase()) for b in accepted if chr(b).isalpha()}
        if any(b > 0x7F for b in accepted):
            raise ValueError("only ASCII characters can be matched")
        self.accepts.append(frozenset(accepted))
        self.follow.append(set())
        p = {len(self.accepts) - 1}
        return False, p, set(p)

    def _sequence(self, items, fold: bool):
        nullable, first, last = True, set(), set()
        for item in items:
            n, f, l = self._item(*item, fold)
            for p in last:
                self.follow[p] |= f
            first = first | f if nullable else first
            last = last | l if n else l
            nullable = nullable and n
        return nullable, first, last

    def _item(self, op, value, fold: bool):
        if op is sre.LITERAL:
            return self._position({value}, fold)
        if op is sre.IN:
            accepted: set[int] = set()
            for kind, part in value:
                if kind is sre.LITERAL:
                    accepted.add(part)
                elif kind is sre.RANGE:
                    accepted |= set(range(part[0], part[1] + 1))
                else:
                    raise ValueError(f"unsupported character class {kind}")
            return self._position(accepted, fold)
        if op is sre.SUBPATTERN:
            _, added, removed, inner = value
            return self._sequence(inner, (fold or bool(added & sre.SRE_FLAG_IGNORECASE))
                                  and not removed & sre.SRE_FLAG_IGNORECASE)
        if op is sre.BRANCH:
            parts = [self._sequence(branch, fold) for branch in value[1]]
            return (any(n for n, _, _ in parts), set().union(*(f for _, f, _ in parts)),
                    set().union(*(l for _, _, l in parts)))
        if op is sre.MAX_REPEAT:
            return self._repeat(*value, fold)
        raise ValueError(f"unsupported pattern element {op}")

    def _repeat(self, least: int, most, inner, fold: bool):
        endless = most is sre.MAXREPEAT
        copies = max(least, 1) if endless else most
        nullable, first, last = True, set(), set()
        for i in range(copies):
            n, f, l = self._sequence(inner, fold)
            n = n or i >= least
            for p in last:
                self.follow[p] |= f
            first = first | f if nullable else first
            last = last | l if n else l
            nullable = nullable and n
            if endless and i == copies - 1:
                for p in l:
                    self.follow[p] |= f
        return nullable, first, last


def _byte_classes(accepts: list[frozenset[int]]) -> tuple[np.ndarray, list[int]]:
    """A class per byte value, equal where no pattern tells two bytes apart, and one byte of
    each class."""
    seen: dict[tuple, int] = {}
    classes, examples = np.zeros(256, np.uint8), []
    for b in range(256):
        key = tuple(i for i, accepted in enumerate(accepts) if b in accepted)
        if key not in seen:
            seen[key] = len(seen)
            examples.append(b)
        classes[b] = seen[key]
    return classes, examples


def _subsets(accepts, follow, entry, examples, unanchored: bool) -> tuple[np.ndarray, list[frozenset[int]]]:
    """Subset construction: the transition table and the position set of each state. State 0
    has consumed nothing."""
    states: dict[frozenset[int] | None, int] = {None: 0}
    order: list[frozenset[int]] = [frozenset()]
    table: list[list[int]] = []
    while len(table) < len(order):
        at = len(table)
        after = set(entry) if unanchored or at == 0 else set()
        for p in order[at]:
            after |= follow[p]
        row = []
        for b in examples:
            reached = frozenset(q for q in after if b in accepts[q])
            key = None if unanchored and not reached else reached
            if key not in states:
                states[key] = len(order)
                order.append(reached)
            row.append(states[key])
        table.append(row)
    return np.array(table), order


def _minimise(table: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no text tells apart; the start state stays state 0."""
    _, block = np.unique(marks, return_inverse=True)
    while True:
        signature = np.column_stack([block, block[table]])
        _, finer = np.unique(signature, axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == block.max():
            break
        block = finer
    _, example = np.unique(block, return_index=True)
    order = np.argsort(example)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank[block[table[example[order]]]], marks[example[order]]


class Automaton:
    """The combined automaton of ``patterns``.

    A pattern has to end in a literal or in a run of one character class, so that the places
    where its matches may end form one unbroken stretch per match.
    """

    def __init__(self, patterns: list[str], lane: int = 1024):
        self.lane = lane
        parts = [Positions(p) for p in patterns]
        accepts, follow, entry, owner_last = [], [], set(), []
        for part in parts:
            base = len(accepts)
            accepts += part.accepts
            follow += [{q + base for q in after} for after in part.follow]
            entry |= {q + base for q in part.first}
            owner_last.append({q + base for q in part.last})
        self.classes, examples = _byte_classes(accepts)
        table, subsets = _subsets(accepts, follow, entry, examples, unanchored=True)
        marks = np.array([sum(1 << r for r, last in enumerate(owner_last) if last & s) for s in subsets])
        table, self.marks = _minimise(table, marks)
        self.width = table.shape[1]
        # States are kept multiplied by the row width: a step is one addition and one lookup.
        self.table = (table * self.width).ravel().astype(np.intp)
        self.state_marks = np.zeros(len(self.table), np.uint32)
        self.state_marks[::self.width] = self.marks
        self._back = []
        for part in parts:
            classes, examples = _byte_classes(part.accepts)
            back, subsets = _subsets(part.accepts, part.reversed_follow(), part.last, examples, unanchored=False)
            complete = [bool(part.first & s) for s in subsets]
            dead = [i > 0 and not s for i, s in enumerate(subsets)]
            self._back.append((classes.tolist(), back.tolist(), complete, dead))
        self._steps = (self.classes.tolist(), self.table.tolist(), self.state_marks.tolist())

    def ends(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Every byte position at which a match of some pattern may end (inclusive), in order,
        and the bit set of those patterns."""
        size = len(data)
        width = self.lane
        lanes = -(-size // width)
        if not lanes:
            return np.empty(0, np.int64), np.empty(0, np.uint32)
        padded = np.full(lanes * width, BREAK, np.uint8)
        padded[:size] = np.frombuffer(data, np.uint8)
        steps = np.ascontiguousarray(self.classes[padded].reshape(lanes, width).T)
        seen = np.empty((width, lanes), np.int32)
        state = np.zeros(lanes, np.intp)
        index = np.empty(lanes, np.intp)
        for t in range(width):
            np.add(state, steps[t], out=index)
            np.take(self.table, index, out=state, mode="clip")
            seen[t] = state
        begun = np.zeros(lanes, np.intp)
        while True:
            due = np.concatenate([[0], seen[-1, :-1]])
            wrong = np.flatnonzero(due != begun)
            if not len(wrong):
                break
            begun[wrong] = due[wrong]
            state = due[wrong]
            for t in range(width):
                state = self.table[state + steps[t, wrong]]
                differs = state != seen[t, wrong]
                if not differs.all():
                    wrong, state = wrong[differs], state[differs]
                    if not len(wrong):
                        break
                seen[t, wrong] = state
        found = self.state_marks[seen]
        t, lane = np.nonzero(found)
        at = lane * width + t
        order = np.argsort(at, kind="stable")
        return at[order], found[t, lane][order]

    def start_of(self, rule: int, data: bytes, end: int, floor: int) -> int | None:
        """The leftmost start at or after ``floor`` of a match of ``rule`` that ends at ``end``
        (inclusive), read backwards with the mirrored pattern."""
        classes, table, complete, dead = self._back[rule]
        state, start = 0, None
        for i in range(end, floor - 1, -1):
            state = table[state][classes[data[i]]]
            if dead[state]:
                break
            if complete[state]:
                start = i
        return start

    def first_end(self, rule: int, data: bytes, start: int, stop: int) -> int | None:
        """The first end (inclusive) before ``stop`` of a match of ``rule`` that lies in
        ``data[start:stop]``."""
        classes, table, marks = self._steps
        state = 0
        for i in range(start, stop):
            state = table[state + classes[data[i]]]
            if marks[state] >> rule & 1:
                return i
        return None

    def matches(self, data: bytes) -> list[tuple[int, int, int, int]]:
        """``(rule, start, first_end, end)`` of the leftmost longest matches of each pattern
        that do not overlap one another, by pattern; ends are exclusive. ``first_end`` is
        where the shortest match from ``start`` ends. No match crosses a ``BREAK`` byte."""
        at, marks = self.ends(data)
        out = []
        for rule in range(len(self._back)):
            own = at[(marks >> rule & 1).astype(bool)]
            if not len(own):
                continue
            cut = np.flatnonzero(np.diff(own) > 1)
            heads = own[np.concatenate([[0], cut + 1])].tolist()
            tails = own[np.concatenate([cut, [len(own) - 1]])].tolist()
            free = 0
            for head, tail in zip(heads, tails):
                start = self.start_of(rule, data, head, free)
                if start is None:
                    # The match would begin inside the one before; look for one after it.
                    head = self.first_end(rule, data, free, tail + 1)
                    start = None if head is None else self.start_of(rule, data, head, free)
                    if start is None:
                        continue
                out.append((rule, start, head + 1, tail + 1))
                free = tail + 1
        return out
