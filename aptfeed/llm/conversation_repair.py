"""Audit conversations and find the cheapest edits that make them well formed.

A well-formed conversation is one optional system turn, then pairs of a user's and an
assistant's turn, or nothing at all. Each edit has a letter and a cost:

* K keeps a turn (0), R gives it the role user or assistant (2), D deletes it (3);
* I inserts an empty turn of the user or the assistant (2);
* a turn that is cut off in the middle and stays costs 1 more;
* blank turns and repeated ones have to go.

Of equally cheap edits, the ASCII-least sequence of letters wins. The search goes
through a conversation once and keeps the best edits for each role that may have come
last. These sequences share their beginnings, as linked nodes. Two equally cheap ones
are compared where they part, found by jumps over their ancestors and their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.llm.storage import bound_batches

BLANK = " \t\n\v\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
IN_ORDER = {"su", "ua", "au"}
SETTLE_AT = 100_000  # nodes, after which shared beginnings are written down and forgotten
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1
RESULT = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])


class Sequences:
    """Sequences of letters that share their beginnings. Number 0 is the empty one."""

    def __init__(self):
        self.letter, self.length, self.hash, self.up = [""], [0], [0], [(0,)]
        self._made: dict[tuple[int, str], int] = {}

    def extend(self, node: int, letter: str) -> int:
        """``node`` with one more letter; asked for again before ``forget``, it is the same node."""
        found = self._made.get((node, letter))
        if found is None:
            found = self._made[node, letter] = len(self.letter)
            self.letter.append(letter)
            self.length.append(self.length[node] + 1)
            self.hash.append((self.hash[node] * HASH_BASE + ord(letter)) % HASH_PRIME)
            jumps, at, k = [node], node, 0
            while at and k < len(self.up[at]):  # the ancestor 2**(k + 1) steps up
                at = self.up[at][k]
                jumps.append(at)
                k += 1
            self.up.append(tuple(jumps))
        return found

    def forget(self) -> None:
        """Nodes so far won't be extended by a letter that they already have."""
        self._made.clear()

    def lift(self, node: int, length: int) -> int:
        """The beginning of ``node`` with so many letters."""
        while (more := self.length[node] - length) > 0:
            node = self.up[node][min(more.bit_length(), len(self.up[node])) - 1]
        return node

    def part(self, a: int, b: int, same: list[int] | range | None = None) -> tuple[int, int]:
        """The beginnings of ``a`` and ``b``, equally long, that end in their first different letters.

        If there are none, it is the same beginning twice. Equal hashes lead the search. As
        equal sequences are one node, it is checked at once, and done over without hashes if these misled.
        """
        same = self.hash if same is None else same
        length = min(self.length[a], self.length[b])
        a, b = self.lift(a, length), self.lift(b, length)
        if a == b:
            return a, b
        if same[a] != same[b]:
            for k in reversed(range(len(self.up[a]))):
                if k < min(len(self.up[a]), len(self.up[b])) and same[self.up[a][k]] != same[self.up[b][k]]:
                    a, b = self.up[a][k], self.up[b][k]
            if self.up[a][0] == self.up[b][0]:
                return a, b
        return self.part(a, b, range(len(self.letter)))

    def less(self, a: int, b: int) -> bool:
        x, y = self.part(a, b)
        return self.length[a] < self.length[b] if x == y else self.letter[x] < self.letter[y]

    def text(self, node: int, start: int = 0) -> str:
        """The letters of ``node`` after its beginning ``start``."""
        found = []
        while node != start:
            found.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(found))


class Repair:
    """The cheapest edits of one conversation, whose turns are added in order."""

    def __init__(self, settle_at: int = SETTLE_AT):
        self.seq, self.best = Sequences(), {START: (0, 0)}
        self._waiting: list[tuple[str, str]] = []  # turns whose edits aren't settled
        self._audit, self._sha, self._last, self._first = [], hashlib.sha256(), START, True
        self._settle_at = settle_at
        self._insert()

    def _offer(self, best: dict, state: int, cost: int, node: int, letter: str) -> None:
        old = best.get(state)
        if old is None or cost < old[0]:
            best[state] = (cost, self.seq.extend(node, letter))
        elif cost == old[0]:
            new = self.seq.extend(node, letter)
            if self.seq.less(new, old[1]):
                best[state] = (cost, new)

    def _insert(self) -> None:
        for state in (START, SYSTEM, ASSISTANT, USER):  # the user's turn has to be known before the answer to it
            if state in self.best:
                cost, node = self.best[state]
                self._offer(self.best, NAMES[NEXT[state]], cost + 2, node, "I")

    def add(self, role: str, text: str, must_go: bool, cut_off: bool) -> None:
        best: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in self.best.items():
            self._offer(best, state, cost + 3, node, "D")
            if must_go:
                continue
            wanted, first = NEXT[state], role[:1]
            if first == wanted or (state == START and first == "s"):
                self._offer(best, NAMES[first], cost + cut_off, node, "K")
            if first != wanted:
                self._offer(best, NAMES[wanted], cost + 2 + cut_off, node, "R")
        self.best = best
        self._insert()
        self.seq.forget()
        # What can't win any more: all that follows a system turn, or nothing, may follow an answer at 3 more at most.
        done = best[ASSISTANT][0]
        if SYSTEM in best and best[SYSTEM][0] > done:
            del best[SYSTEM]
        if START in best and best[START][0] > done + 3:
            del best[START]
        self._waiting.append((role, text))
        if len(self.seq.letter) > self._settle_at:
            self._settle()

    def _settle(self) -> None:
        """Write down the edits that all sequences share, and keep only what comes after them."""
        nodes = [node for _, node in self.best.values()]
        shared = nodes[0]
        for node in nodes[1:]:
            a, b = self.seq.part(shared, node)
            shared = a if a == b else self.seq.up[a][0]
        rest = {state: (cost, self.seq.text(node, shared)) for state, (cost, node) in self.best.items()}
        self._write(self.seq.text(shared))
        self.seq = Sequences()
        for state, (cost, letters) in rest.items():
            node = 0
            for letter in letters:
                node = self.seq.extend(node, letter)
            self.best[state] = (cost, node)
        self.seq.forget()
        self._settle_at = max(self._settle_at, 4 * len(self.seq.letter))

    def _write(self, letters: str) -> None:
        """Apply edits to the turns that wait for them."""
        at = 0
        for letter in letters:
            role, text = ("", "") if letter == "I" else self._waiting[at]
            at += letter != "I"
            if letter == "D":
                continue
            initial = role[:1] if letter == "K" else NEXT[self._last]
            self._sha.update(("" if self._first else "\n").encode() + f"{role if letter == 'K' else ROLES[initial]}:{text}".encode("utf-8", "surrogatepass"))
            self._last, self._first = NAMES[initial], False
        self._waiting = self._waiting[at:]
        self._audit.append(letters)

    def finish(self) -> tuple[int, str, str]:
        """Cost, letters and the hash of the repaired conversation."""
        ends = [self.best[s] for s in (START, ASSISTANT) if s in self.best]
        cost, node = ends[0]
        for c, n in ends[1:]:
            if c < cost or (c == cost and self.seq.less(n, node)):
                cost, node = c, n
        self._write(self.seq.text(node))
        return cost, "".join(self._audit), self._sha.hexdigest()


class Audit:
    """Faults and repair of one conversation."""

    def __init__(self, conv_id: int):
        self.conv_id, self.repair = conv_id, Repair()
        self.first = self.last = None
        self.different = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before: str | None = None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.different = turn, self.different + 1
        said = text.rstrip(BLANK)
        cut_off = bool(said) and not repeated and said[-1] not in ".!?"
        self.blank += not said
        self.duplicate += bool(said) and repeated
        self.truncated += cut_off
        self.illegal += self.before is not None and self.before + role[:1] not in IN_ORDER
        self.before = role[:1]
        self.repair.add(role, text, not said or repeated, cut_off)

    def row(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.different
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.finish()


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), RESULT, strict=True)], schema=RESULT)
    for batch in batches:
        done = []
        for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or now.conv_id != conv_id:
                if now:
                    done.append(now.row())
                now = Audit(conv_id)
            now.add(*row)
        if done:
            yield table(done)
    if now:
        yield table([now.row()])


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults, the cheapest edits and what they give.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored,
    and so are rows without a ``conv_id``. Turns are taken by ``turn``, null first, equal
    ones by role and text; null roles and texts count as empty. A role goes by its first
    letter. No turns give no rows.

    Columns: ``conv_id``; ``gaps``, the numbers missing between the first and the last
    ``turn``; ``blank``, ``duplicate`` (role and text came before) and ``truncated`` (no
    mark ends the text), where a turn counts for the first of these only; ``illegal``, the
    neighbours whose roles don't follow each other; ``cost`` and ``audit``, the price and the
    letters of the edits; ``repaired_sha256``, the SHA-256 of the repaired turns as lines ``role:text``.

    A conversation is read as a stream by one task. This keeps only turns whose edits later
    ones can still change, which are few unless no role in a long conversation is known.
    """
    bound_batches(turns.sparkSession)
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
    # Dealt once by conversation, which serves the search for repeats and the order of turns alike.
    rows = rows.repartition("conv_id").selectExpr("*", "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1 AS repeated")
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text", "repeated").mapInArrow(_audited, schema)
