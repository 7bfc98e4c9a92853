"""The tree of beginnings and the repair of conversations against plain versions of both. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from aptfeed.llm.conversation_repair import Repair, Sequences, repaired_conversations
from aptfeed.llm.conversation_tree import conversation_tree

TURNS = "conv_id long, turn long, role string, text string, depth string, fingerprint string"
ROLES = ["user", "assistant", "system", " ", "user", "assistant"]


def made_up(conversations: int, seed: int, clean: bool = False) -> list[tuple]:
    """Short conversations from few different turns, with nulls, repeats and equal turn numbers."""
    rng, rows = random.Random(seed), []
    for c in range(conversations):
        for t in range(rng.choice([1, 2, 3, 5, 9])):
            turn = None if rng.random() < 0.1 else t // rng.choice([1, 1, 2])
            text = rng.choice(["Yes.", "No", "Why?", "", None, " é!"])
            rows.append((c * rng.choice([1, 1, 3]), turn, rng.choice([*ROLES, None]), text, "x", "y"))
    return rows


def in_order(rows) -> dict[int, list[tuple]]:
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        found[conv].append(((turn is not None, turn or 0), role or "", text or "", turn))
    return {c: [(t, r, x) for _, r, x, t in sorted(v, key=lambda r: r[:3])] for c, v in found.items()}


def plain_tree(rows, splices) -> list[tuple]:
    turns = {c: [(r, x) for _, r, x in v] for c, v in in_order(rows).items()}
    whole = {c: turns.get(head, [])[:n] + turns.get(c, [])[n:] for c, head, n in splices}
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(whole):
        for depth in range(len(whole[c]) + 1):
            members[tuple(whole[c][:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(map(leaves.get, below)) if below else 1
        saved[node] = sum(map(saved.get, below)) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    sha = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if len(whole[c]) == len(node)).encode()).hexdigest()
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(children[n]), leaves[n], saved[n], sha(n)) for n, m in members.items()
    )


def test_tree_equals_one_of_whole_conversations(spark):
    rows = made_up(60, 1) + [(1000, t, "user", f"{t}", None, None) for t in range(300)] + [(1001, t, "user", f"{t}", None, None) for t in range(200)]
    ids = sorted({r[0] for r in rows}) + [5000]  # the last has no turns
    splices = [(c, c - c % 4 if c % 7 else -1, c % 5) for c in ids]
    turns, plan = spark.createDataFrame(rows, TURNS), spark.createDataFrame(splices, "conv_id long, head_id long, head_turns long")
    as_rows = lambda df: sorted(map(tuple, df.fillna(-1).collect()))
    assert as_rows(conversation_tree(turns, plan)) == plain_tree(rows, splices)
    assert as_rows(conversation_tree(turns)) == plain_tree(rows, [(c, c, 0) for c in ids[:-1]])


def test_tree_changes_a_base_that_mixes_up_conversations(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "c"), (2, 0, "user", "b"), (2, 1, "user", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    prime = (1 << 127) - 1
    assert conversation_tree(turns, bases=(prime + 1, 12345)).count() == 5  # a base of 1 only adds turns up
    swapped = turns.union(turns.selectExpr("conv_id + 2", "1 - turn", "role", "text"))
    assert conversation_tree(swapped, bases=(prime + 1, 12345)).count() == 8
    with pytest.raises(RuntimeError):
        conversation_tree(swapped, bases=(prime + 1,))
    assert conversation_tree(turns.limit(0)).count() == 0


def plain_repair(rows) -> tuple:
    """Faults and repair of ``(turn, role, text)`` rows, choosing edits from the last turn to the first."""
    seen, facts, count, before = set(), [], [0, 0, 0, 0], None
    for _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        repeated = bool(said) and (role, text) in seen
        cut_off = bool(said) and not repeated and said[-1] not in ".!?"
        seen.add((role, text))
        illegal = before is not None and before + role[:1] not in ("su", "ua", "au")
        count = [a + b for a, b in zip(count, (not said, repeated, cut_off, illegal), strict=True)]
        facts.append((role[:1], not said or repeated, cut_off))
        before = role[:1]
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {q: (0, "") if q in ("", "a") else (10**9, "") for q in follows}
    insert = lambda best: {q: min(best[q], (best[n][0] + 2, "I" + best[n][1])) for q, n in follows.items()}
    best = insert(insert(best))
    for first, must_go, cut_off in reversed(facts):
        now = {}
        for q, n in follows.items():
            options = [(best[q][0] + 3, "D" + best[q][1])]
            if not must_go:
                options.append((best[n][0] + 2 + cut_off, "R" + best[n][1]))
                if first == n or (q == "" and first == "s"):
                    options.append((best[first][0] + cut_off, "K" + best[first][1]))
            now[q] = min(options)
        best = insert(insert(now))
    cost, audit = best[""]
    left, lines, last = list(rows), [], ""
    for letter in audit:
        _, role, text = (None, "", "") if letter == "I" else left.pop(0)
        if letter != "D":
            role = role if letter == "K" else {"u": "user", "a": "assistant"}[follows[last]]
            lines.append(f"{role}:{text}")
            last = role[:1]
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, *count, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repair_equals_a_search_from_the_end(spark):
    rows = made_up(80, 2)
    got = {r[0]: tuple(r)[1:] for r in repaired_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {c: plain_repair(v) for c, v in in_order(rows).items()}
    assert repaired_conversations(spark.createDataFrame([], TURNS)).count() == 0


@pytest.mark.parametrize("settle_at", [8, 100_000])
def test_repair_of_many_orders_of_roles(settle_at):
    rng = random.Random(settle_at)
    for _ in range(500):
        rows = [(i, rng.choice(ROLES), f"{i}" + rng.choice([".", ""])) for i in range(rng.randint(0, 14))]
        repair = Repair(settle_at)
        for _, role, text in rows:
            repair.add(role, text, False, text[-1] != ".")
        assert repair.finish() == plain_repair(rows)[5:]


def test_sequences_compare_like_texts():
    rng = random.Random(4)
    for misleading in (False, True):
        seq = Sequences()
        nodes = {"": 0}
        for _ in range(300):
            text = rng.choice(list(nodes))
            letter = rng.choice("DIK")
            nodes[text + letter] = seq.extend(nodes[text], letter)
            if misleading:
                seq.hash[-1] = 0  # equal hashes of different sequences
        for _ in range(2000):
            a, b = rng.choice(list(nodes)), rng.choice(list(nodes))
            assert seq.less(nodes[a], nodes[b]) == (a < b)
