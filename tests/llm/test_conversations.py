"""Repairs of small made-up conversations against a plain search over all edits."""

import hashlib
import itertools
import random
from functools import lru_cache

import pytest

from bruisewatch.llm.conversations import COSTS, repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, edit int"


def plain_report(turns):
    """The report's row for turns (number, role, text), by trying every edit of every turn."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults = []
    for k, (_, role, text) in enumerate(turns):
        seen = {t[1:] for t in turns[:k]}
        shown = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None)

    def follow(state, letter):
        return {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}.get((state, letter))

    @lru_cache(maxsize=None)
    def best(k, state, inserted):
        found = []
        if k == len(turns) and state in ("", "a"):
            found.append((0, "", ()))
        if inserted < 3:
            for role in ("user", "assistant"):
                if follow(state, role[0]):
                    cost, audit, kept = best(k, follow(state, role[0]), inserted + 1)
                    found.append((cost + 3, "I" + audit, (f"{role}:", *kept)))
        if k < len(turns):
            _, role, text = turns[k]
            cost, audit, kept = best(k + 1, state, 0)
            found.append((cost + 4, "D" + audit, kept))
            if faults[k] not in ("blank", "duplicate"):
                extra = 3 if faults[k] else 0
                for name, given, price in (("K", role, 0), ("R", "user", 3), ("R", "assistant", 3)):
                    if follow(state, given[:1]):
                        cost, audit, kept = best(k + 1, follow(state, given[:1]), 0)
                        found.append((cost + price + extra, name + audit, (f"{given}:{text}", *kept)))
        return min(found, key=lambda f: f[:2]) if found else (10**9, "", ())

    cost, audit, kept = best(0, "", 0)
    numbers = {t[0] for t in turns} - {None}
    letters = [t[1][:1] for t in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(letters)),
            cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def reports(spark, rows):
    frame = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    return {r[0]: tuple(r)[1:] for r in report_repairs(repair_conversations(frame)).collect()}


def test_repairs_equal_a_search_over_all_edits(spark):
    draw = random.Random(5)
    rows = []
    for conversation in range(400):
        for n in range(draw.randint(1, 14)):
            role = draw.choice(["user", "assistant"] * 3 + ["system", "tool", ""])
            text = draw.choice(["", " \n", "Yes.", f"Well {n}.", f"Well {n}!\n", f"And {n}", f"Why {n}?"])
            rows.append((conversation, draw.choice([n, n, n, n + 1, None]), role, text))
    found = reports(spark, rows)
    for conversation, group in itertools.groupby(rows, key=lambda r: r[0]):
        assert found[conversation] == plain_report([r[1:] for r in group]), conversation


def test_nulls_and_repeated_rows(spark):
    rows = [(None, None, None, None), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello"), (2, None, None, "Hm.")]
    found = reports(spark, rows)
    assert found[None][1:7] == (1, 0, 0, 0, 4, "D")
    assert found[1][:7] == (0, 0, 1, 1, 1, 7, "KDK")
    assert found[2][5:7] == (4, "D")


def test_no_conversations(spark):
    assert reports(spark, []) == {}


def test_a_long_conversation_is_settled_on_the_way(spark):
    rows = [(7, n, ("user", "assistant")[n % 2] if n % 50 else "user", f"Turn {n}.") for n in range(20_000)]
    edits = repair_conversations(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)).collect()
    assert [e["turn"] for e in edits if e["edit"] != "insert"] == list(range(20_000))
    assert [e["step"] for e in edits] == list(range(len(edits)))
    kept = [e["role"] for e in edits if e["edit"] != "delete"]
    assert kept == ["user", "assistant"] * (len(kept) // 2)


def test_memory_holds_only_the_unsettled_end():
    from bruisewatch.llm.conversations import Repair

    repair, longest, cost = Repair(), 0, 0
    for n in range(5_000):
        repair.add((n, ("user", "assistant")[n % 2], f"Turn {n}.", None))
        cost += sum(COSTS[e.name] for e in repair.settled())
        longest = max(longest, max(e.depth for _, e in repair.states.values()) - repair.root.depth)
    assert longest < 20
    assert cost + sum(COSTS[e.name] for e in repair.finish()) == pytest.approx(0)
