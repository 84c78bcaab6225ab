"""Cheapest repairs against a search over all edits. The chat turns are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerloom.llm import conversations

TURNS = ["Hello there.", "Cut off", "Yes!", " ", "", "Why? \t", "Good."]


def chats():
    draw = random.Random(4)
    rows = []
    for chat in range(250):
        for turn in range(draw.randint(1, 7)):
            role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""])
            rows.append((chat, draw.choice([turn, turn, turn, turn + 1, None]), role, draw.choice([*TURNS, f"Turn {turn}.", None])))
    rows += [(1000, i, "user" if i % 2 else "assistant", f"Number {i}.") for i in range(700)]
    rows += [(1001, i, "user", f"Number {i}" + "." * (i < 300)) for i in range(600)]
    return rows + [(None, 3, "user", "No id."), (None, 3, "user", "No id.")]


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        visible = text.strip(" \t\n\v\f\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        out.append(fault)
    return out


def repaired(rows, marks):
    """All ways to edit one conversation, kept down to the best for each last initial."""
    best = {"": (0, "", ())}

    def extend(states):
        for _ in range(3):
            for last, (cost, edits, out) in list(states.items()):
                role = "assistant" if last == "u" else "user"
                new = (cost + 3, edits + "I", (*out, (role, "")))
                states[role[0]] = min(states.get(role[0], new), new)
        return states

    for (role, text), fault in zip(rows, marks):
        after = {}
        for last, (cost, edits, out) in extend(best).items():
            other = "assistant" if last == "u" else "user"
            options = [(last, (cost + 4, edits + "D", out))]
            if fault in (None, "truncated"):
                extra = 3 * (fault == "truncated")
                options.append((other[0], (cost + 3 + extra, edits + "R", (*out, (other, text)))))
                if role and (role[0] == other[0] or role[0] == "s" and not last):
                    options.append((role[0], (cost + extra, edits + "K", (*out, (role, text)))))
            for key, value in options:
                after[key] = min(after.get(key, value), value)
        best = after
    return min(value for last, value in extend(best).items() if last in ("", "a"))


def test_conversations(spark):
    rows = chats()
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("symbol", F.lit("x")).repartition(4)
    audits = conversations.audit(table)
    found = {r["conv_id"]: r for r in audits.collect()}
    digests = {r[0]: r[1] for r in conversations.repaired_digests(table, audits).collect()}
    lines = defaultdict(list)
    for r in sorted(conversations.repair(table, audits).collect(), key=lambda r: r["place"]):
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    chats_by_id = defaultdict(list)
    for chat, turn, role, text in rows:
        chats_by_id[chat].append((-1 if turn is None else turn, " " if role is None else role, " " if text is None else text))
    assert set(found) == set(chats_by_id)
    for chat, own in chats_by_id.items():
        own.sort()
        marks = faults([r[1:] for r in own])
        cost, edits, out = repaired([r[1:] for r in own], marks)
        turns = {r[0] for r in own if r[0] >= 0}
        initials = [r[1][:1] for r in own]
        illegal = sum(a + b not in ("su", "ua", "au") or not a or not b for a, b in zip(initials, initials[1:]))
        count = Counter(marks)
        text = "\n".join(f"{r}:{t}" for r, t in out)
        assert tuple(found[chat])[1:] == (max(turns) - min(turns) + 1 - len(turns) if turns else 0, count["blank"], count["duplicate"],
                                         count["truncated"], illegal, cost, edits), chat
        assert "\n".join(lines[chat]) == text
        assert digests[chat] == hashlib.sha256(text.encode()).hexdigest()


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    audits = conversations.audit(table)
    assert audits.isEmpty() and conversations.repair(table, audits).isEmpty() and conversations.repaired_digests(table, audits).isEmpty()
