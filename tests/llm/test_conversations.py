"""Conversation repair against a plain search. All conversations are made up and damaged on purpose for these tests."""

import random
import re
from functools import cache
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from kindred.llm import conversations

FLOW = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def plain_repair(turns):
    """The expected report and repaired lines of one conversation, by trying all edits."""
    rows, seen = [], set()
    for number, role, text in turns:
        role, text = role or " ", text or " "
        shown = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))

    @cache
    def best(i, last):
        """(cost, audit, lines) from turn i on, if ``last`` spoke before."""
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        then = "a" if last == "u" else "u"
        names = {"u": "user", "a": "assistant"}
        if i == len(rows):
            if not options:
                cost, audit, lines = best(i, then)
                options = [(cost + 2, "I" + audit, (names[then] + ":", *lines))]
            return options[0]
        role, text, fault = rows[i]
        cost, audit, lines = best(i + 1, last)
        options.append((cost + 3, "D" + audit, lines))
        if fault not in ("blank", "duplicate"):
            more = fault == "truncated"
            if (last, role[:1]) in FLOW:
                cost, audit, lines = best(i + 1, role[:1])
                options.append((cost + more, "K" + audit, (f"{role}:{text}", *lines)))
            cost, audit, lines = best(i + 1, then)
            options.append((cost + more + 2, "R" + audit, (f"{names[then]}:{text}", *lines)))
        if (i, last) not in adding:  # adding twice comes back to the same place for a higher cost
            adding.add((i, last))
            again = then
            cost, audit, lines = search(i, again)
            options.append((cost + 2, "I" + audit, (names[then] + ":", *lines)))
            adding.discard((i, last))
        return min(options)

    adding = set()
    search = best.__wrapped__  # results on the way of adding turns depend on what was added
    cost, audit, lines = best.__wrapped__(0, "")
    faults = [f for *_, f in rows]
    numbers = {n for n, _, _ in turns if n is not None}
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), "\n".join(lines)


def made_up(seed, n, longest):
    r = random.Random(seed)
    texts = ["Yes.", "No", "Why?\n ", " ", "", None, "ok!", *(f"Line {i}." for i in range(12))]
    out = {}
    for i in range(n):
        numbers = sorted(r.sample(range(-3, 2 * longest), r.randint(1, longest)))
        turns = [(k, r.choice(["system", "user", "user", "assistant", "assistant", None, "tool"] if r.random() < 0.3 else ["user", "assistant"]), r.choice(texts)) for k in numbers]
        if r.random() < 0.3:
            turns[0] = (None, *turns[0][1:])
        out[i if i else None] = [t for t in turns for _ in range(1 + (r.random() < 0.2))]
    return out


@pytest.mark.parametrize("parts,longest", [(2, 7), (23, 9)])
def test_repair_equals_trying_all_edits(spark, parts, longest):
    made = made_up(parts, 60 if parts == 2 else 6, longest)
    rows = [(i, *t) for i, turns in made.items() for t in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3).withColumn("part", F.lit("x"))
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))  # with many parts, borders cut most conversations
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        done = conversations.repair_conversations(frame)
        report = {r.conv_id: tuple(r)[1:] for r in done.report.collect()}
        digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(done.turns).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert report.keys() == made.keys()
    for i, turns in made.items():
        expected, text = plain_repair(turns)
        assert report[i] == expected, (turns, report[i], expected)
        assert digests.get(i, sha256(b"").hexdigest()) == sha256(text.encode()).hexdigest()


def test_runs_equal_single_steps():
    symbols = [("u", False), ("a", True), ("s", False), ("-", False), ("t", True)]
    for symbol in symbols:
        piece = conversations.Piece([(symbol, 1)] * 13, "", "")
        assert conversations.Piece([(symbol, 13)], "", "").matrix() == piece.matrix()
        for state in range(4):
            assert conversations.Piece([(symbol, 13)], "", "").edit(state, conversations.AT_END) == piece.edit(state, conversations.AT_END)


def test_no_turns(spark):
    done = conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert done.report.collect() == done.turns.collect() == conversations.conversation_digests(done.turns).collect() == []
