"""Conversation repair against trying edits one by one; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from pitseq.llm import turns as T
from pitseq.llm.conversations import conversation_reports

WHITE = " \t\n\v\f\r"


def cheapest(rows):
    """(cost, audit, repaired lines) by visiting states in order of cost, then audit; rows are (role, text, fault)."""
    queue, seen = [(0, "", 0, "", [])], set()
    while queue:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, lines
        if (at, last) in seen:
            continue
        seen.add((at, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 3, audit + "I", at, due[0], lines + [f"{due}:"]))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                if role[:1] == due[0] or (role[:1] == "s" and last == ""):
                    heapq.heappush(queue, (cost + more, audit + "K", at + 1, role[0], lines + [f"{role}:{text}"]))
                heapq.heappush(queue, (cost + 3 + more, audit + "R", at + 1, due[0], lines + [f"{due}:{text}"]))


def expected_report(rows):
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))]
    seen, judged, counts = set(), [], dict(blank=0, duplicate=0, truncated=0)
    for _, role, text in rows:
        end = text.strip(WHITE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
        if fault:
            counts[fault] += 1
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, lines = cheapest(judged)
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up(rng, n):
    """Turns with missing numbers, roles and texts, strangers' roles, repeats and texts without an end."""
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["Hello.", "What?", "So then", "", " \t", None]

    def turn(i):
        text = rng.choice(texts) if rng.random() < 0.4 else f"Number {i}" + rng.choice([".", "!", ""])
        return rng.choice([None, i, i, i, i + 1, i + 5]), rng.choices(roles, [5, 5, 1, 1, 1, 1])[0], text

    return [turn(i) for i in range(n)]


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_reports_equal_a_search_over_edits(spark, partitions):
    rng = random.Random(partitions)
    conversations = {i: made_up(rng, rng.choice([1, 2, 3, 5, 8])) for i in range(60)}
    conversations[None] = made_up(rng, 4)
    conversations[7] = made_up(rng, 120)  # lies in several tasks
    conversations[8] = [(1, "user", "Again and again.")] * 50
    rows = [(c, *turn, "x") for c, turns in conversations.items() for turn in turns]
    schema = "conv_id bigint, turn bigint, role string, text string, part string"
    table = spark.createDataFrame(rows, schema).coalesce(1)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 999]], "conv_id bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r[0]: tuple(r[1:]) for r in conversation_reports(table, ids).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = {c: expected_report(turns) for c, turns in conversations.items()}
    expected[999] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == expected


def test_long_runs_and_blocks_equal_the_search():
    rng = random.Random(4)
    for _ in range(300):
        runs = [(rng.choice("suax"), rng.choice([0, 0, 0, 1, 2, 3]), rng.choice([1, 1, 2, 5, 37])) for _ in range(rng.randint(1, 5))]
        turns = "".join(T.symbol(role, fault) * n for role, fault, n in runs)
        names = {"s": "system", "u": "user", "a": "assistant", "x": "x"}
        rows = [(names[role], "t", ["", "truncated", "blank", "duplicate"][fault]) for role, fault, n in runs for _ in range(n)]
        cost, audit, lines = cheapest(rows)
        cuts = sorted(rng.choices(range(len(turns) + 1), k=3))
        blocks = [turns[a:b] for a, b in zip([0, *cuts], [*cuts, len(turns)])]
        found, edits = T.cheapest_edits(blocks)
        assert (found, "".join(e for _, e in edits)) == (cost, audit)
        repaired, at = [], 0
        for block, (place, letters) in zip(blocks, edits):
            part = rows[at : at + len(block)]
            repaired += T.apply_edits(place, letters, [r[0] for r in part], [r[1] for r in part])
            at += len(block)
        assert repaired == lines


def test_a_very_long_run_is_quick():
    # Every second user turn becomes the assistant's, and one is put in at the end.
    cost, [(_, edits)] = T.cheapest_edits([T.symbol("user", T.FINE) * 1_000_001])
    assert cost == 3 * 500_001 and edits.count("K") + edits.count("R") == 1_000_001 and edits.count("I") == 1


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_reports(table, table).count() == 0
