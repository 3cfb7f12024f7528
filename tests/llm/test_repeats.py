"""Repeated lines and substrings, against brute force over small invented texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from conftest_llm import ODD
from pyspark.sql import functions as F

from pitseq.llm import line_dedup, substrings


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(rng: random.Random, text: str, edits: int) -> str:
    out = list(text)
    for _ in range(edits):
        at, kind = rng.randrange(len(out)), rng.random()
        out[at : at + (kind > 0.3)] = "" if kind > 0.6 else rng.choice("xyz")
    return "".join(out)


def test_banded_distance_equals_the_full_matrix():
    rng = random.Random(1)
    for _ in range(4000):
        a = "".join(rng.choice("ab") for _ in range(rng.randint(1, 14)))
        b, limit = edited(rng, a + "a" * 6, rng.randint(0, 5)), rng.randint(1, 3)
        want = edit_distance(a, b)
        assert line_dedup.distance_within(a, b, limit) == (want if want <= limit else None)
    for _ in range(400):
        a = "".join(rng.choice("abc") for _ in range(rng.randint(20, 90)))
        b, limit = edited(rng, a, rng.randint(0, 9)), rng.randint(1, 6)
        want = edit_distance(a, b)
        assert line_dedup.distance_within(a, b, limit) == (want if want <= limit else None)


def test_pairs_compared_together_are_judged_like_single_ones(monkeypatch):
    monkeypatch.setattr(line_dedup, "LONG_LINE", 150)
    rng, pairs = random.Random(2), [("", "", 1)]
    for _ in range(1500):
        a = "".join(rng.choice("ab") for _ in range(rng.choice([1, 3, 14, 40, 90, 160])))
        pairs.append((*sorted((a, edited(rng, a + "a" * 6, rng.randint(0, 9))), key=len, reverse=True), rng.randint(1, 7)))
    near = [edit_distance(a, b) <= limit for a, b, limit in pairs]
    assert 100 < sum(near) < 1400
    assert line_dedup.within_limits(pairs).tolist() == near
    assert not len(line_dedup.within_limits([]))


def test_near_lines_of_any_length_share_an_indexed_key():
    rng = random.Random(3)
    for length in [*range(15, 100), 143, 144, 191, 192, 300, 599, 600, 1023, 1024, 1060, 3000]:
        for _ in range(12):
            a = "".join(rng.choice("abcdefghij ") for _ in range(length))
            long, short = sorted((a, edited(rng, a, line_dedup.allowed_edits(length))), key=len, reverse=True)
            if len(short) < 15 or edit_distance(long[:1200], short[:1200]) > line_dedup.allowed_edits(len(short)):
                continue
            met = False
            for shape in line_dedup.shapes():
                if shape[2] <= len(short) <= shape[3]:
                    own, _, indexed = line_dedup.line_keys([short], *shape)
                    met = bool(set(own[indexed]) & set(line_dedup.line_keys([long], *shape)[0]))
            assert met, (short, long)


@pytest.mark.parametrize("block", [2, 4096])
def test_repeated_lines_equal_brute_force(corpus, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "BLOCK", block)
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdef") for _ in range(n)) for n in (10, 14, 15, 16, 22, 29, 30, 31, 40, 64, 95, 96, 130, 200, 333, 600)]

    def near(line: str) -> str:
        return edited(rng, line, rng.randint(0, line_dedup.allowed_edits(len(line)) + 1))

    # Each text is a row of its own, although several share an id.
    docs = [(i // 3, "\n".join(near(rng.choice(base)) if rng.random() < 0.9 else rng.choice(["short", "", " "]) for _ in range(rng.randint(0, 3)))) for i in range(100)]
    docs = sorted(set(docs), key=docs.index)
    lines = [(i, at, line) for i, (_, text) in enumerate(docs) for at, line in enumerate(text.split("\n")) if line.strip()]
    copies = Counter(line for _, _, line in lines)
    close = {a: [b for b in copies if a != b and abs(len(a) - len(b)) <= (t := line_dedup.allowed_edits(min(len(a), len(b)))) and t and edit_distance(a, b) <= t] for a in copies}
    found = line_dedup.repeats_by_row(corpus(docs).select("doc_id", "text", F.monotonically_increasing_id().alias("row")).persist()).collect()
    texts = {}
    for r in corpus(docs).select("doc_id", "text", F.monotonically_increasing_id().alias("row")).collect():
        texts[r.row] = (r.doc_id, r.text)
    first: dict[str, tuple] = {}
    for row, (doc, text) in sorted(texts.items(), key=lambda kv: (kv[1][0], kv[0])):
        for at, line in enumerate(text.split("\n")):
            first.setdefault(line, (doc, row, at))
    assert len(found) == len(docs) and sum(len(c) for c in close.values()) > 100
    for r in found:
        here = [(at, line) for at, line in enumerate(texts[r.row][1].split("\n")) if line.strip()]
        gone = [at for at, line in here if (r.doc_id, r.row, at) > first[line] or any(first[o] < first[line] for o in close[line])]
        assert (r.repeats, r.links) == (gone, sum(len(close[line]) for _, line in here))


def test_rows_that_share_an_id_lose_only_their_own_repeats(corpus):
    docs = corpus([(1, "first line\nsecond line"), (2, "first line\nkept here"), (2, "also kept\nsecond line"), (2, "only here\nand here")])
    texts = sorted(r.text for r in line_dedup.without_repeats(docs).collect())
    assert texts == ["also kept", "first line\nsecond line", "kept here", "only here\nand here"]


def test_removing_lines_keeps_documents_and_their_columns(corpus):
    docs = corpus([*ODD, (7, "same row\n\nown line"), (8, "own line")])
    kept = line_dedup.without_repeats(docs)
    assert kept.columns == docs.columns
    texts = sorted((str(r.doc_id), str(r.text)) for r in kept.collect() if r.doc_id != 5)
    assert texts == sorted([("1", "None"), ("2", ""), ("3", " \n\t "), ("None", "no id here"), ("4", "same row"), ("4", ""), ("7", "\nown line"), ("8", "")])
    assert line_dedup.without_repeats(docs.where("false")).count() == 0


def test_lines_of_white_space_only_are_blank(corpus):
    texts = {1: "one\r\n\r\ntwo\r", 2: "three\r\n\r\n\t\nfour\r", 3: "\t\n\t"}
    assert {r.doc_id: r.text for r in line_dedup.without_repeats(corpus(texts)).collect()} == texts


def cut_by_hand(texts: list[tuple], length: int) -> list[tuple]:
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[p : p + length] for _, b in data for p in range(len(b) - length + 1))
    out = []
    for i, b in data:
        gone = bytearray(len(b))
        for p in range(len(b) - length + 1):
            if seen[b[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        out.append((str(i), len(b), sum(gone), (b"\0" + gone).count(b"\0\1"), bytes(c for c, x in zip(b, gone) if not x)))
    return sorted(out)


def test_repeated_substrings_equal_brute_force(corpus):
    rng = random.Random(4)
    pool = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(20, 160))) for _ in range(10)]
    docs = [(i, "".join(rng.choice(pool) if rng.random() < 0.6 else "".join(rng.choice("abcdefgh") for _ in range(40)) for _ in range(rng.randint(0, 6)))) for i in range(100)]
    docs += [(200, "ab" * 200), (201, "x" * 333), (202, docs[3][1]), (203, "abcab" * 30 + "q" + "abcab" * 30), *ODD[:6]]
    got = substrings.remove_repeats(corpus(docs), 60).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == cut_by_hand(docs, 60)
    assert substrings.remove_repeats(corpus(docs).where("false"), 60).count() == 0
