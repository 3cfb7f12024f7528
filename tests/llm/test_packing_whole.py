"""Best-fit packing against the tokenizer itself and against best fit over single pieces."""

from __future__ import annotations

import random
import zlib
from array import array
from bisect import bisect_left, insort

from conftest_llm import ODD
from tokenizers import Tokenizer

from pitseq.llm.best_fit import pack_whole_documents, plan
from pitseq.llm.on_tables import vocabulary
from pitseq.llm.word_tokens import WordTokens

FILE = vocabulary("word_bpe_49k.json")
# Made up: special tokens, combining marks, dotted capitals, sigmas, odd white space.
TEXTS = ["It's THE end<|endoftext|>of <|startoftext|> it", "İstanbul İI ΑΣ ΣΑΣ", "á éx y z\x1cq\x85r", "12345 don't we'll…«¿que?»", "漢字かな交じり文 " * 50, "x" * 5000]


def test_ids_are_those_of_the_tokenizer():
    tokenizer, tokens = Tokenizer.from_file(FILE), WordTokens(open(FILE, encoding="utf-8").read())
    random.seed(3)
    letters = [chr(c) for c in [*range(0x180), *range(0x300, 0x400), 0x1E9E, 0x2028, 0x3000, 0xFEFF, 0x1F600]] + ["'s", " ", " ", "<|endoftext|>"]
    made = ["".join(random.choices(letters, k=30)) for _ in range(3000)]
    for text in TEXTS + made:
        assert array("I", tokens.text(text.encode())).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def best_fit_bins(counts: dict[int, int], capacity: int) -> int:
    """Bins of best fit, longest first, one piece at a time."""
    rooms, bins = [], 0
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            at = bisect_left(rooms, length)
            if at == len(rooms):
                bins, room = bins + 1, capacity
            else:
                room = rooms.pop(at)
            insort(rooms, room - length)
    return bins


def test_plan_uses_as_many_bins_as_placing_single_pieces():
    random.seed(5)
    for capacity in (1, 7, 100):
        for _ in range(60):
            counts = {random.randint(1, capacity): random.randint(1, 200) for _ in range(random.randint(1, 30))}
            fill, seen = {}, {}
            for run in plan(counts, capacity):
                for i in range(run.count):
                    sequence, offset = run.sequence + i // run.each, run.offset + i % run.each * run.length
                    fill.setdefault(sequence, []).append((offset, run.length))
                    assert (run.length, run.first + i) not in seen
                    seen[run.length, run.first + i] = 1
            assert len(seen) == sum(counts.values()) and len(fill) == best_fit_bins(counts, capacity)
            for pieces in fill.values():
                ends = 0
                for offset, length in sorted(pieces):
                    assert offset == ends
                    ends += length
                assert ends <= capacity


def check(packed, rows, capacity):
    tokenizer, found, filled = Tokenizer.from_file(FILE), [], {}
    for r in packed.collect():
        found.append((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32))
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    expected = []
    for doc, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = array("I", ids[start : start + capacity])
            expected.append((str(doc), piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted(found) == sorted(expected)
    for pieces in filled.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= capacity
    counts = {}
    for row in expected:
        counts[row[3]] = counts.get(row[3], 0) + 1
    assert len(filled) == best_fit_bins(counts, capacity)


def test_packed_documents(corpus):
    rows = [(r[0], r[1]) for r in ODD] + list(enumerate(TEXTS, 100)) + [(i, "one two") for i in range(200, 300)]
    for capacity in (16, 4096):
        check(pack_whole_documents(corpus(rows), FILE, capacity), rows, capacity)


def test_no_documents(corpus):
    assert pack_whole_documents(corpus([(1, "x")]).limit(0), FILE).count() == 0
