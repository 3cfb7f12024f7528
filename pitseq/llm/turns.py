"""The cheapest repair of one conversation's turns, by a dynamic program over runs of equal turns.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns by turns, each pair complete. Every turn is a symbol of its
role and fault. A symbol changes the costs of the four places at which a repair
can stand by a min-plus matrix; a run of equal symbols by a power of it, put
together from cached binary powers. Costs are taken back from the end, then the
edits are read forwards, again by halves of runs that are remembered.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from itertools import groupby

ROLES = "sua"
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
NEVER = 1 << 40

# Places: at the start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = PLACES = range(4)
#: The place after the turn that has to come next, and what is missing at the end.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
MISSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
#: Halves of runs up to this power of two are remembered.
REMEMBERED_POWER = 8


def symbol(role: str, fault: int) -> str:
    """One character for a turn's role (by initial; all others are alike) and fault."""
    return chr(65 + 4 * (ROLES.find(role[:1]) if role else -1) + fault + 4)


def parts(turn: str) -> tuple[str, int]:
    """Initial ("x" for other roles) and fault of a symbol."""
    role, fault = divmod(ord(turn) - 65, 4)
    return ("x" + ROLES)[role], fault


def faults(symbols: str) -> tuple[int, int, int, int]:
    """Blank, duplicate and truncated turns, and neighbours whose roles can't follow each other."""
    seen = {s: (symbols.count(s), *parts(s)) for s in set(symbols)}
    count = lambda fault: sum(n for n, _, f in seen.values() if f == fault)
    roles = symbols.translate({ord(s): initial for s, (_, initial, _) in seen.items()})
    legal = sum(map(roles.count, ("su", "ua", "au")))
    return count(BLANK), count(DUPLICATE), count(TRUNCATED), max(len(symbols) - 1, 0) - legal


def choices(turn: str, place: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in ASCII order with cost and next place; inserting comes before the turn."""
    (initial, fault), out = parts(turn), [("D", DELETE, place)]
    if fault in (BLANK, DUPLICATE):
        return out
    extra = CUT_OFF if fault == TRUNCATED else 0
    after = AFTER.get(initial)
    if after == NEXT[place] or (after == SYSTEM and place == START):
        out.append(("K", KEEP + extra, after))
    return out + [("R", REROLE + extra, NEXT[place])]


@lru_cache(None)
def power(turn: str, k: int) -> tuple[tuple[int, ...], ...]:
    """Cheapest cost from each place to each over 2**k equal turns."""
    if k:
        half = power(turn, k - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in PLACES) for b in PLACES) for a in PLACES)
    matrix = []
    for start in PLACES:
        row, place, inserted = [NEVER] * 4, start, 0
        for _ in PLACES:
            for _, cost, after in choices(turn, place):
                row[after] = min(row[after], inserted + cost)
            place, inserted = NEXT[place], inserted + INSERT
        matrix.append(tuple(row))
    return tuple(matrix)


@lru_cache(1 << 16)
def before(turn: str, k: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs to the end at each place before 2**k turns, less the least of them, and that least."""
    costs = [min(step + rest for step, rest in zip(row, after)) for row in power(turn, k)]
    least = min(costs)
    return tuple(c - least for c in costs), least


def powers(count: int) -> list[int]:
    return [k for k in range(count.bit_length()) if count >> k & 1]


def read(turn: str, k: int, place: int, after: tuple[int, ...]) -> tuple[str, int]:
    """ASCII-least cheapest edits of 2**k equal turns from ``place``, and the place reached."""
    if k <= REMEMBERED_POWER:
        return read_remembered(turn, k, place, after)
    first, place = read(turn, k - 1, place, before(turn, k - 1, after)[0])
    second, place = read(turn, k - 1, place, after)
    return first + second, place


@lru_cache(1 << 14)
def read_remembered(turn: str, k: int, place: int, after: tuple[int, ...]) -> tuple[str, int]:
    if k:
        first, place = read_remembered(turn, k - 1, place, before(turn, k - 1, after)[0])
        second, place = read_remembered(turn, k - 1, place, after)
        return first + second, place
    costs = [min(step + rest for step, rest in zip(row, after)) for row in power(turn, 0)]
    edits = ""
    while True:
        cheapest = {letter: to for letter, cost, to in choices(turn, place) if cost + after[to] == costs[place]}
        if "D" not in cheapest and INSERT + costs[NEXT[place]] == costs[place]:
            edits, place = edits + "I", NEXT[place]
            continue
        letter = min(cheapest)
        return edits + letter, cheapest[letter]


def cheapest_edits(blocks: list[str]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of the repair, and for each block of symbols the place before it and its edits."""
    known: dict[tuple[int, ...], int] = {}
    vectors: list[tuple[int, ...]] = []

    def number(vector: tuple[int, ...]) -> int:
        if vector not in known:
            known[vector] = len(vectors)
            vectors.append(vector)
        return known[vector]

    after, total = tuple(INSERT * len(MISSING[p]) for p in PLACES), 0
    behind = array("H")  # per run from the end, the costs after it
    for block in reversed(blocks):
        for turn, run in groupby(reversed(block)):
            behind.append(number(after))
            for k in powers(sum(1 for _ in run)):
                after, least = before(turn, k, after)
                total += least
    total += after[START]
    place, out = START, []
    for block in blocks:
        start, edits = place, []
        for turn, run in groupby(block):
            rest = [vectors[behind.pop()]]
            steps = powers(sum(1 for _ in run))
            for k in steps[:-1]:
                rest.append(before(turn, k, rest[-1])[0])
            for k in reversed(steps):
                letters, place = read(turn, k, place, rest.pop())
                edits.append(letters)
        out.append((start, "".join(edits)))
    if out:
        out[-1] = (out[-1][0], out[-1][1] + MISSING[place])
    return total, out


def apply_edits(place: int, edits: str, roles: list[str], texts: list[str]) -> list[str]:
    """``role:text`` of the turns that remain of a block, and of those put in."""
    out, turns = [], zip(roles, texts)
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter == "K":
            place = AFTER[role[0]]
        else:
            place = NEXT[place]
            role = ROLE_OF[place]
        out.append(f"{role}:{text}")
    return out
