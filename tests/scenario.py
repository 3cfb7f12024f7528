"""Small hand-built sources with known results (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pitseq import schemas
from pitseq.sources.tables import Sources

UTC = dt.timezone.utc
D = "2025-06-24"


def ts(day: str, hh: int, mm: int = 0) -> dt.datetime:
    y, m, d = map(int, day.split("-"))
    return dt.datetime(y, m, d, hh, mm, tzinfo=UTC)


def make_sources(spark, clicks=(), carts=(), orders=(), impressions=()) -> Sources:
    return Sources(
        impressions=spark.createDataFrame(list(impressions), schemas.IMPRESSIONS),
        item_clicks=spark.createDataFrame(list(clicks), schemas.ITEM_CLICKS),
        add_to_carts=spark.createDataFrame(list(carts), schemas.ADD_TO_CARTS),
        previous_orders=spark.createDataFrame(list(orders), schemas.PREVIOUS_ORDERS),
    )


N = 40


def scenario_sources(spark) -> Sources:
    """Five customers on day D, histories of N = 40.

    71: 45 clicks of one minute, of which rank N keeps only some, and three newer carts;
    72: one action of each type, the click later on the order's day; 73: no actions;
    74: an action on D only; 75: shown on the day before D only.
    """
    clicks = [("dt=2025-06-22", 71, item, ts("2025-06-22", 18, 30)) for item in range(9001, 9046)]
    clicks += [("2025-06-21", 72, 610, ts("2025-06-21", 10)), ("dt=2025-06-24", 74, 640, ts("2025-06-24", 6)), ("dt=2025-06-23", 75, 605, ts("2025-06-23", 9))]
    carts = [("dt=2025-06-23", 71, 8000 + i, 5, ts("2025-06-23", 7, 5 * i)) for i in (1, 2, 3)]
    carts += [("dt=2025-06-20", 72, 605, None, ts("2025-06-20", 23, 59))]
    orders = [(dt.date(2025, 6, 21), 72, 620)]
    impressions = [
        ("dt=2025-06-24", "morning", 71, [(8002, True), (9999, False)]),
        ("2025-06-24", None, 72, [(610, False)]),
        ("dt=2025-06-24", "noon", 73, [(1, True), (605, False)]),
        ("dt=2025-06-24", "night", 74, [(640, False)]),
        ("dt=2025-06-23", "night", 75, [(605, False)]),
    ]
    return make_sources(spark, clicks, carts, orders, impressions)


def scenario_expected() -> list[tuple]:
    """Carts newest first, then the tied clicks by falling item id until N; an order counts from midnight."""
    busy = ([8003, 8002, 8001, *range(9045, 9008, -1)], [2] * 3 + [1] * 37)
    mixed = ([610, 620, 605] + [0] * 37, [1, 3, 2] + [0] * 37)
    none = ([0] * N, [0] * N)
    return sorted(
        [(71, 8002, True, *busy), (71, 9999, False, *busy), (72, 610, False, *mixed), (73, 1, True, *none), (73, 605, False, *none), (74, 640, False, *none)],
        key=repr,
    )


def rows(df) -> list[tuple]:
    """All rows, in an order that tolerates nulls."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
