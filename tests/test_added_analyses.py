"""Basket sizes, trading gaps, revenue by weekday and hour, and price-change response.

Each analysis runs on small rows built here, with odd rows among them (NULL
dates, ids and prices, zero prices, repeated rows, a malformed register time),
and is compared with a brute-force recomputation in plain Python.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from baristat.plans import demand, products, quality
from baristat.schema import TRANSACTIONS

D = dt.date
P = Decimal


def _row(i, day, time, qty, store, product, price):
    store_id = {"North": 1, "South": 2, "north ": 1}[store]
    return (i, day, time, qty, store_id, store, product, price, "Coffee", "Drip", f"Item {product}")


# Made up for the tests: two invented stores and one mis-typed name.
ROWS = [
    _row(1, D(2024, 1, 1), "07:05:00", 2, "North", 11, P("2.50")),
    _row(1, D(2024, 1, 1), "07:05:00", 1, "North", 12, P("3.00")),
    _row(1, D(2024, 1, 1), "07:05:00", 1, "North", 12, P("3.00")),  # exact copy
    _row(2, D(2024, 1, 2), "7:40:10", 1, "North", 11, P("2.50")),
    _row(3, D(2024, 1, 5), "08:00:00", 3, "North", 11, P("2.50")),
    _row(4, D(2024, 1, 8), "08:15:00", 1, "North", 11, P("0.00")),
    _row(5, D(2024, 1, 8), "25:00:00", 1, "North", 11, P("2.75")),  # hour out of range
    _row(6, D(2024, 1, 9), "09:00:00", 2, "North", 11, P("2.75")),
    _row(6, D(2024, 2, 1), "09:00:00", 1, "North", 11, P("2.75")),  # same id, next month
    _row(None, D(2024, 1, 9), "09:10:00", 1, "North", 11, P("2.75")),
    _row(7, None, "10:00:00", 1, "North", 11, P("2.75")),
    _row(8, D(2024, 1, 3), "10:00:00", 1, "South", 11, None),
    _row(9, D(2024, 1, 3), "10:30:00", 2, "South", 12, P("3.00")),
    _row(10, D(2024, 1, 4), "11:00:00", 1, "South", 12, P("3.00")),
    _row(11, D(2024, 1, 20), "12:00:00", 1, "north ", 12, P("3.25")),
]

COLUMNS = [f.name for f in TRANSACTIONS.fields]


def sales(spark):
    return spark.createDataFrame(ROWS, TRANSACTIONS)


def as_dicts(rows):
    return [dict(zip(COLUMNS, r)) for r in rows]


def hour_of(text):
    parts = text.split(":") if text else []
    if len(parts) != 3 or not parts[0].isdigit() or not 1 <= len(parts[0]) <= 2:
        return None
    hour = int(parts[0])
    return hour if hour <= 23 else None


def half_up(n, d, places=2):
    """Round n / d half away from zero with integer arithmetic."""
    unit = 10**places
    mag = (2 * unit * abs(n) + abs(d)) // (2 * abs(d))
    sign = (n > 0) - (n < 0)
    return sign * mag / unit


def test_lines_per_record_matches_brute_force(spark):
    baskets = Counter()
    for r in as_dicts(ROWS):
        if r["transaction_id"] is None or r["transaction_date"] is None:
            continue
        month = r["transaction_date"].replace(day=1)
        baskets[(r["store_location"], month, r["transaction_id"])] += 1
    sizes = Counter((s, m, n) for (s, m, _), n in baskets.items())
    totals = Counter()
    for (s, m, _), c in sizes.items():
        totals[(s, m)] += c
    want = {(s, m, n, c, half_up(c * 100, totals[(s, m)])) for (s, m, n), c in sizes.items()}
    got = {tuple(r) for r in quality.lines_per_record(sales(spark)).collect()}
    assert got == want
    # The copied line makes id 1 a three-line record, one of North's six in January.
    assert ("North", D(2024, 1, 1), 3, 1, 16.67) in got


def test_store_trading_gaps_matches_brute_force(spark):
    days = defaultdict(set)
    for r in as_dicts(ROWS):
        if r["transaction_date"] is not None:
            days[r["store_location"]].add(r["transaction_date"])
    want = set()
    for store, ds in days.items():
        ordered = sorted(ds)
        first, last = ordered[0], ordered[-1]
        gaps = []
        day = first
        while day <= last:
            if day not in ds:
                start = day
                while day not in ds:
                    day += dt.timedelta(days=1)
                gaps.append((start, day - dt.timedelta(days=1), (day - start).days))
            day += dt.timedelta(days=1)
        for gap in gaps or [(None, None, None)]:
            want.add((store, first, last, len(ds), *gap))
    got = {tuple(r) for r in quality.store_trading_gaps(sales(spark)).collect()}
    assert got == want
    assert ("north ", D(2024, 1, 20), D(2024, 1, 20), 1, None, None, None) in got
    assert ("North", D(2024, 1, 1), D(2024, 2, 1), 6, D(2024, 1, 10), D(2024, 1, 31), 22) in got


def test_weekday_hour_revenue_matches_brute_force(spark):
    trading = defaultdict(set)
    cells = defaultdict(lambda: [None, 0, 0])
    for r in as_dicts(ROWS):
        d = r["transaction_date"]
        if d is None:
            continue
        wd = d.isoweekday()
        trading[(r["store_location"], wd)].add(d)
        h = hour_of(r["transaction_time"])
        if h is None:
            continue
        cell = cells[(r["store_location"], wd, h)]
        if r["unit_price"] is not None and r["transaction_qty"] is not None:
            cell[0] = (cell[0] or 0) + r["unit_price"] * r["transaction_qty"]
        cell[1] += r["transaction_qty"] or 0
        cell[2] += r["transaction_id"] is not None
    want = set()
    for (s, wd, h), (rev, qty, n) in cells.items():
        days = len(trading[(s, wd)])
        avg = None if rev is None else half_up(int(rev * 100), days * 100)
        want.add((s, wd, h, rev, qty, n, days, avg))
    got = {tuple(r) for r in demand.weekday_hour_revenue(sales(spark)).collect()}
    assert got == want
    # A cell whose only price is NULL has no revenue.
    assert ("South", 3, 10, P("6.00"), 3, 2, 1, 6.0) in got


def test_price_rise_response_finds_the_change_and_counts_weeks(spark):
    changes = products.price_changes(sales(spark)).collect()
    # 11 moved from 2.50 to 2.75 on 2024-01-08 (the zero price is a free line);
    # 12 was last sold at 3.00 on 2024-01-04 and at 3.25 from 2024-01-20.
    assert sorted(tuple(r) for r in changes) == [
        (11, D(2024, 1, 8), [P("2.75")]),
        (12, D(2024, 1, 20), [P("3.25")]),
    ]
    got = {
        (r.product_id, r.week_offset): (r.week_start, r.units, r.lines, r.records)
        for r in products.price_rise_response(sales(spark), weeks=1).collect()
    }
    assert got == {
        # 2024-01-01 .. 2024-01-07: ids 1, 2, 3 (the NULL-price row of South counts too)
        (11, -1): (D(2024, 1, 1), 2 + 1 + 3 + 1, 4, 4),
        # 2024-01-08 .. 2024-01-14: ids 4, 5, 6 and one row without an id
        (11, 0): (D(2024, 1, 8), 1 + 1 + 2 + 1, 4, 3),
        # 2024-01-13 .. 2024-01-19: nothing; 2024-01-20 .. 2024-01-26: id 11
        (12, 0): (D(2024, 1, 20), 1, 1, 1),
    }


def test_price_rise_response_brute_force_over_four_weeks(spark):
    rows = as_dicts(ROWS)
    change_days = {
        r.product_id: r.change_date for r in products.price_changes(sales(spark)).collect()
    }
    weeks = defaultdict(lambda: [0, 0, set()])
    for r in rows:
        d, p = r["transaction_date"], r["product_id"]
        if d is None or p not in change_days:
            continue
        offset = (d - change_days[p]).days
        if -28 <= offset < 28:
            cell = weeks[(p, offset // 7)]
            cell[0] += r["transaction_qty"] or 0
            cell[1] += 1
            if r["transaction_id"] is not None:
                cell[2].add(r["transaction_id"])
    want = {(p, w, q, n, len(ids)) for (p, w), (q, n, ids) in weeks.items()}
    got = {
        (r.product_id, r.week_offset, r.units, r.lines, r.records)
        for r in products.price_rise_response(sales(spark), weeks=4).collect()
    }
    assert got == want


def test_price_change_by_store_keeps_each_store_history_apart(spark):
    changes = products.price_changes(sales(spark), by=("store_location",)).collect()
    # North moved 11 from 2.50 to 2.75 on 2024-01-08. Product 12 never changed
    # within one store: South sold only 3.00, and "north " (a separate name)
    # sold only 3.25, so the chain-wide change of 12 is not a store change.
    assert sorted(tuple(r) for r in changes) == [("North", 11, D(2024, 1, 8), [P("2.75")])]


def test_price_change_by_store_brute_force_over_four_weeks(spark):
    rows = as_dicts(ROWS)
    points = defaultdict(lambda: [None, None])
    for r in rows:
        d, price, store = r["transaction_date"], r["unit_price"], r["store_location"]
        if d is None or price is None or price <= 0 or store is None:
            continue
        cell = points[(store, r["product_id"], price)]
        cell[0] = d if cell[0] is None else min(cell[0], d)
        cell[1] = d if cell[1] is None else max(cell[1], d)
    change_days = defaultdict(set)
    for (s, p, price), (first, _) in points.items():
        if any(s2 == s and p2 == p and last < first for (s2, p2, _), (_, last) in points.items()):
            change_days[(s, p)].add(first)
    weeks = defaultdict(lambda: [0, 0, set()])
    for r in rows:
        d, key = r["transaction_date"], (r["store_location"], r["product_id"])
        if d is None:
            continue
        for change in change_days.get(key, ()):
            offset = (d - change).days
            if -28 <= offset < 28:
                cell = weeks[(*key, change, offset // 7)]
                cell[0] += r["transaction_qty"] or 0
                cell[1] += 1
                if r["transaction_id"] is not None:
                    cell[2].add(r["transaction_id"])
    want = {(*k, q, n, len(ids)) for k, (q, n, ids) in weeks.items()}
    got = {
        (r.store_location, r.product_id, r.change_date, r.week_offset, r.units, r.lines, r.records)
        for r in products.price_rise_response(sales(spark), weeks=4, by=("store_location",)).collect()
    }
    assert want
    assert got == want


def _sized(store, detail, qty, price, ptype="Latte"):
    return (1, D(2024, 1, 1), "08:00:00", qty, 1, store, 5, price, "Coffee", ptype, detail)


# Made up for the tests: sized and unsized names, with names that only look sized.
SIZED_ROWS = [
    _sized("North", "Oat Latte Sm", 1, P("3.00")),
    _sized("North", "Oat Latte Rg", 2, P("3.50")),
    _sized("North", "Oat Latte Rg", 1, P("3.50")),
    _sized("North", "Oat Latte Lg", 3, P("4.00")),
    _sized("North", "Oat Latte Lg", None, P("4.00")),  # no quantity
    _sized("North", "Oat Latte Lg", 1, None),  # no price
    _sized("North", "Oat Latte Lg ", 1, P("4.00")),  # trailing space: unsized
    _sized("North", "Lg", 1, P("4.00")),  # the token alone: unsized
    _sized("North", "Oat Latte lg", 1, P("4.00")),  # other spelling: unsized
    _sized("North", None, 1, P("4.00")),
    _sized("North", "Croissant", 2, P("2.00"), "Pastry"),
    _sized("South", "Drip Sm", 4, P("2.00"), "Drip"),
    _sized(None, "Drip Rg", 1, P("2.50"), "Drip"),
    _sized("South", "Drip Rg", None, P("2.50"), None),  # no type, no quantity
]


def test_store_size_mix_matches_brute_force(spark):
    cells = defaultdict(lambda: [0, None, None])
    for r in as_dicts(SIZED_ROWS):
        name = r["product_detail"]
        size = name.rsplit(" ", 1)[1] if name and " " in name else None
        if size not in ("Sm", "Rg", "Lg"):
            continue
        cell = cells[(r["store_location"], r["product_type"], size)]
        cell[0] += 1
        if r["transaction_qty"] is not None:
            cell[1] = (cell[1] or 0) + r["transaction_qty"]
            if r["unit_price"] is not None:
                cell[2] = (cell[2] or 0) + r["unit_price"] * r["transaction_qty"]
    type_units = defaultdict(int)
    for (store, ptype, _), (_, u, _) in cells.items():
        type_units[(store, ptype)] += u or 0
    want = set()
    for (store, ptype, size), (n, u, rev) in cells.items():
        total = type_units[(store, ptype)]
        share = half_up(u * 100, total) if u is not None and total else None
        per_line = half_up(u, n) if u is not None else None
        want.add((store, ptype, size, n, u, rev, share, per_line))
    got = {tuple(r) for r in products.store_size_mix(spark.createDataFrame(SIZED_ROWS, TRANSACTIONS)).collect()}
    assert ("North", "Latte", "Lg", 3, 4, P("12.00"), 50.0, 1.33) in got
    assert got == want


def test_store_quantity_drivers_matches_brute_force(spark):
    from fractions import Fraction

    cells = defaultdict(lambda: [0, 0])
    for r in as_dicts(ROWS + SIZED_ROWS):
        if r["transaction_qty"] is None:
            continue
        cell = cells[(r["store_location"], r["product_type"], r["product_detail"])]
        cell[0] += 1
        cell[1] += r["transaction_qty"]
    chain = defaultdict(lambda: [0, 0])
    for (_, ptype, detail), (n, u) in cells.items():
        chain[(ptype, detail)][0] += n
        chain[(ptype, detail)][1] += u
    want = set()
    for (store, ptype, detail), (n, u) in cells.items():
        cn, cu = chain[(ptype, detail)]
        extra = Fraction(u) - n * Fraction(cu, cn)
        want.add(
            (store, ptype, detail, n, u, half_up(u, n), half_up(cu, cn),
             half_up(extra.numerator, extra.denominator))
        )
    sales_df = spark.createDataFrame(ROWS + SIZED_ROWS, TRANSACTIONS)
    got = {tuple(r) for r in products.store_quantity_drivers(sales_df).collect()}
    # Extra units of a product over all stores cancel out.
    per_product = defaultdict(float)
    for r in got:
        per_product[(r[1], r[2])] += r[7]
    assert all(abs(v) < 0.05 for v in per_product.values())
    assert got == want
