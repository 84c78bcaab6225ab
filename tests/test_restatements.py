"""Restated balances against runs that are replayed one by one, on made-up transfers."""

import datetime as dt
import random

from ledgerloom import schemas
from ledgerloom.functions.amounts import Limbs
from ledgerloom.operators.legs import native_legs
from ledgerloom.plans.restatements import TIMES, restated

UTC = dt.timezone.utc


def test_each_run_restates_what_late_rows_change(spark):
    draw = random.Random(2)
    log = []
    for i in range(160):
        block = dt.datetime(2019, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=draw.randrange(9 * 1440))
        loaded = block + dt.timedelta(minutes=draw.choice([0, 0, 1, 2000, 5000]))
        if i % 20 == 0:
            loaded = loaded.replace(hour=5, minute=30) + dt.timedelta(days=1)
        log.append((f"h{i}", 0, i, block, draw.choice("abc"), draw.choice(["a", "b", "d", None]), str(draw.choice([0, 3, 10 ** 30])), 0, 1, loaded))
    opening = [("a", "5"), ("z", None)]
    txs = spark.createDataFrame(log, schemas.NATIVE_TXS)
    snapshot = spark.createDataFrame(opening, schemas.NATIVE_SNAPSHOT)
    got = restated(snapshot, native_legs(txs, TIMES), Limbs(3), ("address",), 330, last_day="2019-03-07").collect()

    want, previous = set(), {}
    for number in range(1, 20):
        date = dt.date(2019, 3, 1) + dt.timedelta(days=number)
        start = dt.datetime(date.year, date.month, date.day, 5, 30, tzinfo=UTC)
        known = {}
        for day in (dt.date(2019, 3, 1) + dt.timedelta(days=n) for n in range(min(number, 7))):
            balance = {"a": 5}
            for _, _, _, block, sender, receiver, value, _, _, loaded in log:
                if loaded <= start and block.date() <= day:
                    balance[sender] = balance.get(sender, 0) - int(value)
                    if receiver:
                        balance[receiver] = balance.get(receiver, 0) + int(value)
            known[day] = balance
        for day, before in previous.items():
            for who in "abcd":
                old, new = before.get(who, 0), known[day].get(who, 0)
                if old != new:
                    want.add((date, day, who, str(old), str(new)))
        previous = known
    assert len(got) == len(want) > 20 and {tuple(r) for r in got} == want
