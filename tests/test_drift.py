import datetime as dt
import random

import pytest

from adtrail.plans.drift import export_drift


def _expected(rows, column, number):
    """(month, rows, nulls, new rows, drift) of a column, counted value by value."""
    out = []
    months = sorted({r[0].replace(day=1) for r in rows if r[0]})
    for month in months:
        now = [r[column] for r in rows if r[0] and r[0].replace(day=1) == month]
        values = [v for v in now if v is not None]
        before = [r[column] for r in rows if r[0] and r[0].replace(day=1) < month and r[column] is not None]
        drift = None
        if values and before:
            if number:
                shares = [(sum(v <= x for v in values) / len(values), sum(v <= x for v in before) / len(before))
                          for x in {*values, *before}]
                drift = max(abs(a - b) for a, b in shares)
            else:
                drift = sum(abs(values.count(x) / len(values) - before.count(x) / len(before)) for x in {*values, *before}) / 2
        out.append((month, len(now), len(now) - len(values), sum(v not in before for v in values), drift))
    return out


def test_each_month_is_compared_with_all_earlier_ones(spark):
    rnd = random.Random(5)
    rows = []
    for month in (1, 2, 4, 5, 6):
        for _ in range(60):
            text = None if month == 5 else rnd.choice(["a", "A ", "", "x" * 100, "x" * 101, f"only {month}", None])
            amount = None if month == 1 else rnd.choice([None, -1.5, -1.25, 0.0, month / 8, 1e30, rnd.randrange(9) + 0.5])
            rows.append((dt.date(2026, month, rnd.randrange(1, 28)), text, amount, rnd.random() < month / 8))
    rows += rows[:20] + [(None, "no month", 3.0, True)]
    table = spark.createDataFrame(rows, "day date, name string, amount double, flag boolean")
    got = export_drift(table, "t", "day").collect()
    assert {r.tabela for r in got} == {"t"}
    for column, name in enumerate(("name", "amount", "flag"), 1):
        found = sorted((r.mes, r.linhas, r.nulas, r.linhas_novas, r.desvio) for r in got if r.coluna == name)
        wanted = _expected(rows, column, name == "amount")
        assert [f[:4] for f in found] == [w[:4] for w in wanted]
        assert [f[4] for f in found] == [w[4] if w[4] is None else pytest.approx(w[4], abs=1e-12) for w in wanted]


def test_an_empty_export_has_no_months(spark):
    assert export_drift(spark.createDataFrame([], "day timestamp_ntz, name string"), "t", "day").count() == 0
