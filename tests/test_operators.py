"""Operators checked against brute-force Python on small inputs that include NULLs and ties."""

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from adtrail.operators import sequence
from adtrail.operators.dedup import dedup_by_key, first_so_far, latest_per_key
from adtrail.operators.joins import exists_flag, left_join_nullable_key
from adtrail.operators.sequence import global_sequence, occurrence_seq
from adtrail.operators.sessions import sessionize

T0 = dt.datetime(2026, 1, 1)


def _rows(n, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = rnd.choice(["a", "b", "c", None])
        ts = None if rnd.random() < 0.05 else T0 + dt.timedelta(minutes=rnd.randint(0, 300))
        out.append((key, ts, rnd.choice(["x", "y", None]), rnd.randint(0, 3)))
    return out + out[:5]  # exact copies


SCHEMA = "k string, ts timestamp_ntz, s string, n int"


def _sort_key(v):
    return (v is None, v if v is not None else 0)


def test_dedup_keeps_first_by_remaining_columns(spark):
    rows = _rows(200)
    got = {r.k: tuple(r) for r in dedup_by_key(spark.createDataFrame(rows, SCHEMA), ["k"]).collect()}
    expected = {}
    for r in rows:
        cur = expected.get(r[0])
        if cur is None or tuple(map(_sort_key, r[1:])) < tuple(map(_sort_key, cur[1:])):
            expected[r[0]] = r
    assert got == expected


def test_dedup_is_idempotent_and_partition_independent(spark):
    df = spark.createDataFrame(_rows(300), SCHEMA)
    once = sorted(map(tuple, dedup_by_key(df, ["k", "s"]).collect()), key=str)
    again = sorted(map(tuple, dedup_by_key(dedup_by_key(df.repartition(5), ["k", "s"]), ["k", "s"]).collect()), key=str)
    assert once == again


def test_latest_per_key(spark):
    rows = [("a", T0, 1, "x"), ("a", T0 + dt.timedelta(hours=1), 2, "y"), ("a", T0 + dt.timedelta(hours=1), 3, "z"),
            ("b", None, 4, "w"), ("b", T0, 5, "v")]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id long, v string")
    got = {r.k: r.v for r in latest_per_key(df, "k", ["ts", "id"], ["v"]).collect()}
    assert got == {"a": "z", "b": "v"}


@pytest.mark.parametrize("crowded", [sequence.CROWDED, 3])
def test_global_sequence_matches_sorted_order(spark, monkeypatch, crowded):
    monkeypatch.setattr(sequence, "CROWDED", crowded)
    rows = _rows(500)
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = global_sequence(df, ["ts", "k"], ["s", "n"], id_col="id").collect()
    assert sorted(r.id for r in got) == list(range(1, len(rows) + 1))
    by_id = [(r.ts, r.k, r.s, r.n) for r in sorted(got, key=lambda r: r.id)]
    expected = sorted(rows, key=lambda r: (_sort_key(r[1]), _sort_key(r[0]), _sort_key(r[2]), _sort_key(r[3])))
    assert by_id == [(r[1], r[0], r[2], r[3]) for r in expected]


def test_occurrence_seq_numbers_each_key_and_gives_null_keys_one(spark):
    rows = [(i, k, T0 + dt.timedelta(minutes=m)) for i, (k, m) in enumerate(
        [("a", 5), ("a", 1), (None, 3), (None, 4), ("b", 2), ("a", 9)])]
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp_ntz")
    got = {r.id: r.seq for r in occurrence_seq(df, "k", ["ts", "id"], "seq", spread_by="id").collect()}
    assert got == {0: 2, 1: 1, 2: 1, 3: 1, 4: 1, 5: 3}


def test_a_crowded_key_is_numbered_in_parts(spark, monkeypatch):
    monkeypatch.setattr(sequence, "CROWDED", 50)
    rnd = random.Random(9)
    rows = [(i, rnd.choice(["hot", "hot", "warm", None, f"k{i % 40}"]), None if i % 9 == 0 else T0 + dt.timedelta(minutes=rnd.randrange(99)))
            for i in range(600)]
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp_ntz").repartition(5)
    expected = {}
    for key in {k for _, k, _ in rows}:
        ordered = sorted((r for r in rows if r[1] == key), key=lambda r: (_sort_key(r[2]) if r[2] else (True, T0), r[0]))
        expected |= {r[0]: 1 if key is None else place for place, r in enumerate(ordered, 1)}
    got = occurrence_seq(df, "k", ["ts", "id"], "seq", spread_by="id")
    assert got.columns == [*df.columns, "seq"]
    assert {r.id: r.seq for r in got.collect()} == expected


def test_first_so_far_keeps_what_deduplication_keeps_of_the_rows_until_then(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice("abc"), rnd.choice([None, "x", "y", "z"]), rnd.choice([None, 1, 2]), f"2026-0{rnd.randint(1, 6)}") for _ in range(40)]
    df = spark.createDataFrame(rows, "k string, s string, n int, step string")
    got = first_so_far(df, "k", "step").collect()
    assert len(got) == len({(r[0], r[3]) for r in rows})
    for row in got:
        upto = [r for r in rows if r[0] == row.k and r[3] <= row.step]
        assert (row.s, row.n) == min((r[1:3] for r in upto), key=lambda r: (r[0] is None, r[0] or "", r[1] is None, r[1] or 0))


def test_left_join_nullable_key_equals_plain_left_join(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, None), (5, "z")], "id long, k string")
    right = spark.createDataFrame([("a", 10), ("a", 11), ("b", 20), (None, 99)], "rk string, v int")
    got = sorted(tuple(r) for r in left_join_nullable_key(left, right, "k", "rk", "id").select("id", "v").collect())
    plain = sorted(tuple(r) for r in left.join(right, F.col("k") == F.col("rk"), "left").select("id", "v").collect())
    assert got == plain


def test_exists_flag_never_matches_null(spark):
    df = spark.createDataFrame([("a",), (None,), ("c",)], "k string")
    other = spark.createDataFrame([("a",), ("a",), (None,)], "o string")
    got = {r.k: r.f for r in exists_flag(df, other, "k", "o", "f").collect()}
    assert got == {"a": True, None: False, "c": False}


def test_sessionize_matches_sequential_scan(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        user = rnd.choice(["u1", "u1", "u1", "u2", "u3"])
        rows.append((user, T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 4)), i))
    rows.append(("u2", rows[-1][1] + dt.timedelta(minutes=30), 1000))  # exactly 30 minutes: same session
    df = spark.createDataFrame(rows, "u string, ts timestamp_ntz, id long")
    got = {r.id: r.session_no for r in sessionize(df, "u", "ts", 30, tiebreak="id").collect()}
    expected = {}
    for user in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == user), key=lambda r: (r[1], r[2]))
        session, prev = 0, None
        for _, ts, i in mine:
            if prev is None or (ts - prev) > dt.timedelta(minutes=30):
                session += 1
            expected[i] = session
            prev = ts
    assert got == expected


@pytest.mark.parametrize("keep", ["first", "latest"])
def test_keyed_store_matches_direct_pick_with_compaction(spark, keep):
    import tempfile

    from adtrail.operators.dedup import pick_per_key
    from adtrail.sources.snapshots import KeyedStore

    rnd = random.Random(11)
    batches = [[(rnd.choice("abcdefg"), rnd.randint(0, 50), f"v{b}-{i}") for i in range(30)] for b in range(7)]
    schema = "k string, o int, v string"
    store = KeyedStore(spark, tempfile.mkdtemp(prefix="store-"), ["k"], ["o", "v"] if keep == "first" else (),
                       keep=keep, compact_every=2)
    for b, rows in enumerate(batches):
        store.upsert(spark.createDataFrame(rows, schema), b)
        store.upsert(spark.createDataFrame(rows, schema), b)  # a replay changes nothing
    got = sorted(tuple(r) for r in store.read().collect())
    if keep == "first":
        every = spark.createDataFrame([r for rows in batches for r in rows], schema)
        expected = sorted(tuple(r) for r in pick_per_key(every, ["k"], ["o", "v"]).collect())
    else:
        last = {}
        for rows in batches:
            batch_pick = {}
            for r in rows:  # within a batch the greatest (o, v) survives, as the store picks it
                if r[0] not in batch_pick or (r[1], r[2]) > (batch_pick[r[0]][1], batch_pick[r[0]][2]):
                    batch_pick[r[0]] = r
            last.update(batch_pick)
        expected = sorted(last.values())
    assert got == expected


def test_a_keyed_store_of_one_batch_is_read_without_a_shuffle(spark, tmp_path):
    from adtrail.sources.snapshots import KeyedStore

    store = KeyedStore(spark, str(tmp_path), ["k"], ["o"])

    def read():
        rows = store.read()
        return sorted(map(tuple, rows.collect())), "Aggregate" in rows._jdf.queryExecution().optimizedPlan().toString()

    store.upsert(spark.createDataFrame([("a", 2), ("a", 3), ("b", 5)], "k string, o int"), 0)
    assert read() == ([("a", 2), ("b", 5)], False)
    store.upsert(spark.createDataFrame([("a", 1), ("b", 6)], "k string, o int"), 1)
    assert read() == ([("a", 1), ("b", 5)], True)
    store.compact()
    assert read() == ([("a", 1), ("b", 5)], False)
