"""Ranked search, periodic runs and sharding against brute force on small tables."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adtrail.llm import runs, search, sharding
from adtrail.llm.search import terms

ODD = [None, "", " ", "\n\n", "one", "Ünïcödé 日本 👍🏽", "word " * 30_000, "a b c " * 9]


def _runs_by_comparison(words, params):
    found = []
    for period in range(1, len(words) // params.repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if end > start and length >= max(params.shortest, params.repeats * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("params", [runs.RunParams(), runs.RunParams(repeats=2, shortest=2), runs.RunParams(3, 12)])
def test_runs_equal_those_found_by_comparing_all_distances(params):
    rnd = random.Random(3)
    texts = [rnd.choices("abc"[:rnd.choice([1, 2, 3])], k=rnd.randrange(40)) for _ in range(300)]
    for _ in range(200):
        phrase = rnd.choices("abcdef", k=rnd.randrange(1, 6))
        again = (phrase * 9)[:rnd.randrange(9 * len(phrase))]
        texts.append([*rnd.choices("abcdef", k=rnd.randrange(9)), *again, *rnd.choices("ab", k=5), *again])
    assert runs.text_runs(texts, params) == [_runs_by_comparison(t, params) for t in texts]


def test_runs_of_a_column_and_the_text_without_repeats(spark):
    rows = [*ODD, "x so it goes so it goes so it goes so it goes so y", *["same text twice"] * 2]
    table = spark.createDataFrame(list(enumerate(rows)), "id long, text string").withColumn("runs", F.lit("clash"))
    got = {r.id: r.f for r in table.select("id", runs.find_runs(F.col("text")).alias("f")).collect()}
    assert [got[i].n_words for i in range(8)] == [0, 0, 0, 0, 1, 3, 30_000, 27]
    assert [tuple(r) for r in got[6].runs] == [(0, 30_000, 1)] and got[6].collapsed == "word"
    assert [tuple(r) for r in got[7].runs] == [(0, 27, 3)] and got[7].collapsed == "a b c"
    assert [tuple(r) for r in got[8].runs] == [(1, 13, 3)] and got[8].collapsed == "x so it goes y"
    assert all(not got[i].runs for i in (0, 1, 2, 3, 4, 5, 9, 10))
    assert table.limit(0).select(runs.find_runs(F.col("text"))).count() == 0


def _ranking(docs, queries, best):
    counted = [(key, Counter(terms(text))) for key, text in docs]
    number = sum(bool(c) for _, c in counted)
    length = sum(sum(c.values()) for _, c in counted)
    holding = Counter(word for _, c in counted for word in c)
    asked = {}
    for item, text in queries:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, words in asked.items():
        scores = []
        for key, counts in counted:
            if key is None or not counts:
                continue
            damping = 50 + 50 * sum(counts.values()) * number // length
            scores.append((-sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * holding[w] + 1)))
                * (10**9 * counts[w] // (1000 * counts[w] + 20 * damping)) for w in words), key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:best], 1) if score]
    return sorted(rows)


def test_search_equals_scoring_every_document(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "日本"]

    def text(size):
        return " ".join(words[min(int(rnd.paretovariate(0.5)), len(words)) - 1] for _ in range(size))

    docs = [(i, text(rnd.choice([1, 5, 40, 400]))) for i in range(400)] + [(1000 + i, t) for i, t in enumerate(ODD)]
    docs += [(2000 + i, docs[7][1]) for i in range(90)] + [(None, "w1 w2"), (7, "w1 w1")]
    queries = [(i, text(12)) for i in range(20)] + [(3, "w5 more"), (None, "w1"), (50, None), (51, "?!"), (52, "unknownword")]
    table = spark.createDataFrame(docs, "key long, text string").withColumn("query", F.lit("clash")).repartition(5)
    asked = spark.createDataFrame(queries, "item long, text string").withColumn("score", F.lit(0))
    got = search.best_matches(table, asked, "key", "item", "text", 20).collect()
    assert sorted(map(tuple, got)) == _ranking(docs, queries, 20)
    assert search.best_matches(table.limit(0), asked, "key", "item", "text", 20).count() == 0
    assert search.best_matches(table, asked.limit(0), "key", "item", "text", 20).count() == 0


def test_queries_in_several_blocks_give_the_same_ranking(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i % 7} w{i % 5} w{i % 3}") for i in range(60)], "key long, text string")
    asked = spark.createDataFrame([(f"q{i}", f"w{i} w{i + 1}") for i in range(9)], "item string, text string")
    whole = search.best_matches(docs, asked, "key", "item", "text", 5).collect()
    monkeypatch.setattr(search, "QUERIES", 2)
    assert sorted(search.best_matches(docs, asked, "key", "item", "text", 5).collect()) == sorted(whole)


def _shards(df, key, tree):
    return {r[key]: r["shard"] for r in sharding.with_shard(df, key, tree).collect()}


def test_rows_move_only_where_weights_change(spark):
    rows = spark.range(20_000)
    before, after = (_shards(rows, "id", sharding.build_tree(n)) for n in (16, 17))
    moved = {k for k in before if before[k] != after[k]}
    assert {after[k] for k in moved} == {16} and 1000 < len(moved) < 1350
    assert all(1050 < n < 1450 for n in Counter(before.values()).values())

    def tree(weight):
        return [sharding.Region("a", {"x": {0: 1.0, 1: 1.0}, "y": {2: 2.0}}), sharding.Region("b", {"x": {3: weight, 4: 3.0}})]

    even, more = (_shards(rows, "id", tree(w)) for w in (1.0, 5.0))
    assert 7000 < sum(s == 4 for s in even.values()) < 8000
    # Nothing moves between shards of the region whose weights stay the same.
    assert all(more[k] in (even[k], 3, 4) for k in even) and 3 not in _shards(rows, "id", tree(0.0)).values()
    with pytest.raises(ValueError):
        sharding.with_shard(rows, "id", [sharding.Region("a", {"x": {0: 0.0}})])


def test_slots_leave_no_gaps_even_where_keys_repeat(spark):
    keys = [None] * 40 + [5] * 300 + list(range(200))
    table = spark.createDataFrame([(k, "clash") for k in keys], "id long, slot_of string").repartition(7)
    got = sharding.with_slot(sharding.with_shard(table, "id", sharding.build_tree(5)), "shard")
    slots = {}
    for r in got.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, slots.values())) == len(keys)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert got.groupBy("id").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    assert sharding.with_slot(sharding.with_shard(table.limit(0), "id", sharding.build_tree(5)), "shard").count() == 0


def test_shards_are_written_to_a_folder_each(spark, tmp_path):
    rows = sharding.with_shard(spark.range(100), "id", sharding.build_tree(3))
    sharding.write_shards(rows, "shard", str(tmp_path / "out"))
    assert {p.name for p in (tmp_path / "out").glob("shard=*")} == {"shard=0", "shard=1", "shard=2"}
