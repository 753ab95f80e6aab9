"""Events carry their payload as text: steps that don't need it must not move it between tasks."""

import datetime as dt
import random

from adtrail.plans import gold, releases, silver
from adtrail.plans.audit import AuditLayers
from compare import diff_rows
from conftest import sf_dir


def _joins_of_payload(df) -> int:
    """Joins into which a whole event goes."""
    def count(node):
        inputs = [node.children().apply(i) for i in range(node.children().size())]
        own = node.nodeName() == "Join" and any("event_value#" in i.output().toString() for i in inputs)
        return own + sum(map(count, inputs))
    return count(df._jdf.queryExecution().optimizedPlan())


def test_a_reader_of_numbered_events_reads_only_its_columns(spark):
    events = AuditLayers.from_dir(spark, sf_dir("sf0.001")).order_events
    narrow = events.select("event_id", "user_id", "order_event_seq")
    assert (_joins_of_payload(events), _joins_of_payload(narrow)) == (1, 0)
    assert sorted(r.event_id for r in narrow.collect()) == list(range(1, events.count() + 1))


def test_events_tied_on_time_device_and_order_are_numbered_by_content(spark):
    # Made up for the test: sends of two orders, some of them exact copies, at the same time.
    at = dt.datetime(2026, 5, 1, 12)
    rows = [(at, "u", order, value, name) for order in ("a", "b", None) for value in ("1", "2", None) for name in ("x", "y", "y")]
    rows += [(at + dt.timedelta(seconds=i), "v", f"c{i}", "9", "z") for i in range(20)]
    expected = sorted(rows, key=lambda r: [(v is None, v or "") if i else v for i, v in enumerate(r)])
    random.Random(5).shuffle(rows)
    named = ["event_time", "user_id", "af_order_id", "event_value", "event_name"]
    df = spark.createDataFrame(rows, "event_time timestamp_ntz, " + ", ".join(f"{c} string" for c in named[1:])).repartition(6)
    for c in silver.EVENT_TIEBREAK:
        if c not in named:
            df = df.selectExpr("*", f"CAST(NULL AS STRING) AS {c}")
    df = df.selectExpr("*", "monotonically_increasing_id() AS _row").localCheckpoint()
    numbered = df.join(silver.event_numbers(df), "_row").orderBy("event_id").collect()
    assert [tuple(r[c] for c in named) for r in numbered] == expected
    assert [r.order_event_seq for r in numbered if r.af_order_id == "a"] == list(range(1, 10))


def test_a_whole_fact_moves_each_event_once(spark):
    layers = AuditLayers.from_dir(spark, sf_dir("sf0.001"))
    inputs = layers._numbered, layers.install_fact, layers.silver_invoices
    # Once to its number, and from there, already in place, to what was found for it.
    whole = gold.conversion_fact(*inputs, whole=True)
    assert _joins_of_payload(whole) == 2 < _joins_of_payload(gold.conversion_fact(*inputs))
    assert not diff_rows(whole.collect(), gold.conversion_fact(*inputs).collect())


def test_a_release_needs_no_join_of_its_own(spark):
    exports = AuditLayers.from_dir(spark, sf_dir("sf0.001"))
    orders = releases._orders_with_history(exports.first_events, exports.exports.invoices)
    report = gold.reconciled(releases._as_of("2026-06-01", orders))
    assert "Join" not in report._jdf.queryExecution().optimizedPlan().toString()
    assert report.where("faturada = 'Yes'").count() > 0
