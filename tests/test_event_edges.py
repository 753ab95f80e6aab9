"""Hand-worked cases: unreadable payloads, late events, many repeated installs, long chains."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from adtrail.functions.payload import parse_payload, quarantine_reason
from adtrail.operators.graph import connected_components
from adtrail.plans.gold import RepeatedInstallError, check_single_install
from adtrail.plans.insights import event_previews
from adtrail.sources.exports import EVENT_SCHEMA
from adtrail.streaming import jobs as streaming


def test_text_after_the_object_is_not_a_payload(spark):
    # Made up for the test: payloads cut off or run together.
    rows = {'{"a":1}': None, ' {} ': None, '{"a":1} x}': "payload", '{"a":1}{"b":2}': "payload", '{"a":': "payload",
            '{"a":1},{"b":2}': "payload", "": "payload"}
    df = spark.createDataFrame([(k,) for k in rows], "p string").withColumn("parsed", parse_payload("p"))
    got = {r.p: r.reason for r in df.select("p", quarantine_reason("p", "parsed").alias("reason")).collect()}
    assert got == rows


def test_previews_show_readable_events(spark):
    # Made up for the test: every third payload is cut off.
    payloads = ['{"af_order_id":"ABR%d","time::local":"2026-05-01 10:00:00"}' % i if i % 3 else '{"af_or' for i in range(30)]
    rows = [(f"u{i}", p) for i, p in enumerate(payloads)]
    events = spark.createDataFrame(rows, "user_id string, event_value string").withColumn("event_time", F.lit(None).cast("timestamp_ntz"))
    got = event_previews(events).collect()
    assert len({r.user_id for r in got}) == 5
    for row in got:
        number = int(row.user_id[1:])
        assert (row.event_value, row.af_order_id, row.time_local_text) == (payloads[number], f"ABR{number}", "2026-05-01 10:00:00")
    assert event_previews(events.limit(2)).count() == 1


def test_a_late_event_moves_its_order_to_the_earlier_day(spark, tmp_path):
    def event(day):
        values = dict(user_id="u", event_time=dt.datetime(2026, 5, day, 12), event_name="af_purchase",
                      event_value='{"af_order_id":"ABR1"}', install_time=dt.datetime(2026, 5, 1))
        return spark.createDataFrame([tuple(values.get(c) for c in EVENT_SCHEMA.fieldNames())], EVENT_SCHEMA).coalesce(1)

    inbox = str(tmp_path / "order_events.parquet")
    paths = streaming.StreamPaths(str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    for day in (3, 2):
        event(day).write.mode("append").parquet(inbox)
        stream = streaming.stream_export(spark, str(tmp_path), "order_events")
        days = streaming.run_daily_order_kpis(spark, stream, paths).collect()
        assert [(r.data, r.pedidos) for r in days] == [(dt.date(2026, 5, day), 1)]


def test_every_repeated_install_is_listed(spark):
    installs = spark.range(1500).select(F.format_string("u%04d", "id").alias("user_id"))
    with pytest.raises(RepeatedInstallError, match="1500 user_id") as error:
        check_single_install(installs.unionByName(installs))
    table = str(error.value).split("listed in ")[1].split(": u")[0]
    assert spark.read.parquet(table).count() == 1500


def test_a_long_chain_is_one_component(spark):
    ids = [f"d{i:04d}" for i in range(1000)]
    random.Random(3).shuffle(ids)
    links = [(d, f"v{i + k}") for i, d in enumerate(ids) for k in (0, 1)]
    nodes = spark.createDataFrame([(d,) for d in [*ids, "alone"]], "n string")
    got = {r.n: (r.component, r.size) for r in connected_components(
        nodes, spark.createDataFrame(links, "n string, v string"), "n", "v").collect()}
    assert got == {d: ("d0000", 1000) for d in ids} | {"alone": ("alone", 1)}
