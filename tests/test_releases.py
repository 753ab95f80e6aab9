"""Releases of the order audit, and the orders whose outcome changes from one to the next."""

import datetime as dt

from adtrail.plans import releases
from adtrail.sources.exports import INVOICE_SCHEMA, Exports
from adtrail.sources.layers import LayerStore
from compare import diff_rows
from test_golden_case import EVENT_SCHEMA, EVENTS, _invoice


def _billed(order, status, month, user=None):
    row = list(_invoice(order, status))
    row[1], row[3] = user, dt.date(2026, month, 1)
    return tuple(row)


def test_changes_between_releases(spark, tmp_path):
    # The events are all of March. ABR1 is billed in April, and a copy that sorts first comes in June;
    # ABR3's later copy sorts last and changes nothing.
    rows = [_billed("ABR3", "Cancelled", 3, "a"), _billed("ABR1", "Approved", 4), _billed("ABR3", "Approved", 5, "b"),
            _billed("ABR1", "Refunded", 6, "a"), _billed("ABR5", "Approved", 6), _billed("ABR77", "Approved", 6)]
    events = spark.createDataFrame(EVENTS, EVENT_SCHEMA)
    store = LayerStore(spark, str(tmp_path))

    def publish(upto):
        invoices = spark.createDataFrame(rows[:upto], INVOICE_SCHEMA)
        return releases.publish_releases(spark, Exports(None, events, invoices), store)

    march = publish(1).collect()
    assert len(march) == 14
    first, fifth = (EVENTS[i][EVENT_SCHEMA.fieldNames().index("event_time")] for i in (0, 4))
    got = releases.release_changes(publish(6))
    expected = [
        (dt.date(2026, 4, 1), "ABR1", first, "No", "Yes", None, "Approved", "Not OK", "OK", 100.0),
        (dt.date(2026, 6, 1), "ABR1", first, "Yes", "Yes", "Approved", "Refunded", "OK", "Not OK", -100.0),
        (dt.date(2026, 6, 1), "ABR5", fifth, "No", "Yes", None, "Approved", "Not OK", "Not OK", 0.0),
    ]
    assert not diff_rows(got.collect(), expected)
    assert not diff_rows(store.read(*releases.RELEASES, ["2026-03-01"]).collect(), march)
    before = store._latest(*releases.RELEASES)
    assert not diff_rows(releases.release_changes(publish(6)).collect(), expected)
    assert store._latest(*releases.RELEASES) == before
