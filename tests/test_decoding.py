"""Decoding rules for message bodies, event times and sample values.

The messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chargeflow.functions.json_text import is_json_object, json_object
from chargeflow.functions.numbers import double_text
from chargeflow.functions.time import parse_instant, quarter_hour_start, utc_date, utc_hour, utc_iso_week_monday
from chargeflow.operators import decode
from chargeflow.sources.tables import LOG_COLUMNS

UTC = dt.timezone.utc


def _log(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LOG_COLUMNS))


def _row(action, mtype, body, mid="m"):
    return (mid, mtype, "CP-1", action, "2026-03-02T00:00:00.000000+00:00", body)


def test_bad_bodies_keep_their_rows(spark):
    rows = [_row("StartTransaction", "2", b, str(i)) for i, b in enumerate(["nope", None, "", "[1]", '{"meter_start":5'])]
    decoded = decode.start_requests(_log(spark, rows)).collect()
    assert len(decoded) == 5
    assert all(r.meter_start is None and r.id_tag is None and r.timestamp is None for r in decoded)


def test_a_body_is_exactly_one_json_object(spark):
    good = ['{"meter_start":5}', ' {"meter_start": 5, "x": [{"y": null}]} ', "{}"]
    bad = ['{"meter_start": 5} junk', "{'meter_start': 5}", '{"meter_start":5}{}', '{"meter_start":5},{}', '{"meter_start":5}] [',
           '{"meter_start":5,}', '{"meter_start":NaN}', "[1]", "5", "null", "", " ", None]
    df = spark.createDataFrame([(b,) for b in good + bad], "body string")
    assert [r[0] for r in df.select(is_json_object(F.col("body"))).collect()] == [True] * len(good) + [False] * len(bad)
    rows = [_row("StartTransaction", "2", b, str(i)) for i, b in enumerate(good + bad)]
    got = {int(r.message_id): r.meter_start for r in decode.start_requests(_log(spark, rows)).collect()}
    assert got == {i: 5 if i < 2 else None for i in range(len(good + bad))}


def test_only_full_date_times_are_instants(spark):
    good = ["2026-03-02T12:30:00Z", "2026-03-02 12:30", "2026-03-02T14:30:00.000+02:00", "2026-03-02T14:30:00+0200"]
    bad = ["12:30:00Z", "12:30", "2026", "2026-03-02", "2026-03-02T12:30:00 Europe/Berlin", "2026-13-02T12:30:00Z", "2026-03-02T12:30:00Z\n"]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = [r[0] for r in df.select(parse_instant(F.col("t"))).collect()]
    assert got == [dt.datetime(2026, 3, 2, 12, 30)] * len(good) + [None] * len(bad)


def test_only_decimal_and_exponent_forms_are_numbers(spark):
    texts = ["5", "-5.25", ".5", "5.", "+1E-2", "Infinity", "-inf", "5d", "5f", "0x1p3", "1 2", "", " ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    inf = float("inf")
    assert [r[0] for r in df.select(double_text(F.col("t"))).collect()] == [5, -5.25, 0.5, 5, 0.01, inf, -inf] + [None] * 7


def test_integers_must_be_32_bit_integers(spark):
    bodies = ['{"meter_start":"5"}', '{"meter_start":5.5}', '{"meter_start":3000000000}', '{"meter_start":7,"id_tag":12}']
    rows = [_row("StartTransaction", "2", b, str(i)) for i, b in enumerate(bodies)]
    got = {r.message_id: (r.meter_start, r.id_tag) for r in decode.start_requests(_log(spark, rows)).collect()}
    assert got == {"0": (None, None), "1": (None, None), "2": (None, None), "3": (7, "12")}


def test_keys_are_case_sensitive_and_unknown_keys_ignored(spark):
    rows = [_row("StartTransaction", "3", '{"transactionId":5,"extra":1,"id_tag_info":{"status":"Accepted"}}')]
    r = decode.start_responses(_log(spark, rows)).collect()[0]
    assert r.transaction_id is None and r.id_tag_info_status == "Accepted"


def test_transaction_data_keeps_json_text_of_objects(spark):
    rows = [_row("StopTransaction", "2", '{"transaction_data":[{"x": 1},"y"],"reason":{"a":[1, 2]}}')]
    r = decode.stop_requests(_log(spark, rows)).collect()[0]
    assert r.transaction_data == ['{"x":1}', "y"]
    assert r.reason == '{"a":[1,2]}'


def test_routing_is_exact(spark):
    rows = [
        _row("metervalues", "2", "{}", "a"),
        _row("MeterValues ", "2", "{}", "b"),
        _row("MeterValues", "3", "{}", "c"),
        _row(None, "2", "{}", "d"),
        _row("MeterValues", "two", "{}", "e"),
        _row("StartTransaction", "2", "{}", "f"),
    ]
    log = _log(spark, rows)
    assert decode.meter_samples(log).count() == 0
    assert [r.message_id for r in decode.start_requests(log).collect()] == ["f"]


def test_meter_messages_unnest_every_sample(spark):
    body = (
        '{"transaction_id":1,"meter_value":['
        '{"timestamp":"2024-03-01T10:00:00.5+02:00","sampled_value":['
        '{"value":"7200.456","measurand":"Power.Active.Import"},{"value":"1e3","measurand":"Voltage","phase":"L1"},'
        '{"value":"1.005"},{"value":"x"},{"value":""},{"value":"NaN"}]},'
        '{"timestamp":"x","sampled_value":[]},{"timestamp":"2024-03-01T08:00:00","sampled_value":[{"value":"-5"}]}]}'
    )
    rows = [_row("MeterValues", "2", body, "m1"), _row("MeterValues", "2", "nope", "m2"),
            _row("MeterValues", "2", '{"meter_value":[]}', "m3")]
    samples = decode.meter_samples(_log(spark, rows)).collect()
    assert len(samples) == 7
    values = [s.value for s in samples]
    assert values[:3] == [7200.46, 1000.0, 1.01]
    assert values[3] is None and values[4] is None and values[5] != values[5]
    assert values[6] == -5.0
    assert samples[0].timestamp == dt.datetime(2024, 3, 1, 8, 0, 0, 500000)
    assert samples[6].timestamp == dt.datetime(2024, 3, 1, 8, 0, 0)
    assert samples[1].phase == "L1" and samples[0].phase is None


def test_time_functions_ignore_the_session_zone(spark):
    texts = ["2026-03-02T23:30:00", "2026-03-02T23:30:00Z", "2026-03-03T00:30:00+01:00", "x", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            ts = parse_instant(F.col("t"))
            results.append(
                [
                    tuple(r)
                    for r in df.select(
                        F.unix_micros(ts), utc_date(ts), utc_hour(ts), F.unix_micros(quarter_hour_start(ts)),
                        utc_iso_week_monday(ts),
                    ).collect()
                ]
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]
    first = results[0]
    expected = int(dt.datetime(2026, 3, 2, 23, 30, tzinfo=UTC).timestamp() * 1_000_000)
    assert first[0][0] == first[1][0] == first[2][0] == expected
    assert first[0][1] == dt.date(2026, 3, 2) and first[0][2] == 23
    assert first[0][4] == dt.date(2026, 3, 2)
    assert all(v is None for v in first[3] + first[4] + first[5])


def test_text_after_an_object_makes_a_body_invalid(spark):
    bodies = ['{"a": 5}', ' {"a": 5} ', '{"a": 5},null]', '{"a": 5},null],{}', '{"a": 5}]', '{"a": 5},{}', '{"a": 5} x', "[]", "", None]
    found = spark.createDataFrame([(b,) for b in bodies], "body string").select(json_object(F.col("body"), "a int").getField("a"), is_json_object(F.col("body"))).collect()
    assert [tuple(r) for r in found] == [(5, True)] * 2 + [(None, False)] * 8


def test_a_reading_time_is_parsed_before_its_samples_are_unnested(spark):
    log = spark.createDataFrame([], ", ".join(f"{c} string" for c in LOG_COLUMNS))
    above_samples, *below = decode.meter_samples(log)._jdf.queryExecution().analyzed().toString().split("Generate")
    assert "HH:mm:ss" not in above_samples
    assert any("HH:mm:ss" in part for part in below)


def test_a_body_is_parsed_once(spark):
    log = spark.createDataFrame([], ", ".join(f"{c} string" for c in ("message_id", "message_type", "charge_point_id", "action", "write_timestamp", "body")))
    plan = decode.meter_samples(log)._jdf.queryExecution().analyzed().toString()
    assert plan.count("from_json(") == 1
