"""Hand-built cases for billing, card numbers, version retention and running levels."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chargeflow.functions.card_numbers import pseudonym, without_card_numbers
from chargeflow.operators.intervals import running_levels
from chargeflow.plans import card_reports, refresh, sharing
from chargeflow.plans.common import session_table
from chargeflow.plans.retention import SessionVersions
from chargeflow.sources.store import read_table, shared_work_dir
from chargeflow.sources.tables import read_message_log

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 3, 1, tzinfo=UTC)
SECRET = b"made up for this test"


def _at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


# Card numbers and bodies below are made up for the test.
def test_card_numbers_at_any_depth():
    hide = lambda card: pseudonym(SECRET, card)
    body = r'{"id_tag": " ab12 ", "a": [{"ParentIdTag":"AB12", "n": 1.50, "note": "\"id_tag\": \"x\""}], "idTag": null, "ID__TAG" : 77, "id_tags": "AB12"}'
    found = json.loads(without_card_numbers(body, hide))
    assert found["id_tag"] == found["a"][0]["ParentIdTag"] == hide("Ab12") != hide("AB13")
    assert found["ID__TAG"] == hide("77") and found["idTag"] is None and found["id_tags"] == "AB12"
    assert found["a"][0]["note"] == '"id_tag": "x"' and '"n": 1.50' in without_card_numbers(body, hide)
    for bad in (None, "", "nope", "[1]", '"AB12"', '{"id_tag": "AB12"', '{"id_tag": NaN}', '{"id_tag": "AB12"} x', "[" * 100_000):
        assert without_card_numbers(bad, hide) is None
    assert pseudonym(b"another secret here", "AB12") != hide("AB12")


def test_shareable_log_gives_the_same_sessions(spark, sf_dir):
    log = read_message_log(spark, sf_dir)
    shared = sharing.pseudonymize_log(log, SECRET, shared_work_dir(spark, "shareable"))
    assert shared.columns == log.columns and shared.count() == log.count()
    before, after = session_table(log), session_table(shared)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    cards = log.select(F.explode(F.regexp_extract_all("body", F.lit(r'id_tag": ?"([^"]+)"'), 1)).alias("card")).distinct()
    assert cards.count() > 10
    assert shared.join(F.broadcast(cards), F.col("body").contains(F.concat(F.lit('"'), "card", F.lit('"')))).isEmpty()
    with pytest.raises(ValueError):
        sharing.pseudonymize_log(log, b"short", "unused")


def test_seven_versions_stay_readable(spark, sf_dir):
    log = read_message_log(spark, sf_dir)
    day = F.substring("write_timestamp", 1, 10)
    days = sorted(r[0] for r in log.select(day).distinct().collect())[:5]
    root = shared_work_dir(spark, "versions")
    versions = SessionVersions(spark, root, keep=3)
    for d in days + days[-1:]:
        versions.merge(log.where(day == d), d)
    assert versions.days() == days[-3:]
    for row in versions.summary().collect():
        expected = session_table(log.where(day <= str(row.version_day))).distinct()
        assert row.sessions == expected.count()
    # A later run doesn't remove what another one wrote.
    SessionVersions(spark, root, keep=1)._expire()
    assert versions.days() == days[-3:]


def test_levels_hold_until_the_next_change_across_chunks(spark):
    rows = [("a", _at(0), 2), ("a", _at(0), 1), ("a", _at(50), -1), ("a", _at(51), -2), (None, _at(3), 5)]
    changes = spark.createDataFrame(rows, "key string, at timestamp, cars long")
    found = running_levels(changes, ["key"], "at", ["cars"], chunk_seconds=3600).select("key", F.unix_seconds("at"), F.unix_seconds("until"), "cars").collect()
    second = lambda h: int(_at(h).timestamp())
    assert {tuple(r) for r in found} == {("a", second(0), second(50), 3), ("a", second(50), second(51), 2), ("a", second(51), None, 0), (None, second(3), None, 5)}


def test_repeated_uses_of_a_card_change_nothing(spark):
    rows = [("C", 1, _at(0), _at(4)), ("C", 2, _at(1), _at(2)), ("C", 2, _at(1.5), _at(3)), ("C", 3, _at(4), _at(5)), ("D", 1, _at(0), _at(9)), ("D", 1, _at(1), _at(2))]
    schema = "id_tag string, site_id long, start_timestamp timestamp, stop_timestamp timestamp"
    once = card_reports.cards_at_several_sites(spark.createDataFrame(rows, schema)).collect()
    assert once == card_reports.cards_at_several_sites(spark.createDataFrame(rows * 3, schema)).collect()
    assert [(r.id_tag, r.max_sites, r.conflict_hours) for r in once] == [("C", 2, 2.0)]


def test_reports_read_the_stored_sessions_and_not_the_log(spark, sf_dir):
    root = shared_work_dir(spark, "refresh")
    refresh.session_reports_refresh(spark, sf_dir, root)
    stored = read_table(spark, f"{root}/sessions")
    for name, report in refresh.STANDING_REPORTS.items():
        found = report(spark, sf_dir, stored)
        assert not any("cp_messages" in f for f in found.inputFiles()), name
        again = read_table(spark, f"{root}/reports/{name}")
        assert found.count() == again.count() and found.columns == again.columns
