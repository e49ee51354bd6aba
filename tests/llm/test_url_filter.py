from __future__ import annotations

from datetime import datetime

from chargeflow.llm.url_filter import judge_captures


def test_judged_by_the_list_of_the_day(spark):
    day = lambda n: datetime(2025, 1, n)
    entries = [
        ("Spam.example/", "block", day(5)), ("spam.example", "allow", day(10)), ("spam.example", "block", day(20)),
        ("good.spam.example", "allow", day(1)), ("shop.example/ads", "block", day(1)), ("tie.example", "allow", day(1)),
        ("tie.example", "block", day(1)), (None, "block", day(1)), ("late.example", "block", None),
    ]
    captures = [
        (1, "http://spam.example/a", day(4), None), (2, "http://spam.example/a", day(5), None), (3, "https://www.SPAM.example:80?x", day(9), None),
        (4, "http://spam.example", day(10), None), (5, "http://u:p@spam.example/", day(25), None), (6, "http://good.spam.example/x", day(25), None),
        (7, "http://shop.example/ads/1.html?q", day(2), None), (8, "http://shop.example/adsense", day(2), None), (9, "http://tie.example/", day(2), None),
        (10, None, day(2), None), (11, "no address", day(2), None), (12, "http://spam.example/", None, None), (13, "http://notspam.example/", day(25), None),
        (1, "http://spam.example/a", day(4), None), (None, "http://spam.example/a", day(6), None), (14, "http://late.example/", day(9), None),
    ]
    left = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, pattern string")
    right = spark.createDataFrame(entries, "pattern string, action string, since timestamp")
    found = judge_captures(left, right).collect()
    assert {r.page_id for r in found if r.blocked} == {2, 3, 5, 7, 9, None}
    assert len(found) == 15
    assert {r.page_id: r.pattern for r in found}[6] == "good.spam.example"
    assert not any(r.blocked for r in judge_captures(left, right.limit(0)).collect())
    assert judge_captures(left.limit(0), right).collect() == []
