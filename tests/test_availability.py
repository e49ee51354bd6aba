from __future__ import annotations

from datetime import datetime

from chargeflow.plans.availability import full_hours, nearest_sites

SITES = "site_id long, connectors long, latitude double, longitude double"


def at(hour: int) -> datetime:
    return datetime(2026, 3, 2, hour)


def test_full_hours_and_relief_by_the_nearest_site(spark):
    # Sites 2 and 3 are equally far from site 1.
    sites = spark.createDataFrame([(1, 2, 0.0, 0.0), (2, 1, 0.0, 1.0), (3, 1, 0.0, -1.0), (4, 1, 0.0, 179.5)], SITES)
    sessions = spark.createDataFrame(
        [(1, at(0), at(6)), (1, at(2), at(8)), (1, at(6), at(7)), (2, at(4), at(5)), (2, at(5), at(6)), (9, at(0), at(9))],
        "site_id long, start_timestamp timestamp, stop_timestamp timestamp",
    )
    found = {r.site_id: r for r in full_hours(sessions, sites).collect()}
    # Two sessions from 2 to 7 o'clock fill site 1; site 2 is taken from 4 to 6.
    assert (found[1].full_hours, found[1].nearest_site_id, found[1].relieved_hours) == (5, 2, 3)
    assert (found[2].full_hours, found[2].nearest_site_id, found[2].relieved_hours) == (2, 1, 0)
    assert (found[3].full_hours, found[3].relieved_hours) == (0, 0) and found[4].full_hours == 0
    assert len(found) == 4 and abs(found[1].distance_km - 111.19) < 0.01


def test_one_site_and_no_site(spark):
    one = spark.createDataFrame([(7, 1, 50.0, 8.0)], SITES)
    assert [tuple(r) for r in nearest_sites(one).collect()] == [(7, None, None)]
    assert nearest_sites(one.limit(0)).collect() == []
