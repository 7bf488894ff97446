"""Each data check must find a violation planted among good rows."""

import pytest

from turnstile.operators import quality

COLUMNS = (
    "local_date string, partner_id string, venue_id string, is_revolving boolean, access_distribution string, "
    "capacity bigint, peak_usage bigint, excess_usage bigint, capacity_utilization double"
)
GOOD = [
    ("2024-12-01", "p1", "v1", True, "per venue", 10, 12, 2, 1.2),
    ("2024-12-01", "p1", "v2", False, "per venue", 10, 0, 0, 0.0),
    ("2024-12-02", "p1", None, False, "shared", None, None, None, None),
]


@pytest.mark.parametrize(
    ("check", "bad"),
    [
        (quality.check_no_peak_when_non_revolving, ("2024-12-03", "p2", "v9", False, "per venue", 10, 1, 0, 0.1)),
        (quality.check_excess_non_negative, ("2024-12-03", "p2", "v9", True, "per venue", 10, 9, -1, 0.9)),
        (quality.check_utilization_non_negative, ("2024-12-03", "p2", "v9", True, "per venue", -10, 9, 0, -0.9)),
    ],
)
def test_checks_return_only_the_planted_row(spark, check, bad):
    assert [r.venue_id for r in check(spark.createDataFrame([*GOOD, bad], COLUMNS)).collect()] == ["v9"]
    assert check(spark.createDataFrame(GOOD, COLUMNS)).isEmpty()
