"""The sliced, block-counted running peak equals a plain running maximum for any
events, ties and slice widths."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from turnstile.operators import ranks
from turnstile.operators.usage import running_peaks

BASE = dt.datetime(2024, 10, 1, 5, 0, 0)

events = st.lists(
    st.tuples(
        st.sampled_from(["g1", "g2"]),
        st.integers(min_value=0, max_value=400),  # seconds after BASE: many ties
        st.sampled_from([1, -1, 0]),
    ),
    min_size=1,
    max_size=60,
)


def brute_force(rows, descending):
    out = {}
    for g in {r[0] for r in rows}:
        seq = sorted((s, -d if descending else d) for gg, s, d in rows if gg == g)
        run, best = 0, None
        for _, d in seq:
            run += -d if descending else d
            best = run if best is None else max(best, run)
        out[g] = best
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events, width=st.sampled_from([1, 60, 300]), descending=st.booleans())
def test_sliced_peak_equals_running_maximum(spark, rows, width, descending):
    df = spark.createDataFrame(
        [(g, BASE + dt.timedelta(seconds=s), d) for g, s, d in rows], "g string, ts timestamp_ntz, delta int"
    )
    got = {r.g: r.peak_usage for r in running_peaks(df, ("g",), width, descending).collect()}
    assert got == brute_force(rows, descending)


def test_ranks_do_not_depend_on_value_ranges(spark):
    """Made-up ratios, negative and large ones included, with a NULL key and ties."""
    made = random.Random(5)
    rows = [(made.choice(["a", "b", None]), made.choice([-0.31, 0.0, 7.5, made.random() * 2, made.random() * 900])) for _ in range(500)]
    frame = spark.createDataFrame([*rows, ("a", None)], "k string, v double")
    picks = {f"p{p}": ranks.nearest_rank(p) for p in (1, 50, 90, 100)}
    whole, cut = (sorted(map(str, ranks.value_at_ranks(frame, ["k"], "v", picks, width).collect())) for width in (None, 0.01))
    expected = []
    for k in ("a", "b", None):
        own = sorted(v for key, v in rows if key == k)
        expected.append((k, len(own), *(own[(p * len(own) + 99) // 100 - 1] for p in (1, 50, 90, 100))))
    assert cut == whole == sorted(str(r) for r in spark.createDataFrame(expected, "k string, n long, p1 double, p50 double, p90 double, p100 double").collect())
