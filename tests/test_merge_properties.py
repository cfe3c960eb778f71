"""Properties of the history merge on generated runs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from test_history import run_rows
from villaledger.operators import history as H
from villaledger.operators.keys import first_per_key

D1, D2 = dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 2, 6)
CARD = st.tuples(st.sampled_from(["A", "B", "C", "D", "E"]), st.integers(0, 500), st.booleans())


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def unique_history(spark, cards):
    hist = H.init_history(run_rows(spark, D1, cards), D1).withColumn("seq", F.monotonically_increasing_id())
    return first_per_key(hist, ["code"], ["seq"])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(prev_cards=st.lists(CARD, min_size=1, max_size=5), new_cards=st.lists(CARD, min_size=1, max_size=5))
def test_merge_properties(spark, prev_cards, new_cards):
    prev = unique_history(spark, prev_cards)
    new = run_rows(spark, D2, new_cards)
    merged = H.merge_history(new, prev, D2)
    got = {r["code"]: r for r in merged.collect()}

    # The one-join merge equals its steps chained (carry forward, upsert, mark unlisted).
    chained = H.mark_unlisted(H.upsert_first(H.carry_forward(new, prev, D2), prev), new)
    assert rows_of(chained) == rows_of(merged.select(*chained.columns))

    # No code vanishes, and a non-null original price never changes.
    before = {r["code"]: r for r in prev.collect()}
    assert set(got) == set(before) | {c for c, _, _ in new_cards}
    for code, row in before.items():
        if row["original_price_usd"] is not None:
            assert got[code]["original_price_usd"] == row["original_price_usd"]
        if code not in {c for c, _, _ in new_cards}:
            assert got[code]["listed"] == "Unlisted" and got[code]["last_scrape_ts"] == row["last_scrape_ts"]

    # The result does not depend on how the inputs are partitioned.
    shuffled = H.merge_history(new.repartition(3), prev.repartition(2), D2)
    assert rows_of(shuffled) == rows_of(merged)
