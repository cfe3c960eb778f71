"""The mix meets its targets, takes whole documents, and doesn't depend on partitions."""

import pytest

from villaledger.llm.mixing import mix_sources, share_targets

SCHEMA = "doc_id long, source string, text string, copies string"


def test_targets():
    assert share_targets([100, 100, 100], [1, 1, 1], 150, 2) == [50, 50, 50]
    assert share_targets([10, 100, 100], [3, 1, 1], 200, 2) == [20, 90, 90]
    assert share_targets([10, 10], [1, 1], 100, 2) == [20, 20]
    assert share_targets([0, 10], [1, 1], 15, 2) == [0, 15]
    assert share_targets([], [], 0, 2) == []


def mixed(spark, rows, partitions=4):
    df = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(partitions))
    return sorted(((r.source, r.doc_id, r["size"], r.source_size, r.target, r.copies, r.taken) for r in df.collect()), key=str)


def test_sources_come_near_their_targets(spark):
    rows = [(i, ["a", "b", "ä", "B", None][min(i % 8, 4)], "w " * (1 + i * 7919 % 50), "x") for i in range(4000)]
    got = mixed(spark, rows)
    assert len(got) == 4000 and got == mixed(spark, rows, 7)
    total = sum(r[2] for r in got)
    targets = {r[0]: (r[3], r[4]) for r in got}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * total)
    order = ["B", "a", "b", "ä", None]
    assert [targets[s][1] for s in order] == pytest.approx(
        share_targets([targets[s][0] for s in order], [3, 1, 2, 3, 1], 1.5 * total, 2))
    for source, (size, target) in targets.items():
        mine = [r for r in got if r[0] == source]
        assert size == sum(r[2] for r in mine)
        assert abs(sum(r[6] for r in mine) - target) <= 25.5
        assert all(r[6] == r[5] * r[2] and 0 <= r[5] <= 2 for r in mine)


def test_odd_rows(spark):
    rows = [(1, "a", None, "x"), (2, "a", "", "x"), (2, "a", " \n\t", "x"), (None, None, "one word two", "x"),
            (None, None, "one word two", "x"), (3, "b", "w " * 100_000, "x")]
    got = mixed(spark, rows)
    assert sorted(r[2] for r in got) == [0, 0, 0, 2, 2, 100_000]
    assert mixed(spark, []) == []
    assert [r[3:] for r in mixed(spark, rows[:3])] == [(0, 0.0, 0, 0)] * 3
