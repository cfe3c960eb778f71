"""Removal of shared lines against a plain count, and the levels of runs."""

from collections import defaultdict

from villaledger.llm.lines import FAN_IN, LineRuns, drop_repeated_lines
from villaledger.llm.store import new_folder

SHARED = "This notice stands under very many of the documents here."
DOCS = "doc_id long, text string, gone string"


def expected(rows, min_chars=40, min_docs=5):
    def key(line):
        line = line.strip(" \t\n\x0b\x0c\r")
        return "".join(c.lower() if c.isascii() else c for c in line) if len(line) >= min_chars else None
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if key(x) is None or len(holders[key(x)]) < min_docs
                or max(holders[key(x)]) == (-1 if doc is None else doc)]
        out.append((doc, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out, key=str)


def dropped(spark, rows, **options):
    docs = drop_repeated_lines(spark.createDataFrame([(*r, "x") for r in rows], DOCS), **options).collect()
    assert all(r.gone == "x" for r in docs)
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in docs), key=str)


def test_odd_rows(spark):
    rows = [(i, f"{'Ä' * 39}\nown line {i}\n  {SHARED.upper() if i % 2 else SHARED}\r\n{SHARED}\n") for i in range(6)]
    rows += [(5, SHARED), (5, SHARED), (None, SHARED), (None, SHARED), (20, None), (21, ""), (22, "\n\n"),
             (23, "y" * 100_000), *[(30 + i, "Four documents have this line of sufficient length.") for i in range(4)],
             *[(40, "One document repeats this line, which is no reason to drop it.\n" * 9)]]
    assert dropped(spark, rows) == expected(rows)
    assert dropped(spark, []) == []


def test_documents_with_very_many_shared_lines(spark):
    text = "\n".join(f"Line {i} stands in all of these long documents." for i in range(30_000))
    rows = [(i, f"{text}\nThis line is of document {i} alone, and so it has to stay.") for i in range(5)]
    assert dropped(spark, rows) == expected(rows)


def test_earlier_calls_count(spark):
    folder = new_folder(spark, "runs")
    early = [(i, SHARED) for i in range(4)]
    assert all(r[2] == 0 for r in dropped(spark, early, runs_folder=folder))
    assert [r[2] for r in dropped(spark, [(9, SHARED), (8, SHARED)], runs_folder=folder)] == [1, 0]


def test_a_batch_may_run_again(spark):
    folder = new_folder(spark, "runs")
    rows = [(i, SHARED) for i in range(3)]
    for _ in range(3):
        assert all(r[2] == 0 for r in dropped(spark, rows, runs_folder=folder))
    assert [r[2] for r in dropped(spark, [(8, SHARED), (9, SHARED)], runs_folder=folder)] == [1, 0]


def test_runs_are_merged_by_level(spark):
    runs = LineRuns(spark, new_folder(spark, "runs"))
    for batch in range(FAN_IN * FAN_IN + 1):
        keys = [(batch, bytes([1])), (batch, bytes([2, batch]))]
        runs.add(spark.createDataFrame(keys, "doc_id long, key binary"))
        assert len(runs.live()) <= 2 * FAN_IN
    assert runs.live() == [(0, FAN_IN * FAN_IN - 1), (FAN_IN * FAN_IN, FAN_IN * FAN_IN)]
    common = runs.merged().where("n_docs > 1").collect()
    assert [(bytes(r.key), r.n_docs, r.last_doc) for r in common] == [(b"\x01", batch + 1, batch)]
