"""The stages drop what they should and nothing else."""

import pytest

import corpus_pipeline
from villaledger.llm.store import stored

SHARED = "This notice stands under very many of the documents here."


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """Documents of the shared tables with rows added for each stage."""
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    text = docs.orderBy("doc_id").first().text
    passage = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").orderBy("item_id").first().text
    added = [(9001, "12 34 ...", "en", "new", 1), (9002, None, None, None, None), (9003, text + " end", "en", "new", 1),
             (9004, text + " end", None, "new", 1), (9005, f"The of and the {passage} and of the", "en", "new", 1),
             *[(9010 + i, f"The and of was in the that {'the and of ' * i}\n{SHARED}", "en", "new", 1) for i in range(6)]]
    docs.unionByName(spark.createDataFrame(added, docs.schema)).write.parquet(f"{root}/documents.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids, columns = [{r.doc_id for r in docs.collect()}], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "test-stage")
        assert docs.columns[:5] == columns
        ids.append({r.doc_id for r in docs.collect()})
        if name == "repeated lines":
            assert {r.doc_id for r in docs.where(docs.text.contains(SHARED)).collect()} == {9015}
    start, language, lines, distinct, clean, mix = ids
    assert start - language == {9001, 9002}
    assert lines == language
    assert {9003, 9004} & distinct == set() and len(distinct) > 0.8 * len(lines)
    assert 9005 in distinct and 9005 not in clean
    assert mix <= clean and docs.where("copies not in (1, 2)").count() == 0


def test_very_short_benchmark_items_drop_nothing(spark, tmp_path):
    items = [(1, "Of the sea"), (2, "How deep is the sea?")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["A map of the sea.", "They ask how deep is the sea there.", "How deep is the lake?"]
    docs = spark.createDataFrame([(i, t, "en", "new", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()} == {0, 2}


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "test-stage")
        assert docs.count() == 0
