"""The recurrent network's gradients and the held-out accuracy of language identification."""

import numpy as np
from pyspark.sql import functions as F

from villaledger.llm.bytegru import ByteTagger
from villaledger.llm.language import held_out, identify, train, training_words


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    tagger = ByteTagger(3, units=4)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    data, labels = rng.integers(97, 100, (5, 6)).astype(np.uint8), np.array([0, 1, 2, 1, 0])

    def loss():
        p = tagger.predict(data)
        return -np.log(p[np.arange(5), :, labels]).mean()

    for name, gradient in tagger.gradients(data, labels, np.ones(5)).items():
        weight = tagger.weights[name]
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, ends = weight[at], []
        for step in (1e-3, -1e-3):
            weight[at] = before + step
            ends.append(loss())
        weight[at] = before
        assert abs((ends[0] - ends[1]) / 2e-3 - gradient[at]) < 1e-3 * max(1, abs(gradient[at]))


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("score", F.lit("replaced"))
    model = train(docs.where(~held_out(F.col("doc_id"))))
    unseen = identify(docs.where(held_out(F.col("doc_id")) & F.col("lang").isNotNull()), model)
    right, score = unseen.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.max("score")).first()
    assert right > 0.97 and 0.5 < score <= 1

    odd = [None, "", "12 ... \n", "½ ² Ⅷ", "ß", "the " * 50_000, "x" * 5000]
    got = identify(spark.createDataFrame([(t,) for t in odd], "text string"), model).collect()
    assert [r.lang_pred for r in got[:4]] == ["und"] * 4 and [r.score for r in got[:4]] == [0] * 4
    assert all(r.lang_pred in model.labels and 0 < r.score <= 1 for r in got[4:])
    assert got[5].lang_pred == "en"
    assert identify(docs.limit(0), model).count() == 0


def made_up(spark, lang, rows, letters):
    """Texts of 40 words over a few letters."""
    word = lambda i: F.translate(F.substring(F.sha2(F.concat_ws(" ", "id", i), 256), 1, 5), "0123456789abcdef", letters * 4)
    words = F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: word(i.cast("string")))
    return spark.range(rows).select(F.array_join(words, " ").alias("text"), F.lit(lang).alias("lang"))


def test_rare_languages_are_learned_from_large_tables(spark):
    rare = made_up(spark, "rare", 4, "klmn")
    docs = made_up(spark, "one", 40_000, "abcd").union(made_up(spark, "two", 20_000, "efgh")).union(rare)
    model = train(docs)
    assert model.labels == ["one", "rare", "two"]
    assert {r.lang_pred for r in identify(rare, model).collect()} == {"rare"}


def test_copies_count_once_in_the_sample(spark):
    copies = spark.range(5000).selectExpr("'again and again' as text", "'one' as lang")
    docs = made_up(spark, "one", 300, "efgh").union(copies).union(made_up(spark, "two", 3, "efgh"))
    words = training_words(docs, most_docs=1000).groupBy("lang").agg(
        F.count("*").alias("n"), F.count_if(F.col("word") == "again").alias("copied")).orderBy("lang").collect()
    assert [tuple(r) for r in words] == [("one", 300 * 40 + 3, 2), ("two", 3 * 40, 0)]
    some = training_words(docs, most_docs=100, most_words=1000).groupBy("lang").count().orderBy("lang").collect()
    assert 800 < some[0]["count"] < 1200 and some[1]["count"] == 3 * 40


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert train(docs) is None
    assert [r.lang_pred for r in identify(docs, None).collect()] == ["und", "und"]
