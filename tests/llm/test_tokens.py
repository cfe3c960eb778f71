"""Token counts against the libraries, with cold and warm caches."""

import os

import pytest

from villaledger.llm.store import finished_folders, new_folder
from villaledger.llm.tokens import CACHE_SCHEMA, count_tokens, load_counter

TEXTS = ["Hello  world", "", None, "ä€😀 \t\n", "<s> </s> <|endoftext|>", "word " * 20_000, "Hello  world"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts(spark, name):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, digest string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.digest) for r in count_tokens(docs, path(name)).collect()}
    with open(path(name), "rb") as file:
        count = load_counter(name, file.read())
    assert got == {i: (len((t or "").encode()), count([t or ""])[0], "x") for i, t in enumerate(TEXTS)}


def test_only_new_texts_are_encoded(spark):
    cache = new_folder(spark, "cache")
    docs = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    first = [(1, "one"), (2, "two words"), (2, "two words"), (None, "two words")]
    count_tokens(docs(first), path("piece_bpe_32k.model"), cache)
    again = count_tokens(docs([*first, (None, "new"), (None, "new"), (7, "new")]), path("piece_bpe_32k.model"), cache)
    assert again.count() == 7
    [tokenizer] = os.listdir(cache)
    runs = finished_folders(spark, f"{cache}/{tokenizer}")
    assert [spark.read.schema(CACHE_SCHEMA).parquet(f"{cache}/{tokenizer}/{r}").count() for r in runs] == [2, 1]
    assert count_tokens(docs([]), path("piece_bpe_32k.model"), cache).count() == 0


def test_a_failed_write_leaves_the_cache_usable(spark):
    cache = new_folder(spark, "cache")
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    count_tokens(docs, path("piece_bpe_32k.model"), cache)
    [tokenizer] = os.listdir(cache)
    os.makedirs(f"{cache}/{tokenizer}/000001/_temporary")  # what a write that never finished leaves
    assert count_tokens(docs.union(docs), path("piece_bpe_32k.model"), cache).count() == 2
