"""Every stage of the corpus pipeline, with missing and repeated ids.  All texts are made up for the test."""

import random

import corpus_pipeline
import pytest
from riskflow.session import fresh_path

SHAPE = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n, letters="abcdefghij"):
    r = random.Random(seed)
    return ["".join(r.choice(letters) for _ in range(5)) for _ in range(n)]


@pytest.fixture(scope="module")
def root(spark):
    item = " ".join(words(50, 40))
    first = words(1, 80)
    texts = [
        (1, " ".join(first)), (2, " ".join(first)), (3, " ".join(first[:-1] + ["new"])),  # one group
        (None, " ".join(words(2, 80))), (None, " ".join(words(3, 80))),  # different texts without an id
        (7, " ".join(words(4, 80))), (7, " ".join(words(5, 80))), (7, " ".join(words(5, 80))),  # an id of two texts, one of them twice
        (8, " ".join(words(6, 30)) + " " + item), (None, item), (9, None), (10, "12 34"), (11, ""),
    ]
    root = fresh_path(spark, "corpus")
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts], SHAPE).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=str)


def test_stages(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    spoken = stages["language"](spark, docs, root)
    assert ids(spoken) == [1, 2, 3, 7, 7, 7, 8, None, None, None] and spoken.columns == docs.columns
    unique = stages["near duplicates"](spark, docs, root)
    left = ids(unique)
    assert len([i for i in left if i in (1, 3)]) == 1 and 2 not in left
    assert [i for i in left if i not in (1, 3)] == [10, 11, 7, 7, 8, 9, None, None, None]
    clean = stages["benchmark"](spark, docs, root)
    assert ids(clean) == [1, 10, 11, 2, 3, 7, 7, 7, 9, None, None]
    assert clean.columns == docs.columns == unique.columns


def test_whole_pipeline(spark, root):
    done = corpus_pipeline.run(spark, root)
    left = ids(done)
    assert [i for i in left if i not in (1, 3)] == [7, 7, None, None] and len(left) == 5
    assert done.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]


def test_empty_table(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
