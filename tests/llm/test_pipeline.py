"""The stages of the corpus pipeline on documents with null ids, repeated rows and no rows at all."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from riskweave.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FILTERS = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """A folder with labels; every fifth document is toxic by an invented word."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i % 5 == 0), 1) for i in range(300)], "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _rows() -> list[tuple]:
    draw = random.Random(12)
    words = ["".join(draw.choices("abdegilmnorstu", k=draw.randint(2, 9))) for _ in range(2000)]
    rows = []
    for i in range(300):
        text = " ".join(["zorgflax"] * (i % 5 == 0) + draw.choices(words, k=60))
        rows.append((i, text, draw.choice(["en", None]), f"s{i % 2}", len(text)))
    text = " ".join(draw.choices(words, k=60))
    return [*rows, rows[7], rows[7], (None, text, "de", "s0", 9), (None, None, None, None, None), (901, None, "en", "s1", None)]


def test_stages_keep_clean_documents(spark, base):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    for stage in FILTERS:
        before = Counter((r["doc_id"], r["lang"], r["source"]) for r in docs.collect())
        docs = stage(spark, docs, base).checkpoint()
        assert docs.columns == corpus_pipeline.COLUMNS
        after = Counter((r["doc_id"], r["lang"], r["source"]) for r in docs.collect())
        assert not after - before
        assert sum(n for (doc_id, *_), n in after.items() if doc_id is None) == 2
    kept = Counter(r["doc_id"] for r in docs.collect())
    assert kept[7] == 1
    assert not [i for i in kept if i is not None and i < 300 and i % 5 == 0]
    assert len(kept) > 200
    packed = corpus_pipeline.pack_sequences(spark, docs, base)
    assert Counter(r["doc_id"] for r in packed.where("piece = 0").collect()) == kept


def test_cut_texts_are_not_shuffled_again(spark, base):
    docs = spark.createDataFrame(_rows(), SCHEMA).where("doc_id is not null").dropDuplicates()
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, base)
    after_the_cut, found, _ = cut._jdf.queryExecution().executedPlan().toString().partition("MapInArrow cut(")
    assert found and "Exchange" not in after_the_cut
    expected = {r["doc_id"]: (r["lang"], r["source"]) for r in docs.collect()}
    assert {r["doc_id"]: (r["lang"], r["source"]) for r in cut.collect()} == expected


def test_estimates_of_few_groups_are_planned_once(spark, monkeypatch):
    adaptive, original = [], quality.robust_estimates

    def watched(*args):
        adaptive.append(spark.conf.get("spark.sql.adaptive.enabled"))
        return original(*args)

    monkeypatch.setattr(quality, "robust_estimates", watched)
    docs = spark.createDataFrame(_rows(), SCHEMA)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    few, many = (quality.judge_quality(docs, n).select("doc_id", "kept") for n in (quality.MOST_SHARED, 0))
    assert adaptive == ["false", before] and spark.conf.get("spark.sql.adaptive.enabled") == before
    assert Counter(few.collect()) == Counter(many.collect())


@pytest.mark.parametrize("stage", FILTERS)
def test_no_documents(spark, base, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), base).collect() == []
