"""The corpus pipeline on the tables with odd rows."""

import os

import pytest

import corpus_pipeline
from ledgerline.llm.near_dedup import group_documents


def test_copies_that_share_four_fifths_of_their_shingles_are_dropped(spark):
    # Made-up words; the second text shares 106 of 126 shingles with the first, the third 96 of 136.
    texts = [" ".join("changed" if i in changed else f"w{i}" for i in range(120)) for changed in ((), (30, 60), (20, 40, 80, 100))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()} == {0, 2}
    assert group_documents(docs).where("kept").count() == 3


def test_stages_keep_the_columns_of_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        now = docs.count()
        assert 0.7 * before < now <= before, name
        before = now
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_a_repeated_run_goes_on_after_the_last_stored_stage(spark, tmp_path, monkeypatch):
    spark.range(5).selectExpr("id as doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    calls = []

    def first(spark, docs, folder):
        calls.append("first")
        return docs.where("doc_id > 0")

    def second(spark, docs, folder):
        calls.append("second")
        # The first try fails in a task, when some of its output may be written.
        return docs.selectExpr("doc_id", "assert_true(doc_id < 3) as checked") if calls.count("second") == 1 else docs.where("doc_id > 1")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", first), ("second", second)])
    results = str(tmp_path / "results")
    with pytest.raises(Exception, match="doc_id < 3|is not true"):
        corpus_pipeline.run(spark, str(tmp_path), results)
    for _ in range(2):
        assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path), results).collect()) == [2, 3, 4]
    assert calls == ["first", "second", "second"]


def test_no_documents_give_no_sequences(spark, tmp_path):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
