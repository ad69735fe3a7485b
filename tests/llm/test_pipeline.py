"""The corpus pipeline on the small tables: every stage keeps the columns and acts on what it finds."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, odd))
        if name != "packing":
            assert docs.columns == columns
            assert 0 < docs.count() <= before
            before = docs.count()
    assert docs.select("doc_id").distinct().count() == before
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_rows_are_dropped_by_id_and_text(spark, tmp_path):
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    copied, clean = f"see {item} there", "nothing of the kind"
    docs = spark.createDataFrame([(None, copied), (None, clean), (5, copied), (5, clean), (6, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, clean), (5, clean), (6, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id = 5").union(spark.createDataFrame([(1, copied)], docs.schema)), "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, copied), (5, clean)]


def test_quality_stage_without_labels_of_both_kinds(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"some text {i}") for i in range(40)] + [(40, None)], "doc_id long, text string")
    for name, labels in (("none", []), ("good", [(i, 1, 0) for i in range(20)]), ("bad", [(i, 0, 0) for i in range(20)])):
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.keep_good_quality(spark, docs, f"{tmp_path}/{name}").count() == 41


def test_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
