"""The whole corpus pipeline on the smallest tables, stage by stage."""

import os

import corpus_pipeline


def test_each_stage_acts_on_what_the_last_one_kept(spark, data_dir, out_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{out_dir}/{number}")
        docs = spark.read.parquet(f"{out_dir}/{number}")
        kept.append(docs.select("doc_id").distinct().count())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == documents.columns
    assert documents.count() > kept[0] > kept[1] >= kept[2] >= kept[3] == kept[4] > 0
    mixed = spark.read.parquet(f"{out_dir}/3")
    texts = {row["doc_id"]: row["text"] for row in mixed.collect()}
    encoded = docs.orderBy("position").collect()
    assert [row["position"] for row in encoded] == list(range(mixed.count()))
    assert all(row["decoded"] == texts[row["doc_id"]] and row["n_pieces"] == len(row["pieces"]) for row in encoded)
