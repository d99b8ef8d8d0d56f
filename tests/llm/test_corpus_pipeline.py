"""The pipeline's stages that drop copies, on small made-up documents."""

import pytest

import corpus_pipeline
from wardlens.session import scratch_path

COPY, OTHER, THIRD = "the ward was quiet all night", "a new roof for the old station", "seven boats left the harbour early"


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_group_stays(spark, stage):
    rows = [(1, COPY), (1, COPY), (None, COPY), (2, COPY), (2, OTHER), (1, OTHER + " again"), (None, THIRD), (None, THIRD)]
    path = scratch_path(spark, "documents")
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).write.parquet(path)
    kept = stage(spark, spark.read.parquet(path), "")
    assert kept.columns == ["doc_id", "text"]
    copy_id = 2 if stage is corpus_pipeline.drop_exact_copies else 1
    want = [(copy_id, COPY), (2, OTHER), (1, OTHER + " again"), (None, THIRD)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)
