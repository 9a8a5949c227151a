"""How the corpus pipeline hands texts to Python workers."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline


def test_texts_reach_python_in_small_batches(spark, tmp_path, monkeypatch):
    """Made-up texts of 20 kB each, 20 MB in one partition."""
    texts = spark.range(0, 1000, 1, 1).selectExpr("id doc_id", "repeat('made up ', 2500) text")
    texts.write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    stage = lambda spark, docs, folder: docs.coalesce(1).mapInArrow(sizes, "n long, size long")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", stage)])
    option = next(iter(corpus_pipeline.BATCHES))
    before = spark.conf.get(option)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(row["n"] for row in rows) == 1000 and max(row["size"] for row in rows) < 5_000_000
    assert spark.conf.get(option) == before
