"""The pipeline's stages on documents that lack an id or share one."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_decisions_reach_every_row(spark, tmp_path):
    # Made-up documents: "grumbel" stands for an insult.
    rng = np.random.default_rng(6)
    text = lambda end="": " ".join("".join(rng.choice(list("aeioulnrst"), 6)) for _ in range(30)) + end
    data = [(n, text(" grumbel" * (n % 4 == 0))) for n in range(400)]
    labels = spark.createDataFrame([(n, 1, int(n % 4 == 0)) for n in range(400)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    copy, clean = text(), text()
    data += [(None, text(" grumbel")), (None, copy), (None, copy), (500, copy), (500, copy), (501, clean), (501, text(" grumbel"))]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    for stage in (corpus_pipeline.harmless_text, corpus_pipeline.single_copies):
        docs = stage(spark, docs, str(tmp_path))
    left = [row.text for row in docs.collect()]
    assert not [t for t in left if "grumbel" in t]
    assert left.count(copy) == left.count(clean) == 1 and len(left) == 302
