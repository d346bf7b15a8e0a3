import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scriptorium.llm import quality, toxicity

CASES = [
    (quality, quality.quality_scores, "quality", 3, 1, 0.5),
    (toxicity, toxicity.toxicity_scores, "toxic", 4, 2, 0.3),
]


@pytest.mark.parametrize("module,query,label,folds,fold,threshold", CASES)
def test_held_out_accuracy(spark, data_dir, module, query, label, folds, fold, threshold):
    tables = f"{data_dir}/sf0.1"
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = query(spark, tables).collect()
    assert len(rows) == spark.read.parquet(f"{tables}/documents.parquet").count()
    right = []
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= threshold)
        if r.held_out and r.doc_id in labels:
            right.append(r.predicted == labels[r.doc_id])
    assert len(right) > 300 and np.mean(right) > 0.97


@pytest.mark.parametrize("module,label", [(quality, "quality"), (toxicity, "toxic")])
def test_odd_rows(spark, module, label):
    # The texts and labels are made up for the test.
    rows = [(1, None, 0.5), (2, "", 0.5), (None, "word", 0.5), (4, "x" * 300_000, None), (5, "a b " * 50_000, 1.0), (5, "a b " * 50_000, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (5, 1), (None, 1), (4, None)], f"doc_id long, {label} int")
    model = module.fit(docs, labels, F.col("doc_id").isNotNull())
    got = module.score(docs, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert module.score(docs.limit(0), model).count() == 0
    assert module.score(docs, module.fit(docs, labels.limit(0), F.col("doc_id").isNotNull())).count() == len(rows)


def test_toxicity_fit_sees_the_end_of_long_texts(spark, monkeypatch):
    seen = []

    def fit(windows, text, labels):
        seen.append(windows)
        return toxicity.Network.new()

    monkeypatch.setattr(toxicity.Network, "fit", fit)
    text = "word " * 20_000 + "end"
    toxicity.fit(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(1, 1)], "doc_id long, toxic int"), F.lit(True))
    last = toxicity.cut_windows(pa.array(["end"]))[0][0, 0]
    assert (seen[0] == last).all(2).any()
