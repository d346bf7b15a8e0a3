import zlib

import corpus_pipeline


def test_stages_on_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, sf001).toArrow())
        counts[name] = docs.count()
        if name != "packing":
            assert docs.columns == columns
    assert before > counts["toxicity"] > counts["quality"] > counts["near_duplicates"] == counts["repeated_passages"] > before / 2


def test_run_and_odd_rows(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    given = spark.read.parquet(f"{sf0001}/documents.parquet")
    # Rows made up for the test: NULLs, repeats and a very long text.
    odd = [(None, None, None, None, None), (10**6, None, None, None, 0), (10**6 + 1, "", "en", "s", 0), (10**6 + 2, "word " * 40_000, "en", "s", 1), (10**6 + 1, "", "en", "s", 0)]
    given.union(spark.createDataFrame(odd, given.schema)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({r.sequence_id for r in rows}) > 1
    end = zlib.crc32((1).to_bytes(4, "little"))
    assert all(r.ids_crc32 == end for r in rows if r.doc_tokens == 1)


def test_empty_table(spark, sf0001, tmp_path):
    for name in ("labels", "documents"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_different_texts_of_one_doc_id_stay(spark):
    # Texts made up for the test.
    same = " ".join(f"w{i}" for i in range(50))
    texts = [(2, "one two three four five"), (2, "six seven eight nine ten"), (2, same), (1, same), (3, same), (2, "one two three four five"), (None, same)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([texts[0], texts[1], texts[3], texts[6]], key=str)


def test_nothing_is_toxic_without_labels(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/labels.parquet").limit(0).write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == docs.count() > 0
