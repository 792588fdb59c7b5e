from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_shrink_or_repeat(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns
        after = docs.count()
        assert 0 < after <= before * (2 if name == "source mix" else 1)
        before = after
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() == before


def test_whole_run(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    last = found.orderBy("start", ascending=False).first()
    assert last.start + last.n_tokens == found.groupBy().sum("n_tokens").first()[0]


def test_a_stopped_run_goes_on_after_its_last_whole_stage(spark, sf0001, tmp_path, monkeypatch):
    calls = []
    counted = lambda name, stage: (name, lambda *args: calls.append(name) or stage(*args))
    stages = [counted(*s) for s in corpus_pipeline.STAGES]

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], ("stopped", stop)])
    try:
        corpus_pipeline.run(spark, sf0001, str(tmp_path))
    except KeyboardInterrupt:
        pass
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert corpus_pipeline.run(spark, sf0001, str(tmp_path)).count() > 0
    assert calls == [name for name, _ in corpus_pipeline.STAGES]


def test_stages_leave_other_columns_alone(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    names = ["_id", "_hash", "_size", "_key", "_copies", "_kept_id", "row", "size", "key", "copies", "text_hash", "kept_id", "fingerprint"]
    docs = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        rows = docs.select("doc_id", *names).collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
