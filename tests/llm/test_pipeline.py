"""The pipeline on small made-up tables: what each stage must drop and keep."""

import random

import corpus_pipeline
from jobtrail.llm.source_mixing import mix_sources
from tests.llm.rows import documents, odd_texts, prose


def test_stages(spark, tmp_path):
    rng = random.Random(15)
    item = prose(rng, 30)
    clean = [prose(rng, 80) for _ in range(120)]
    toxic = [prose(rng, 40) + " grubbler " * 3 + " snorfwit " * 3 + prose(rng, 40) for _ in range(40)]
    copies = [clean[0], clean[1].upper(), clean[2] + " end"]
    leaks = [prose(rng, 20) + " " + item + " " + prose(rng, 20)]
    texts = clean + toxic + copies + leaks + odd_texts()
    folder = str(tmp_path)
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(n, int(120 <= n < 160)) for n in range(160)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen, in_training = [], []
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        if n == 3:
            in_training = [r["doc_id"] for r in mix_sources(docs).where("mix_position is not null").collect()]
        stage(spark, docs, folder).write.parquet(f"{folder}/{n}")
        after = spark.read.parquet(f"{folder}/{n}")
        assert n == 4 or after.columns == docs.columns
        docs = after
        seen.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    everything = set(range(len(texts)))
    assert seen[0] == everything - set(range(120, 160))
    assert seen[1] == seen[0] - {160, 161, 162}
    assert seen[2] == seen[1] - {163}
    assert seen[3] <= seen[2] and seen[4] == seen[3]
    written = [r["doc_id"] for r in docs.orderBy("start").collect()]
    assert written == in_training and len(written) > len(set(written)) and written != sorted(written)
    again = corpus_pipeline.run(spark, folder)
    assert [r["doc_id"] for r in again.orderBy("start").collect()] == in_training
