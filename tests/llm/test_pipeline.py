"""The whole chain from raw documents to packed windows."""

import random

import corpus_pipeline


def test_pipeline_keeps_one_of_each_text(spark, table_dir):
    """Made-up documents: good texts, copies with other white space, near copies, junk, nulls and repeated rows."""
    draw = random.Random(8)
    words = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ru") for b in ("na", "po", "si") for c in ("t", "n", "rd", "")]
    good = [" ".join(draw.choices(words, k=200)) for _ in range(30)]
    rows = list(enumerate(good)) + [(100 + i, good[i].replace(" ", "\n", 5)) for i in range(10)]
    rows += [(200 + i, f"{good[i]} end") for i in range(10, 15)] + [(300, "# # #"), (301, None), (302, ""), (None, None), (0, good[0])]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{table_dir}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{table_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, table_dir).collect()
    groups = {i: i % 100 if i < 300 else None for i, _ in rows if i is not None}
    found = [groups[i] for i in {r.doc_id for r in packed}]
    assert None not in found and len(found) == len(set(found)) >= 25
    assert len({(r.doc_id, r.start) for r in packed}) == len(packed)


def test_pipeline_without_documents(spark, table_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{table_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{table_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, table_dir).collect() == []
