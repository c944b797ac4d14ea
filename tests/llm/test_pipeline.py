"""The corpus pipeline on odd rows."""

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_keep_columns_and_take_effect(spark, odd_docs, workdir):
    items = spark.createDataFrame([(1, " ".join(prose(7, 20_000).split()[100:130]))], "item_id LONG, text STRING")
    items.write.parquet(f"{workdir}/benchmark.parquet")
    odd_docs.write.parquet(f"{workdir}/documents.parquet")
    docs, sizes = odd_docs, [odd_docs.count()]
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, workdir)
        assert found.columns[:len(docs.columns)] == docs.columns
        found.write.parquet(f"{workdir}/{n}")
        docs = spark.read.parquet(f"{workdir}/{n}")
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] == sizes[4]
    assert corpus_pipeline.run(spark, workdir).count() == sizes[-1]
