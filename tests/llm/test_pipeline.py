import corpus_pipeline
from tests.helpers import data_dir


def test_stages_pass_documents_on_and_pack_what_is_left(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
