import corpus_pipeline
import pytest
from corpus import folder, stored

from netsift.llm.languages import fit_language_models, identify_languages
from netsift.llm.quality import quality_verdicts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stages_keep_clean_documents_and_columns(spark, scale):
    docs = spark.read.parquet(f"{folder(scale)}/documents.parquet")
    columns, before = docs.columns, docs.count()
    bad = {r["doc_id"] for r in stored(scale, "labels") if r["quality"] == 0}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder(scale)).cache()
        assert docs.columns == columns and 0 < docs.count() <= before
        if name == "language":
            assert docs.count() > 0.995 * before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder(scale))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(bad & {r.doc_id for r in docs.select("doc_id").collect()}) < len(bad)


def test_all_stages_in_one_run(spark):
    packed = corpus_pipeline.run(spark, folder("sf0.001"))
    assert packed.count() > 0 and packed.where("size(ids) <> length or offset + length > 2048").count() == 0


def test_quality_and_language_stages_equal_their_verdicts(spark):
    docs = spark.read.parquet(f"{folder('odd')}/documents.parquet")
    labels = spark.read.parquet(f"{folder('odd')}/labels.parquet")
    ids = lambda rows: sorted(str(r.doc_id) for r in rows.select("doc_id").collect())
    kept = corpus_pipeline.keep_good(spark, docs, folder("odd"))
    assert ids(kept) == ids(quality_verdicts(docs, labels).where("kept"))
    accepted = identify_languages(docs, fit_language_models(docs)).where("accepted")
    assert ids(corpus_pipeline.keep_known_languages(spark, docs, folder("odd"))) == ids(accepted)


def test_empty_table_without_a_count_column(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder("odd"))
        assert docs.count() == 0
