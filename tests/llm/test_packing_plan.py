import os

from netsift.llm.packing import pack_documents


def test_packing_with_ids_needs_one_python_step(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert packed._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert sorted((r.doc_id, r.length, len(r.ids)) for r in packed.collect())[1] == (2, 1, 1)
