import zlib

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from corpus import ODD, documents, folder, stored
from pyspark.sql import functions as F

from netsift.llm import jobs
from netsift.llm.languages import BITS, ORDER, KneserNey, fit_language_models, identify_languages, letters, rejection_limit
from netsift.llm.words import packed_grams


def learned(scale):
    return {r["lang"] for r in stored(scale) if r["lang"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 3 != 1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_texts_get_their_language(spark, scale):
    found = {r.doc_id: r for r in jobs.languages(spark, folder(scale)).collect()}
    rows = stored(scale)
    assert found.keys() == {r["doc_id"] for r in rows}
    assert {r.lang_pred for r in found.values()} <= learned(scale) | {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    right = []
    for row in rows:
        got = found[row["doc_id"]]
        assert got.held_out == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        has_letter = any(c.isalpha() for c in row["text"] or "")
        assert (got.lang_pred == "und") == (not has_letter)
        if got.held_out and row["lang"] and has_letter:
            right.append(got.lang_pred == row["lang"])
    assert np.mean(right) > 0.97


def test_chances_of_all_letters_add_up_to_one():
    codes, bounds = letters(pa.array(["the cat sat on the mat", "that hat", None, "", "12"]))
    model = KneserNey(*np.unique(packed_grams(codes, bounds, ORDER, BITS), return_counts=True))
    every = np.arange(1 << BITS, dtype=np.uint64)
    for text in ("tha", "at ", "qqq"):
        context = letters(pa.array([text + "x"]))[0][:3].astype(np.uint64)
        gram = context[0] << np.uint64(3 * BITS) | context[1] << np.uint64(2 * BITS) | context[2] << np.uint64(BITS)
        assert np.exp2(model.log2(gram | every)).sum() == pytest.approx(1)


def test_foreign_and_odd_texts(spark):
    models = fit_language_models(spark.read.parquet(f"{folder('sf0.01')}/documents.parquet"))
    foreign = "Съешь же ещё этих мягких французских булок да выпей чаю " * 20
    found = {r.doc_id: r for r in identify_languages(documents(spark, [foreign, *ODD]), models).collect()}
    assert len(found) == 1 + len(ODD) and not found[0].accepted
    for i, text in enumerate(ODD, 1):
        assert (found[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))


def test_accepted_texts_stay_accepted_at_any_length(spark):
    table = spark.read.parquet(f"{folder('sf0.01')}/documents.parquet")
    models = fit_language_models(table)
    accepted = {r.doc_id for r in identify_languages(table, models).where("accepted").collect()}
    texts = [r["text"] for r in stored("sf0.01") if r["doc_id"] in accepted and len(r["text"]) > 200][:40]
    long = identify_languages(documents(spark, [t * (1 + 200_000 // len(t)) for t in texts]), models).collect()
    assert len(long) == 40 and all(r.accepted for r in long)


def test_a_rare_language_does_not_let_foreign_texts_pass(spark):
    table = spark.read.parquet(f"{folder('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test: a language with three labelled texts.
    rare = spark.createDataFrame([(-1 - i, t, "rare") for i, t in enumerate(["kumo vala tiro nesu", "vala nesu kumo", "tiro kumo vala"])], "doc_id long, text string, lang string")
    models = fit_language_models(table.union(rare))
    foreign = "Съешь же ещё этих мягких французских булок да выпей чаю " * 20
    found = {r.doc_id: (r.lang_pred, r.accepted) for r in identify_languages(documents(spark, [foreign, "nesu tiro vala kumo"]), models).collect()}
    assert not found[0][1] and found[1] == ("rare", True)


def test_one_wrong_label_does_not_lift_the_limit():
    excess, size = np.linspace(-0.1, 0.1, 300), np.full(300, 1000)
    assert rejection_limit(np.append(excess, 8.0), np.append(size, 1000)) == pytest.approx(rejection_limit(excess, size), rel=0.05)


def test_documents_without_any_label_are_kept(spark):
    table = documents(spark, ["good morning", "guten Morgen"]).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, table, "").count() == 2


def test_few_many_or_no_labels(spark):
    texts = ["good morning to all of you"] * 3 + [None]
    few = documents(spark, texts)
    assert {(r.doc_id, r.lang_pred, r.accepted) for r in identify_languages(few, fit_language_models(few)).collect()} == {
        (0, "en", True), (1, "en", True), (2, "en", True), (3, "und", False),
    }
    none = fit_language_models(few.limit(0))
    assert {(r.lang_pred, r.score, r.accepted) for r in identify_languages(few, none).collect()} == {("und", 0.0, False)}
    assert identify_languages(few.limit(0), fit_language_models(few)).count() == 0
