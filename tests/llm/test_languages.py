"""Language identification: held-out accuracy, mixtures, and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from telcolake.llm.languages import MixtureModel, document_languages, fitted_model, ngram_counts, with_languages
from telcolake.sources.tables import read_table

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def model(spark):
    docs = read_table(spark, FOLDER, "documents")
    return fitted_model(docs.filter("doc_id % 2 = 0"))


def test_held_out_documents_get_their_language(spark):
    labelled = read_table(spark, FOLDER, "documents").select("doc_id", "lang")
    found = document_languages(spark, FOLDER).filter("held_out").join(labelled, "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert n > 100 and right > 0.98


def test_texts_in_two_languages(spark, model):
    """Texts joined from two languages get both, in about the right proportions; texts in one language get one."""
    rows = read_table(spark, FOLDER, "documents").filter("doc_id % 2 = 1 AND length(text) > 1500").orderBy("doc_id").collect()
    by_lang = {}
    for r in rows:
        by_lang.setdefault(r["lang"], []).append(r["text"])
    single = [(lang, model.languages_of(text)) for lang, texts in by_lang.items() for text in texts[:25]]
    assert np.mean([set(found) == {lang} for lang, found in single]) > 0.9
    a, b = by_lang["de"], by_lang["fr"]
    both = [model.languages_of(x[:1000] + " " + y[:500]) for x, y in zip(a, b)]
    assert all(list(found)[:2] == ["de", "fr"] for found in both)
    assert abs(np.mean([found["de"] for found in both]) - 2 / 3) < 0.07


def test_proportions_are_the_likeliest():
    """On small tables, no proportions on a fine grid are likelier than those found."""
    pick = np.random.default_rng(3)
    for _ in range(20):
        likely, times = pick.random((30, 2)) + 0.01, pick.integers(1, 5, 30).astype(float)
        share, value = MixtureModel.proportions(likely, times, np.array([0.8, 0.2]), steps=5000)
        grid = np.linspace(0, 1, 1001)
        assert value >= max(times @ np.log(likely @ np.array([g, 1 - g])) for g in grid) - 0.05
        assert abs(share.sum() - 1) < 1e-9


def test_long_texts_count_like_short_ones():
    text = "Größe ist, was zählt. " * 3000
    grams, times = ngram_counts(text)
    short, ones = ngram_counts("Größe ist, was zählt. " * 30)
    assert set(grams) == set(short) and abs(times.sum() / ones.sum() - 100) < 0.5  # words at both ends have one neighbour


def test_odd_rows(spark, odd_docs, no_docs, model):
    found = with_languages(odd_docs.withColumns({"score": F.lit("x"), "lang_pred": F.lit("x")}).select("doc_id", "text", "score"), model)
    rows = found.collect()
    assert len(rows) == odd_docs.count()
    assert {r["lang_pred"] for r in rows if r["doc_id"] in (5, 6, 7)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in rows)
    nothing = fitted_model(no_docs)
    assert {r["lang_pred"] for r in with_languages(odd_docs.select("doc_id", "text"), nothing).collect()} == {"und"}
    assert with_languages(no_docs.select("doc_id", "text"), model).count() == 0
    assert model.languages_of("123 ... 😀") == {} and model.languages_of("ß") != {}
