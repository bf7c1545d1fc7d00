from __future__ import annotations

import math
import zlib

import pytest
from pyspark.sql.functions import col, when

from tests.llm.texts import (
    row_counter,
    make_documents,
    make_paragraph,
    table,
    with_clashing_columns,
)
from tillhouse.llm import language_id
from tillhouse.llm.corpus import read_table
from tillhouse.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    predict_languages,
)
from tillhouse.llm.queries import document_languages

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_accented_text(length: int, seed: object) -> str:
    """Generate text in a second synthetic language by accenting the vowels."""
    return make_paragraph(length, seed).translate(str.maketrans("aeiou", "äéïöü"))


def test_kernel_equals_normalised_shared_ngram_count(monkeypatch):
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 7)
    texts = ["a", "Banana  band", "bandana\nbanana", "größer 漢字", make_paragraph(30)]
    padded = [f" {' '.join(text.lower().split())} " for text in texts]
    ngrams = [
        {t[i : i + n] for n in (1, 2, 3, 4) for i in range(len(t))} for t in padded
    ]
    spectra = [language_id.compute_ngram_spectrum(text, 4) for text in texts]
    expected = [
        len(a & b) / math.sqrt(len(a) * len(b)) for a in ngrams for b in ngrams[1:]
    ]
    assert language_id.compute_kernel(spectra, spectra[1:]).ravel() == pytest.approx(
        expected
    )


def test_classifies_held_out_documents_without_label_leakage(spark, samples, tmp_path):
    docs = read_table(spark, str(samples / "sf0.01"), "documents")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_lang = when(col("doc_id").isin(held_out_ids), "leaked").otherwise(
        col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")

    rows = document_languages(spark, str(tmp_path)).collect()
    assert (
        len(rows) == len(true_labels)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert all(row.lang_pred != "leaked" and 0 <= row.score <= 1 for row in rows)
    num_correct = sum(
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    )
    assert num_correct >= 0.97 * len(held_out_ids)


def test_handles_edge_case_documents_with_class_imbalance(spark):
    labelled = [(n, make_paragraph(5 + n % 40, n), "plain") for n in range(600)]
    labelled += [(None, make_accented_text(5 + n, n), "accented") for n in range(20)]
    labelled += [
        (1, None, "ghost"),
        (2, "123", "ghost"),
        (3, "unlabelled", None),
        labelled[0],
    ]
    config = TrainingConfig(max_documents=80, landmarks=20)
    model = fit_language_model(
        with_clashing_columns(table(spark, labelled, LABELLED_SCHEMA)), config
    )
    assert model.languages == ("accented", "plain")

    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + 3 🙂", "und"),
        (4, make_paragraph(2), "plain"),
    ]
    cases += [(None, make_accented_text(9, "x").upper(), "accented")] * 2
    cases += [(5, "1 " * 400_000 + make_accented_text(30, "end"), "accented")]
    predictions = predict_languages(
        make_documents(spark, [case[:2] for case in cases]), model
    ).collect()
    assert row_counter(row[:2] for row in predictions) == row_counter(
        case[::2] for case in cases
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)


def test_empty_model_predicts_undetermined_and_empty_input_returns_no_rows(spark):
    model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    predictions = predict_languages(make_documents(spark, [(1, "words")]), model)
    assert row_counter(predictions) == row_counter([(1, "und", 0.0)])
    assert predict_languages(make_documents(spark, []), model).isEmpty()


def test_rejects_more_languages_than_landmarks(spark):
    labelled = table(spark, [(n, "text", str(n)) for n in range(5)], LABELLED_SCHEMA)
    with pytest.raises(ValueError, match="more languages"):
        fit_language_model(labelled, TrainingConfig(landmarks=4))
