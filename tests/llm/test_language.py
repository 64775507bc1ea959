import numpy as np
import pytest

from tests.llm.corpora import documents, records, with_clashing_columns
from wardcast.llm.inputs import read_corpus
from wardcast.llm.language import (
    PAGE_EVIDENCE,
    EvidenceColumns,
    LanguageConfig,
    identify_languages,
    extract_page_evidence,
)
from wardcast.llm.language_model import LanguageModel
from wardcast.session import create_small_dataframe

GERMAN = "der schnelle braune fuchs springt über den faulen hund im hotel " * 3
FRENCH = "le renard brun rapide saute par dessus le chien paresseux hotel " * 3


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, GERMAN, "de-AT"),
        (2, FRENCH, "FR"),
        (3, "unlabelled", None),
        (4, None, "de"),
    ]
    return LanguageModel.train(documents(spark, rows))


def test_model_has_one_distribution_per_labelled_language(model):
    assert model.languages == ("de", "fr")
    assert np.exp(model.log_probabilities).sum(1) == pytest.approx([1, 1], abs=1e-3)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    docs = read_corpus(spark, sample_dir)
    held_out_df = docs.where("doc_id % 3 = 0")
    predictions_df = identify_languages(
        held_out_df, LanguageModel.train(docs.where("doc_id % 3 != 0"))
    )
    rows = predictions_df.join(held_out_df, "doc_id").collect()
    assert np.mean([row.accepted and row.language == row.lang for row in rows]) > 0.98


def test_page_metadata_resolves_ambiguous_text(spark, model):
    def make_html(text: str, lang_markup: str = "") -> str:
        return f"<html {lang_markup}><script>var a = '{FRENCH}';</script><p>{text}&nbsp;</p></html>"

    background_pages = [
        ("https://a.example.de/", make_html(GERMAN)),
        ("https://a.example.fr/", make_html(FRENCH)),
        ("https://de.wiki.example/", make_html(GERMAN)),
        ("https://fr.wiki.example/", make_html(FRENCH)),
        ("https://a.bonjour.example/", make_html(FRENCH)),
        ("https://a.hallo.example/", make_html(GERMAN)),
    ]
    meta_tag = '><meta content="de" http-equiv="Content-Language"'
    cases = [
        ("http://new.other.de/x", make_html("Hotel"), "de"),
        ("http://new.other.fr/x", make_html("Hotel"), "fr"),
        ("http://user@DE.wiki.example:80/x", make_html("Hotel"), "de"),
        ("http://fr.wiki.example?x", make_html("Hotel"), "fr"),
        ("http://new.hallo.example/", make_html("Hotel"), "de"),
        ("http://new.bonjour.example/", make_html("Hotel"), "fr"),
        (None, make_html("Hotel", "lang='fr-CA'"), "fr"),
        (None, make_html("Hotel", meta_tag), "de"),
        ("https://a.example.fr/", make_html(GERMAN, 'lang="fr"'), "de"),
        ("https://a.example.fr/", None, "und"),
    ]
    rows = [
        {"page_id": n, "url": x[0], "html": x[1]}
        for n, x in enumerate(cases + background_pages * 30)
    ]
    pages_df = extract_page_evidence(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )
    predictions_df = identify_languages(pages_df, model, evidence=PAGE_EVIDENCE).where(
        "page_id < 10"
    )
    assert [row.language for row in sorted(predictions_df.collect())] == [
        case[2] for case in cases
    ]


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "123 !?"),
        (4, "Съешь же ещё этих мягких булок"),
        (5, GERMAN * 5000, "xx"),
        (5, GERMAN * 5000, "xx"),
        (None, FRENCH),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    predictions_df = identify_languages(
        docs, model, LanguageConfig(["de"]), EvidenceColumns(declared="lang")
    )
    actual = [
        (row["doc_id"] or 6, row["language"], row["accepted"])
        for row in records(predictions_df)
    ]
    assert sorted(actual) == [
        *((doc_id, "und", False) for doc_id in (1, 2, 3, 4)),
        (5, "de", True),
        (5, "de", True),
        (6, "fr", False),
    ]
