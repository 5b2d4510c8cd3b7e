from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemart.llm.language import (
    MAX_LANGUAGES,
    fit_language_model,
    identify_languages,
    filter_by_language,
    iter_sparse_ngram_counts,
)


def make_labelled_rows(seeds: range, num_words: int) -> list[tuple[int, str, str]]:
    languages = list(SYLLABLES)
    return [
        (seed, generate_text(seed, num_words, languages[seed % 3]), languages[seed % 3])
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_rows(range(90), 40) + [
        (None, None, "en"),
        (91, generate_text(91), None),
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows)), documents_per_language=15
    )


def test_identifies_language_of_short_held_out_texts(spark, model):
    rows = make_labelled_rows(range(1000, 1300), 4)
    predictions = collect_sorted_rows(
        identify_languages(
            documents(spark, [(n, text.upper(), "fr") for n, text, _ in rows]), model
        )
    )
    assert [(n, lang) for n, lang, _ in predictions] == [
        (n, lang) for n, _, lang in rows
    ]
    assert all(0.5 < score <= 1 for _, _, score in predictions)


def test_counts_each_ngram_once_regardless_of_adjacent_rows():
    def count_ngrams(texts: list[str], row_idx: int) -> Counter:
        totals = Counter()
        for rows, features, counts in iter_sparse_ngram_counts(pa.array(texts)):
            totals.update(
                dict(
                    zip(
                        features[rows == row_idx].tolist(),
                        counts[rows == row_idx].tolist(),
                    )
                )
            )
        return totals

    for text in (generate_text(1, 3), generate_text(2, 50_000)):
        baseline_counts = count_ngrams([text], 0)
        assert baseline_counts.total() == 3 * len(text)
        assert (
            count_ngrams(
                ["", generate_text(3), text.replace(" ", ", 12\n"), generate_text(4)], 2
            )
            == baseline_counts
        )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 20_000, 'en')} {generate_text(2, 50_000, 'de')}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "de"
    )


def test_filters_out_text_in_unseen_script(spark, model):
    docs_df = documents(
        spark, [(1, "καλημέρα κόσμε the"), (2, generate_text(2, 3, "de"))]
    )
    assert collect_sorted_rows(filter_by_language(docs_df, model), "doc_id") == [(2,)]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            make_edge_case_rows()
            + [(9, "12 + 3 😀"), (10, generate_text(1, lang="ru"))],
        )
    )
    predictions = collect_sorted_rows(identify_languages(docs_df, model))
    assert [row for row in predictions if row[1] == "und"] == [
        (n, "und", 0.0) for n in (1, 2, 3, 9, None)
    ]
    filtered_df = filter_by_language(docs_df, model, wanted=["en"])
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (-8,),
        (4,),
        (4,),
        (5,),
        (5,),
        (None,),
        (None,),
    ]


def test_model_fitted_on_empty_corpus_predicts_undetermined(spark, model):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "word"), (2, "12")])
    assert collect_sorted_rows(
        identify_languages(docs_df, fit_language_model(empty_df))
    ) == [(1, "und", 0.0), (2, "und", 0.0)]
    assert collect_sorted_rows(
        filter_by_language(docs_df, fit_language_model(empty_df)), "doc_id"
    ) == [(1,)]
    assert identify_languages(empty_df, model).collect() == []


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(
            documents(spark, [(n, "word", f"l{n}") for n in range(MAX_LANGUAGES + 1)])
        )
