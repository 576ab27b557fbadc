"""Test language identification on held-out documents and mixed-language texts."""

import pytest

from alertloom.llm import queries
from alertloom.llm.language import fit_language_model, with_language
from tests.llm.corpus import (
    TABLES,
    assert_extra_columns_unchanged,
    make_edge_case_rows,
    documents,
    generate_prose,
    write_corpus,
)
from tests.support import make_dataframe, read_table_rows

# Three synthetic languages.
SYLLABLES = {
    "aa": "ka to mi ra ne su",
    "bb": "berg sch ung ein ö ne",
    "cc": "да ко ли мо ру же",
}


def generate_language_text(lang, count, seed):
    return generate_prose(count, seed, syllables=SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        {"lang": lang, "text": generate_language_text(lang, 60, n)}
        for lang in SYLLABLES
        for n in range(30)
    ]
    invalid_rows = [
        {"text": generate_language_text("aa", 60, 0)},
        {"lang": "dd"},
        {"lang": "ee", "text": "123"},
    ]
    return fit_language_model(
        make_dataframe(spark, TABLES["documents"], rows + invalid_rows)
    )


def test_classifies_held_out_documents_without_label_leakage(spark, sample_dir, at):
    rows = read_table_rows(sample_dir, "documents")
    result = sorted(queries.languages(spark, sample_dir).collect())
    held_out = {row.doc_id: row.lang_pred for row in result if row.held_out}
    correct = [
        held_out[row["doc_id"]] == row["lang"]
        for row in rows
        if row["doc_id"] in held_out
    ]
    assert 150 < len(correct) < 250 and sum(correct) >= 0.98 * len(correct)

    relabelled = [
        row | {"lang": "zz"} if row["doc_id"] in held_out else row for row in rows
    ]
    rerun_df = queries.languages(spark, write_corpus(at("data"), documents=relabelled))
    assert [row.lang_pred for row in sorted(rerun_df.collect())] == [
        row.lang_pred for row in result
    ]


def test_labels_spans_in_mixed_language_line(spark, model):
    parts = [
        ("cc", generate_language_text("cc", 9, 100)),
        ("aa", generate_language_text("aa", 27, 101)),
        ("bb", generate_language_text("bb", 9, 102)),
    ]
    text = " 42 ".join(part for _, part in parts)
    language = with_language(documents(spark, [(1, text)]), model).first().language

    assert [
        (span.lang, text[span.start : span.end]) for span in language.spans
    ] == parts
    assert (language.lang, language.score) == ("aa", pytest.approx(0.6, abs=0.03))


def test_language_is_undetermined_only_for_text_without_letters(spark, model):
    result = with_language(
        documents(spark, [*make_edge_case_rows(), (70, "١٢ ½ Ⅷ")]), model
    ).collect()
    for row in result:
        if any(map(str.isalpha, row.text or "")):
            assert row.language.lang in SYLLABLES and 0 < row.language.score <= 1
        else:
            assert tuple(row.language) == ("und", 0, [])
    assert_extra_columns_unchanged(result)


@pytest.mark.parametrize(
    "filler",
    [repr(generate_language_text("cc", 60, 0)), "string(id)"],
    ids=["copy", "number"],
)
def test_learns_rare_languages_from_imbalanced_data(spark, filler):
    rows = [
        {"lang": lang, "text": generate_language_text(lang, 60, n)}
        for lang in SYLLABLES
        for n in range(5)
    ]
    filler_df = spark.range(5_000).selectExpr("'cc' AS lang", f"{filler} AS text")
    labelled_df = make_dataframe(spark, "lang string, text string", rows).union(
        filler_df
    )
    assert fit_language_model(labelled_df, passages=20).languages == list(SYLLABLES)


def test_lexicon_includes_rare_words_from_large_corpus(spark):
    rows = [{"lang": "aa", "text": "kato mira\n" * 1_000}] * 200
    rows += [
        {"lang": "aa", "text": "nesu nesu nesu"},
        {"lang": "bb", "text": generate_language_text("bb", 60, 0)},
    ]
    lexicon = fit_language_model(
        make_dataframe(spark, TABLES["documents"], rows)
    ).lexicon
    assert lexicon.classes[lexicon.words.to_pylist().index("nesu")].tolist() == [6, 0]


@pytest.mark.parametrize("held", [0, 50])
def test_lexicon_too_large_to_broadcast_gives_same_labels(spark, model, held):
    rows = [
        {"lang": lang, "text": generate_language_text(lang, 60, n)}
        for lang in SYLLABLES
        for n in range(30)
    ]
    labelled_df = make_dataframe(spark, TABLES["documents"], rows)
    join_model = fit_language_model(labelled_df, lexicon_words=held, lexicon_bytes=0)
    assert len(join_model.lexicon.words) < len(model.lexicon.words)

    short_rows = [
        (n, generate_language_text(lang, 2, n))
        for lang in SYLLABLES
        for n in range(100, 120)
    ]
    docs = documents(spark, [*make_edge_case_rows(), *short_rows])
    actual, expected = (with_language(docs, m).collect() for m in (join_model, model))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_language_is_undetermined_without_training_labels(spark):
    unlabelled_df = make_dataframe(
        spark, TABLES["documents"], [{"doc_id": 1, "text": "some words"}]
    )
    assert (
        with_language(unlabelled_df, fit_language_model(unlabelled_df))
        .first()
        .language.lang
        == "und"
    )
