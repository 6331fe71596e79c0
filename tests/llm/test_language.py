import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tabflow.llm import queries
from tabflow.llm.language import (
    fit_profiles,
    identify_language,
    keep_known_languages,
    letter_vectors,
)
from tests.support import read_frame, rows

SCHEMA = "doc_id bigint, text string, lang string"
LABELLED_DOCS = [
    (
        1,
        "The weather was rather fine, and they walked through the north of the town.",
        "en",
    ),
    (
        2,
        "Über die Brücke gingen schließlich zwölf schwäbische Schüler nach Hause.",
        "de",
    ),
    (3, "Сегодня хорошая погода, и мы пошли гулять по городу.", "ru"),
    (4, "There is nothing that they would rather think of.", "en"),
    (5, None, "xx"),
    (6, "12345", "yy"),
    (7, "unlabelled", None),
]


def reference_trigram_profile(text, dimensions=2048):
    """Compute the normalized hypervector of a text by binding and bundling one trigram at a time."""
    words = [f"\0{word}\0" for word in re.findall(r"[^\W\d_]+", text.lower())]
    profile = np.zeros(dimensions)
    for trigram, count in Counter(
        word[i : i + 3] for word in words for i in range(len(word) - 2)
    ).items():
        a, b, c = 1 - 2.0 * letter_vectors(
            np.array(list(map(ord, trigram))), dimensions, 0
        )
        profile += round(8 * count**0.5) * np.roll(a, 2) * np.roll(b, 1) * c
    return profile / np.linalg.norm(profile)


@pytest.fixture(scope="module")
def profiles(table):
    return fit_profiles(table(SCHEMA, LABELLED_DOCS))


def test_prototypes_and_scores_match_reference_implementation(table, profiles):
    assert profiles.languages == ["de", "en", "ru"]
    english_profile = reference_trigram_profile(
        f"{LABELLED_DOCS[0][1]} {LABELLED_DOCS[3][1]}"
    )
    assert np.allclose(profiles.prototypes[1], english_profile)
    text = "THE other thing, the 2nd one; the end"
    result = identify_language(table(SCHEMA, [(1, text, "de")]), profiles).first()
    assert (result.lang_pred, result.score) == (
        "en",
        pytest.approx(reference_trigram_profile(text) @ english_profile),
    )


def test_handles_edge_case_rows_and_column_name_collisions(table, profiles):
    long_doc = "the north " + "Сегодня мы пошли по городу. " * 40_000
    texts = [None, "", " 12 + 3 ½ _", "погода", "погода", long_doc]
    docs_df = table(
        "text string, score string, lang_pred int", [(text, "old", 0) for text in texts]
    )
    result_df = identify_language(docs_df, profiles)
    assert result_df.columns == docs_df.columns
    assert [(row.lang_pred, row.score > 0) for row in result_df.collect()] == [
        ("und", False)
    ] * 3 + [("ru", True)] * 3


def test_filter_rejects_non_alphabetic_text_and_unknown_languages(table, profiles):
    docs = [
        (1, "they walked north", None),
        (2, "1 2 3", "en"),
        (3, None, "en"),
        (4, "天地玄黄宇宙洪荒日月盈昃", "en"),
    ]
    assert rows(keep_known_languages(table(SCHEMA, docs), profiles)) == docs[:1]


def test_language_is_undetermined_without_training_labels(table):
    empty_profiles = fit_profiles(table(SCHEMA, []))
    docs_df = table(SCHEMA, LABELLED_DOCS)
    assert set(
        rows(identify_language(docs_df, empty_profiles).select("lang_pred", "score"))
    ) == {("und", 0.0)}
    assert keep_known_languages(docs_df, empty_profiles).count() == 5
    assert identify_language(table(SCHEMA, []), empty_profiles).count() == 0


def test_held_out_accuracy(spark, medium):
    result = (
        queries.document_languages(spark, medium)
        .toPandas()
        .merge(read_frame(medium, "documents"))
    )
    assert (
        result.held_out
        == result.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1)
    ).all()
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.97
    assert result.score.between(0, 1).all()
