"""Tests for lemmatization when the stop word and lemma tables are too large to inline in the plan."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from tests.helpers import rows_of
from tonegauge.operators import language, lookup
from tonegauge.sources.tables import create_small_dataframe


@pytest.mark.usefixtures("large_table_plans")
def test_lemmatize_materializes_once_with_large_lookup_tables(spark, monkeypatch):
    stop_word_rows = [
        ("prepare", "the"),
        ("prepare", "the"),
        ("prepare", "was"),
        ("other", "late"),
    ]
    stop_words = language.stop_lookup(
        create_small_dataframe(spark, stop_word_rows, "list_name string, word string"),
        "prepare",
    )
    lemma_rows = [("parcels", "parcel"), ("was", "be"), ("thee", "the")]
    lemmas = language.lemma_lookup(
        create_small_dataframe(spark, lemma_rows, "token string, lemma string")
    )
    comments = ["the parcels was late late", "thee", "the", ""]
    comments_df = create_small_dataframe(
        spark, list(enumerate(comments)), "id int, text string"
    )

    monkeypatch.setattr(lookup, "materialize", Mock(wraps=lookup.materialize))
    lemmatized_df = language.lemmatize(comments_df, "text", stop_words, lemmas, "text")
    assert rows_of(lemmatized_df) == [
        (0, "parcel late late", 3),
        (1, "the", 1),
        (2, "", 0),
        (3, "", 0),
    ]
    assert lookup.materialize.call_count == 1
