"""Token lookups built from a job's input word tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from tonegauge.operators import language
from tonegauge.operators.lookup import TokenLookup
from tonegauge.operators.preparation import (
    PASSTHROUGH_COLUMNS,
    rate_comments,
    preprocess_comments,
)
from tonegauge.sources.inputs import Inputs

NORMALIZATION_TABLES = ("abbreviations", "stop_words", "lemmas")
PREPARATION_TABLES = (*NORMALIZATION_TABLES, "polarity_lexicon")


class WordTables:
    """Lazily loads and caches each lookup, so a streaming job reads it only once."""

    def __init__(self, inputs: Inputs) -> None:
        self._inputs = inputs

    @cached_property
    def meanings(self) -> TokenLookup:
        """Lookup from abbreviation to expansion."""
        return language.meaning_lookup(self._inputs.read("abbreviations"))

    @cached_property
    def lemmas(self) -> TokenLookup:
        """Lookup from word to lemma."""
        return language.lemma_lookup(self._inputs.read("lemmas"))

    @cached_property
    def lexicon(self) -> TokenLookup:
        """Lookup from word to polarity and intensity."""
        return language.polarity_lookup(self._inputs.read("polarity_lexicon"))

    @cached_property
    def preparation_stops(self) -> TokenLookup:
        """Stop words removed before lemmatization, including negations."""
        return self._stops("prepare")

    @cached_property
    def baseline_stops(self) -> TokenLookup:
        """Stop words for the GBT baseline."""
        return self._stops("baseline")

    @cached_property
    def term_stops(self) -> TokenLookup:
        """Stop words excluded from term counts."""
        return self._stops("terms")

    @cached_property
    def phrase_stops(self) -> TokenLookup:
        """Stop words excluded from key phrases."""
        return self._stops("cloud")

    def reduce(self, valid_df: DataFrame) -> DataFrame:
        """Preprocess the rows that passed screening into model input."""
        return preprocess_comments(
            valid_df, self.meanings, self.preparation_stops, self.lemmas
        )

    def prepare(self, valid_df: DataFrame) -> DataFrame:
        """Build the prepared table by preprocessing valid rows and rating them with the lexicon."""
        return rate_comments(
            self.reduce(valid_df.select(*PASSTHROUGH_COLUMNS)), self.lexicon
        )

    def _stops(self, list_name: str) -> TokenLookup:
        return language.stop_lookup(self._inputs.read("stop_words"), list_name)
