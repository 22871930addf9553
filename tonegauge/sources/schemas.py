"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw export: one row per delivered version of a response. All columns except id are strings.
RAW_FEEDBACK = _build_schema(
    id=LongType(),
    created=_TEXT,
    updated=_TEXT,
    comment=_TEXT,
    survey_score=_TEXT,
    sentiment_score=_TEXT,
    query_resolved=_TEXT,
    team_manager=_TEXT,
    agent_username=_TEXT,
    department=_TEXT,
    call_type=_TEXT,
    interaction_type=_TEXT,
    call_response=_TEXT,
    appealed=_TEXT,
    is_fca_auditable=_TEXT,
    csat_score_2=_TEXT,
    query_resolved_2=_TEXT,
    inquarter=_TEXT,
    agent_start_date=_TEXT,
    agent_leave_date=_TEXT,
    workgroup_name=_TEXT,
    location=_TEXT,
    full_time_part_time_indicator=_TEXT,
    call_resolution=_TEXT,
    department_name=_TEXT,
    agent_cost_centre=_TEXT,
    agent_site=_TEXT,
)

# Columns of the prepared table required for training.
TRAINING_FEEDBACK = _build_schema(
    id=LongType(),
    comment=_TEXT,
    expanded_comment=_TEXT,
    survey_score=IntegerType(),
    sentiment_score=IntegerType(),
    query_resolved=BooleanType(),
    team_manager=_TEXT,
    agent_username=_TEXT,
    department=_TEXT,
    call_type=_TEXT,
)

# Columns of the scored table required for reporting.
SCORED_FEEDBACK = _build_schema(
    id=LongType(),
    comment=_TEXT,
    expanded_comment=_TEXT,
    survey_score=LongType(),
    sentiment_score=LongType(),
    predicted_sentiment_score=LongType(),
    gbt_predicted_sentiment_score=DoubleType(),
    query_resolved=BooleanType(),
    team_manager=_TEXT,
    agent_username=_TEXT,
    department=_TEXT,
    call_type=_TEXT,
)

ABBREVIATIONS = _build_schema(word=_TEXT, meaning=_TEXT)
STOP_WORDS = _build_schema(list_name=_TEXT, word=_TEXT)
LEMMAS = _build_schema(token=_TEXT, lemma=_TEXT)

# Polarity and intensity are in hundredths.
POLARITY_LEXICON = _build_schema(
    term=_TEXT, polarity=IntegerType(), intensity=IntegerType()
)

# Saved CNN weights. The empty-string term maps to the padding vector.
CNN_EMBEDDINGS = _build_schema(term=_TEXT, embedding=ArrayType(FloatType()))
CNN_FILTERS = _build_schema(
    filter_name=_TEXT,
    width=IntegerType(),
    kernel=ArrayType(FloatType()),
    bias=FloatType(),
    out_weight=FloatType(),
)

INPUT_SCHEMAS = {
    "raw_feedback": RAW_FEEDBACK,
    "training_feedback": TRAINING_FEEDBACK,
    "scored_feedback": SCORED_FEEDBACK,
    "abbreviations": ABBREVIATIONS,
    "stop_words": STOP_WORDS,
    "lemmas": LEMMAS,
    "polarity_lexicon": POLARITY_LEXICON,
    "cnn_embeddings": CNN_EMBEDDINGS,
    "cnn_filters": CNN_FILTERS,
}
