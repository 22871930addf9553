"""Small input tables covering the edge cases and dirty data that the schemas allow.

All data is synthetic, including the names and the deliberately corrupted text.
"""

from __future__ import annotations

import math
import random
from pathlib import Path

from tests.helpers import make_raw_response, write_table

WORDS = (
    *"the a was not no never very super good bad awful perfect fine slow Slow RUDE".split(),
    *"replies reply orders order glass glas s is 's agent's agents' 'quoted' don't".split(),
    *"thx THX pls pls, u xx r&d asap 42 4th a_b _ x ½ £5 café Café’s ΟΔΟΣ İade naïve".split(),
    *(
        "…",
        "❤\ufe0f",
        "⭐",
        r"\|",
        "|",
        r"\uFE0F",
        "\\❤|",
        "\\❤\ufe0f|",
        "good.",
        "(bad)",
    ),
)
NON_ASCII_WORDS = ("für", "ññ", "👍🏽", "e\u0301", "𝐀b", "1𝐀b", "好", "Ã©", "\u00a0")
SEPARATORS = (" ",) * 12 + ("  ", "\t", "\n", "\r\n", "\x0b", "\x1c", "\x00", "-", ", ")
COMMON_PHRASES = (
    "late deliveries",
    "late delivery",
    "gift cards",
    "gift card",
    "bye bye bye",
)

INTEGER_STRINGS = (*"12345" * 8, "0", "00", " 0 ", " 4\t", "+5", "05", "-1", "10")
EDGE_CASE_INTEGER_STRINGS = (
    "2147483647",
    "-2147483648",
    "2147483648",
    "4.7",
    "5.0",
    "",
    "٣",
    "\x005",
    None,
)
BOOLEAN_STRINGS = ("Yes", "no", " T ", "FALSE", "1", "0", "y\n") * 4 + (
    "Partly",
    "",
    "\x1fy",
    None,
)
TIMESTAMP_STRINGS = (
    *(f"2024-0{month}-1{day} 08:30:00" for month in (1, 3, 6) for day in (0, 1)),
    *(
        "2024-02-29",
        "2024-03-10T23:59:59.999999",
        " 2024-03-11 00:00:00.5\n",
        "1500-01-01",
    ),
    *(
        "2023-02-29",
        "10/03/2024",
        "2024",
        "2024-3-1",
        "2024-03-10 24:00:00",
        "0000-01-01",
    ),
    *("2024-03-10 08:30:00Z", "2024-03-10 08:30:00.1234567", "", None),
)
AGENTS = ("shared.desk",) * 16 + (
    "",
    "Ann",
    "ann",
    "ann ",
    "Ünal",
    "😀",
    "\uffee",
    "boss0",
)
SCORES = (5,) * 20 + (1, 1, 2, 3, 4) * 3 + (0, 10, -1)
EXTREME_SCORES = (2**31 - 1, -(2**31))
PREDICTIONS = (4.25,) * 4 + (
    0.2,
    1.5,
    2.5,
    3.5,
    4.5,
    7.0,
    None,
    math.nan,
    math.inf,
    -math.inf,
)

ABBREVIATIONS = (
    *(
        ("THX", "Thanks"),
        ("thx", "thanks"),
        ("thx", None),
        (None, "unknown"),
        ("", "blank"),
    ),
    *(("pls", "please"), ("pls", "please"), ("U", "you"), ("u", "unit"), ("xx", "")),
    *(
        ("asap", "pls  be very quick"),
        ("v good", "very good"),
        ("randd", 'a "b" \\ {c}'),
    ),
)
LEMMAS = {
    "replies": "reply",
    "orders": "order",
    "order": "the",
    "thanks": "not Good",
    "s": "",
}
LEXICON = (
    *(
        ("good", 70, None),
        ("bad", -50, None),
        ("awful", -100, None),
        ("perfect", 100, None),
    ),
    *(("fine", 0, None), ("very", None, 130), ("super", 40, 150), ("slow", None, None)),
)
STOP_WORDS = {
    "prepare": ("the", "a", "not", "no", "the"),
    "baseline": ("the", "was", "don't", "the"),
    "terms": ("the", "is", "the"),
    "cloud": ("the", "a", "don't", "is", "the"),
}
EMBEDDING_DIM = 3


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    tables = {
        "raw_feedback": _with_duplicates(
            rng, [_random_raw_row(rng) for _ in range(400)]
        ),
        "training_feedback": _with_duplicates(
            rng, [_random_prepared_row(rng) for _ in range(300)]
        ),
        "scored_feedback": _with_duplicates(
            rng, [_random_scored_row(rng) for _ in range(500)]
        ),
        "abbreviations": [
            {"word": word, "meaning": meaning} for word, meaning in ABBREVIATIONS
        ],
        "lemmas": [{"token": token, "lemma": lemma} for token, lemma in LEMMAS.items()],
        "polarity_lexicon": [
            dict(zip(("term", "polarity", "intensity"), e)) for e in LEXICON
        ],
        "stop_words": [
            {"list_name": name, "word": word}
            for name in STOP_WORDS
            for word in STOP_WORDS[name]
        ],
        "cnn_embeddings": [
            {"term": term, "embedding": _random_vector(rng, EMBEDDING_DIM)}
            for term in sorted(
                {"", *(word.lower() for word in WORDS[:40])}, reverse=True
            )
        ],
        "cnn_filters": [
            _random_conv_filter(rng, n, w)
            for n, w in enumerate((1, 2, 2, 3, 7, 99, 100))
        ],
    }
    for name in ("training_feedback", "scored_feedback"):
        for row, score in zip(tables[name], EXTREME_SCORES):
            row |= {"survey_score": score, "sentiment_score": -1 - score}
    for name, rows in tables.items():
        write_table(folder, name, rows)


def _text(rng: random.Random) -> str:
    if rng.random() < 0.3:
        return rng.choice(COMMON_PHRASES)
    words = rng.choices(
        WORDS, k=rng.choice((0, 0, 1, 1, 2, 3, 4, 6, 9) * 4 + (150, 190, 400))
    )
    if rng.random() < 0.15:
        words += rng.choices(NON_ASCII_WORDS, k=2)
    return (
        rng.choice(("", "", " "))
        + "".join(w + rng.choice(SEPARATORS) for w in words)[:-1]
    )


def _random_identifiers(rng: random.Random) -> dict:
    return {
        "id": rng.choice(
            (5_000_000_000, rng.randrange(-3, 300), 2**62 + rng.randrange(300))
        ),
        "agent_username": rng.choice((*AGENTS, *(f"agent{i}" for i in range(24)))),
        "team_manager": rng.choice(("boss0", "boss1", "boss2", "ann", "")),
        "department": rng.choice(("Returns", "Returns", "returns", "Billing", "")),
        "call_type": rng.choice(("Refund", "REFUND", "refund ", "İade", "ΟΔΟΣ", "")),
    }


def _random_raw_row(rng: random.Random) -> dict:
    row = make_raw_response(
        **_random_identifiers(rng),
        **{
            name: rng.choice(TIMESTAMP_STRINGS)
            for name in ("created", "updated", "agent_start_date")
        },
        **{
            name: rng.choice(BOOLEAN_STRINGS)
            for name in ("query_resolved", "is_fca_auditable")
        },
        **{
            name: rng.choice(INTEGER_STRINGS + EDGE_CASE_INTEGER_STRINGS)
            for name in ("survey_score", "sentiment_score", "csat_score_2", "inquarter")
        },
        comment=_text(rng),
        appealed=rng.choice(("Dispute", "dispute", "Dispute ", "None", None)),
    )
    return {
        name: None if name != "id" and rng.random() < 0.01 else row[name]
        for name in row
    }


def _random_prepared_row(rng: random.Random) -> dict:
    return {
        **_random_identifiers(rng),
        "comment": _text(rng),
        "expanded_comment": _text(rng),
        "survey_score": rng.choice(SCORES),
        "sentiment_score": rng.choice(SCORES),
        "query_resolved": rng.random() < 0.8,
    }


def _random_scored_row(rng: random.Random) -> dict:
    return _random_prepared_row(rng) | {
        "predicted_sentiment_score": rng.choice((1, 1, 2, 3, 4, 5, 5)),
        "gbt_predicted_sentiment_score": rng.choice((*PREDICTIONS, rng.uniform(0, 6))),
    }


def _random_conv_filter(rng: random.Random, index: int, width: int) -> dict:
    bias, out_weight = _random_vector(rng, 2)
    return {
        "filter_name": f"filter{index}",
        "width": width,
        "kernel": _random_vector(rng, width * EMBEDDING_DIM),
        "bias": bias,
        "out_weight": abs(out_weight) / math.sqrt(width),
    }


def _random_vector(rng: random.Random, size: int) -> list[float]:
    return [rng.uniform(-1, 1) for _ in range(size)]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + [dict(row) for row in rng.choices(rows, k=len(rows) // 10)]
