"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonegauge.sources.tables import create_small_dataframe

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "  two\t\twords\n",
    "Ünïcode ÜNÏCODE 😀 漢字 e\u0301",
    "no\u00a0break wide\u2003space \x1c\x00 line\u2028end\u0085",
    "a a a a a a a a",
    "x\n\nx\n \nx\r\nx",
    "# * $ % & | < > it's <|endoftext|>",
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "block label digest key n rank rows uses use owner spans result counts host size template "
    "lane before group carried row word count position epoch kept rule score shard offset "
    "sequence_id removed_words n_words listed"
).split()


def words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower else text)


def random_text(seed: object, n_words: int, vocab_size: int = 100_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def mutate_text(text: str, seed: object, n_replacements: int) -> str:
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_replacements):
        tokens[index] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, texts: Sequence[str | None], ids: Sequence = ()
) -> DataFrame:
    """Build a multi-partition DataFrame of ``texts``, numbered from 0 unless ``ids`` are given."""
    rows = list(zip(ids or range(len(texts)), texts))
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name
        for name in (*CONFLICTING_COLUMN_NAMES, "dotted.name")
        if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(names, lit("extra")))


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
