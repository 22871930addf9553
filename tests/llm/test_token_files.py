"""Tests that token files store the exact tokenizer IDs in a format NumPy can memory-map."""

from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import read_rows, rows_of, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tonegauge.errors import LocationError
from tonegauge.llm import queries, token_files
from tonegauge.llm.token_files import TokenFiles, write_token_files
from tonegauge.llm.tokenizing import default_tokenizer
from tonegauge.sources.tables import overwrite_table, read_path

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text, end_id=0: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def read_token_ids(corpus):
    rows = corpus.documents().orderBy("number").collect()
    assert [row.number for row in rows] == list(range(len(rows)))
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.key, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


def test_sample_token_ids_round_trip(spark, sample_dir, encode):
    offset, expected = 0, []
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(encode(row["text"]), "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(rows_of(queries.stored_token_ids(spark, sample_dir))) == expected


@pytest.mark.parametrize(("end_id", "dtype"), [(50_256, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_form_contiguous_array_across_parts(
    spark, tmp_path, encode, end_id, dtype
):
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        random_text(0, 30_000),
        *(random_text(n, n) for n in range(40)),
        "x",
        "x",
    ]
    keys = [None, *range(-5, len(texts) - 8), 2**62, 2**62]
    docs_df = with_conflicting_columns(documents(spark, texts, keys)).orderBy(
        F.hash("doc_id")
    )
    with settings(spark, NO_COALESCE_CONF):
        corpus = write_token_files(
            docs_df, str(tmp_path / "a b"), end_id=end_id, part_tokens=150
        )
    expected = [encode(text, end_id) for text in texts]
    assert read_token_ids(corpus) == list(zip(keys, expected))

    version_dir = Path(corpus.version.folder)
    flat_ids = sum(expected, [])
    parts = corpus.manifest().orderBy("part").collect()
    assert len(parts) > 8
    assert [f"{p.part}.tokens" for p in parts] == sorted(
        f.name for f in version_dir.glob("*.tokens")
    )
    for part in parts:
        ids = np.memmap(version_dir / f"{part.part}.tokens", dtype, "r")
        offsets = np.memmap(version_dir / f"{part.part}.offsets", "<u8", "r")
        part_docs = expected[part.first_document :][: part.documents]
        assert ids.tolist() == flat_ids[part.first_token :][: part.tokens]
        assert offsets.tolist() == [0, *accumulate(map(len, part_docs))]
        assert offsets[-2] < 150
        assert (
            corpus.part(part.part).document(part.documents - 1).tolist()
            == part_docs[-1]
        )


def test_duplicate_rows_are_distributed_across_tasks(spark, tmp_path, encode):
    docs_df = spark.range(3000, numPartitions=6).selectExpr(
        "'same' AS name", "'one text' AS body"
    )
    with settings(spark, NO_COALESCE_CONF):
        corpus = write_token_files(
            docs_df, str(tmp_path), id_col="name", text_col="body"
        )
    assert max(part.documents for part in corpus.manifest().collect()) <= 1000
    assert read_token_ids(corpus) == [("same", encode("one text"))] * 3000


def test_task_retry_leaves_no_orphan_files(spark, tmp_path, encode, monkeypatch):
    original_write_parts = token_files._write_parts

    def fail_first_attempt(encoded, *args):
        def iter_with_failure():
            yield from encoded
            if not TaskContext.get().attemptNumber():
                raise InterruptedError

        return original_write_parts(iter_with_failure(), *args)

    monkeypatch.setattr(token_files, "_write_parts", fail_first_attempt)
    texts = [random_text(n, 10) for n in range(20)]
    corpus = write_token_files(documents(spark, texts), str(tmp_path), part_tokens=100)
    assert read_token_ids(corpus) == list(enumerate(map(encode, texts)))
    assert (
        len(list(Path(corpus.version.folder).glob("part-*")))
        == 3 * corpus.manifest().count()
    )


def test_overwrites_entire_corpus_and_detects_truncation(spark, tmp_path):
    with pytest.raises(LocationError, match="no token files"):
        TokenFiles.open(spark, str(tmp_path))
    first_corpus = write_token_files(documents(spark, ["one two"]), str(tmp_path))
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_ids(TokenFiles.open(spark, str(tmp_path))) == []

    # Deliberately truncate the token file.
    (tokens_path,) = Path(first_corpus.version.folder).glob("*.tokens")
    tokens_path.write_bytes(tokens_path.read_bytes()[:-2])
    with pytest.raises(ValueError, match="do not agree"):
        first_corpus.part(tokens_path.stem)


@pytest.mark.parametrize(
    ("suffix", "byte", "reason"),
    [
        ("tokens", 2, "its checksum"),
        ("offsets", 8, "its checksum"),
        ("offsets", 12, "do not rise"),
    ],
)
def test_read_fails_on_single_bit_flip(spark, tmp_path, suffix, byte, reason):
    corpus = write_token_files(
        documents(spark, [random_text(n, 20) for n in range(3)]), str(tmp_path)
    )
    (file_path,) = Path(corpus.version.folder).glob(f"*.{suffix}")
    # Deliberately corrupt the file without changing its length.
    content = bytearray(file_path.read_bytes())
    content[byte] ^= 1
    file_path.write_bytes(content)
    with pytest.raises(PythonException, match=reason):
        corpus.documents().collect()


def test_table_and_corpus_cannot_overwrite_each_other(spark, tmp_path):
    docs_df = documents(spark, ["one"])
    table_path = f"{tmp_path}/table"
    corpus_path = f"{tmp_path}/corpus"
    overwrite_table(docs_df, table_path)
    write_token_files(docs_df, corpus_path)
    with pytest.raises(LocationError, match="other than token files"):
        write_token_files(docs_df, table_path)
    with pytest.raises(LocationError, match="other than a table"):
        overwrite_table(docs_df, corpus_path)
    assert rows_of(read_path(spark, table_path)) == rows_of(docs_df)
    assert TokenFiles.open(spark, corpus_path).documents().count() == 1
