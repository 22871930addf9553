"""Document fingerprints and span comparisons based on polynomial prefix hashes.

These column functions process each row independently, need no shuffle and cannot cause column name
collisions. Null text is treated as empty. Texts are hashed in full, and positions are zero-based
code point offsets. The hashes resist accidental collisions but are not cryptographically secure.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tonegauge.llm.prefix_hashes import PowerTable, PrefixHashes

_MATCH_TYPE = "struct<fingerprint:string,likeness:double>"
_PROBES_TYPE = "array<struct<start:long,other_start:long,length:long>>"


def fingerprint(text: Column | str) -> Column:
    """Return a deterministic 32-digit hex fingerprint of the text: its length and three hashes."""
    return compare_texts(text)["fingerprint"]


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Return a struct of the text's ``fingerprint`` and ``others``, with one entry per other text.

    Each entry holds that text's ``fingerprint`` and its similarity to the first text, ``likeness``:
    the fraction of the longer text covered by the common prefix, the common suffix and in-order
    matches of at least 16 code points between them. It is 1 for identical texts, including empty
    ones, and about 1 minus the edited fraction when spans are replaced, inserted, deleted or moved.
    """
    match_type = pa.struct({"fingerprint": pa.string(), "likeness": pa.float64()})
    result_type = pa.struct(
        {"fingerprint": pa.string(), "others": pa.list_(match_type)}
    )

    def compare_row(powers: PowerTable, row: tuple[pa.Scalar, ...]) -> dict:
        text_hashes, *other_hashes = (
            PrefixHashes(value.as_py() or "", powers) for value in row
        )
        matches = [
            (other.fingerprint(), text_hashes.likeness(other)) for other in other_hashes
        ]
        return {"fingerprint": text_hashes.fingerprint(), "others": matches}

    @arrow_udf(f"fingerprint string, others array<{_MATCH_TYPE}>")
    def compare(*columns: pa.Array) -> pa.Array:
        powers = PowerTable()
        return pa.array(
            [compare_row(powers, row) for row in zip(*columns)], result_type
        )

    return compare(text, *others)


def match_spans(text: Column | str, other: Column | str, probes: Column) -> Column:
    """Evaluate an array of ``(start, other_start, length)`` probes, hashing each text only once.

    Each result reports whether the two spans are ``equal`` (constant time) and the longest common
    ``extension`` from their start offsets (logarithmic time). An out-of-bounds span never matches.
    A probe containing a null yields a null result, and a null array yields an empty array.
    """
    result_type = pa.list_(pa.struct({"equal": pa.bool_(), "extension": pa.int64()}))

    def evaluate_probe(
        text_hashes: PrefixHashes, other_hashes: PrefixHashes, probe: dict | None
    ) -> tuple | None:
        if probe is None or None in probe.values():
            return None
        start, other_start, length = probe.values()
        is_equal = text_hashes.same_span(start, other_hashes, other_start, length)
        return is_equal, text_hashes.common_extension(start, other_hashes, other_start)

    @arrow_udf("array<struct<equal:boolean,extension:long>>")
    def match(
        texts: pa.Array, other_texts: pa.Array, probe_lists: pa.Array
    ) -> pa.Array:
        powers, results = PowerTable(), []
        for *text_pair, row_probes in zip(texts, other_texts, probe_lists):
            text_hashes, other_hashes = (
                PrefixHashes(value.as_py() or "", powers) for value in text_pair
            )
            results.append(
                [
                    evaluate_probe(text_hashes, other_hashes, probe)
                    for probe in row_probes.as_py() or ()
                ]
            )
        return pa.array(results, result_type)

    return match(text, other, probes.cast(_PROBES_TYPE))
