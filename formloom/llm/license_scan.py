"""Detect license statements and rights reservations in text using ordered signature rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_distinct, array_sort
from pyspark.sql.pandas.types import from_arrow_type

from formloom.llm.batches import apply_text_udf
from formloom.llm.columns import isolate_input_columns
from formloom.llm.license_rules import SIGNATURES
from formloom.llm.signatures import SignatureMatch, SignatureMatcher, Signature
from formloom.llm.terms import TERM_PATTERN, normalize_texts

_DETECTION_TYPE = pa.struct(
    {
        "rule": pa.int32(),
        "label": pa.string(),
        "confidence": pa.float64(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


@isolate_input_columns("text")
def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add ``n_words``, all ``detections``, and ``licenses``, the sorted distinct labels of unsuppressed detections.

    Each detection has ``rule`` (its index in ``signatures``), ``label``, ``confidence``, ``word`` (the index of its
    first word), ``start`` and ``end`` (code point offsets in the text), and ``suppressed`` (whether an overlapping
    detection overrides it, see ``SignatureMatcher.resolve``). Indices and offsets are zero-based. A null or empty text
    yields zero words and two empty arrays. Each text is scanned once, without a shuffle.
    """
    signatures = tuple(signatures)

    def scan(texts: pa.Array) -> pa.Array:
        return scan_texts(texts, signatures)

    scanned_df = docs.withColumn(
        "scan",
        apply_text_udf(
            docs.sparkSession, scan, from_arrow_type(_SCAN_RESULT_TYPE).simpleString()
        ),
    )
    unsuppressed = F.filter("scan.detections", lambda detection: ~detection.suppressed)
    return scanned_df.select(
        *docs.columns, "scan.*", distinct_labels(unsuppressed).alias("licenses")
    )


def distinct_labels(detections: Column) -> Column:
    return array_sort(array_distinct(array_compact(detections["label"])))


def scan_texts(
    texts: pa.Array, signatures: tuple[Signature, ...] = SIGNATURES
) -> pa.Array:
    """Return ``n_words`` and ``detections`` for each text in a batch."""
    matcher, results = _get_matcher(signatures), []
    for text, normalized in zip(texts, normalize_texts(texts)):
        terms = normalized.split()
        matches = matcher.detect(b" ".join(terms).decode())
        results.append(
            (
                len(terms),
                (
                    _locate_detections(
                        text.as_py(), matches, matcher.resolve(matches), signatures
                    )
                    if matches
                    else []
                ),
            )
        )
    return pa.array(results, _SCAN_RESULT_TYPE)


@lru_cache(maxsize=1)
def _get_matcher(signatures: tuple[Signature, ...]) -> SignatureMatcher:
    """Return a cached matcher, so that each Python worker reuses its compiled rules across tasks."""
    return SignatureMatcher(signatures)


def _locate_detections(
    text: str,
    matches: Sequence[SignatureMatch],
    unsuppressed: set[SignatureMatch],
    signatures: Sequence[Signature],
) -> list[tuple]:
    boundary_indices = {
        term_idx for match in matches for term_idx in (match.first, match.stop - 1)
    }
    spans = {
        i: term.span()
        for i, term in enumerate(
            islice(TERM_PATTERN.finditer(text), max(boundary_indices) + 1)
        )
        if i in boundary_indices
    }

    def to_detection(match: SignatureMatch) -> tuple:
        signature = signatures[match.rule]
        start = spans[match.first][0]
        end = spans[match.stop - 1][1]
        return (
            match.rule,
            signature.label,
            signature.confidence,
            match.first,
            start,
            end,
            match not in unsuppressed,
        )

    return list(map(to_detection, matches))
