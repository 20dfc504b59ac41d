"""Personal data (PII) detection using weak supervision.

Fixed rules match unambiguous e-mail addresses, IP addresses, card numbers and international phone
numbers. Looser patterns generate further candidates: local phone numbers, national ids, spelled-out
addresses and names. Regex, gazetteer and context labelers vote on all candidates, and a classifier
trained on the votes from the whole corpus decides which of the uncertain ones to accept.

The texts are read once and never shuffled. Only the counts of distinct evidence patterns are
collected to the driver, and the set of labelers bounds the number of patterns.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.arrays import to_strings
from tripledger.llm.label_model import SpanClassifier, train
from tripledger.llm.labelers import evidence
from tripledger.llm.spans import find_candidate_spans
from tripledger.runtime import materialize, prepare_workers

_CANDIDATES_SCHEMA = "array<struct<kind: string, start: int, end: int, certain: boolean, evidence: long>>"
_CANDIDATE_ARROW_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("certain", pa.bool_()),
        ("evidence", pa.int64()),
    ]
)


def find_personal_data(docs: DataFrame, *, min_probability: float = 0.8) -> DataFrame:
    """Return ``doc_id`` and the personal data ``spans`` found in each row's full text.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``certain`` flag
    for fixed-rule matches, and the classifier's ``probability``. Spans are sorted by start, then by
    kind; ``certain`` spans of different kinds may overlap.

    Null or empty texts have no spans. Rows with a null or duplicate id are processed normally, and
    other columns are ignored.
    """
    candidates = materialize(generate_candidate_spans(docs))
    return filter_candidate_spans(
        candidates, fit_span_classifier(candidates), min_probability
    )


def generate_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``candidates`` for each row, with labeler votes as ``evidence``."""
    prepare_workers(docs.sparkSession)
    return docs.select(
        "doc_id",
        F.arrow_udf(_extract_candidates, _CANDIDATES_SCHEMA)("text").alias(
            "candidates"
        ),
    )


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    patterns = candidates.select(F.explode("candidates.evidence").alias("pattern"))
    return train(dict(patterns.groupBy("pattern").count().collect()))


def filter_candidate_spans(
    candidates: DataFrame, classifier: SpanClassifier, min_probability: float
) -> DataFrame:
    """Keep candidates that are flagged ``certain`` or score at least ``min_probability``."""

    def score_span(span: Column) -> Column:
        bit_weights = enumerate(classifier.weights)
        terms = (
            F.getbit(span["evidence"], F.lit(bit)) * weight
            for bit, weight in bit_weights
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(classifier.bias))))
        return span.withField("probability", probability).dropFields("evidence")

    def is_accepted(span: Column) -> Column:
        return span["certain"] | (span["probability"] >= min_probability)

    spans = F.filter(F.transform("candidates", score_span), is_accepted)
    return candidates.select("doc_id", spans.alias("spans"))


def _extract_candidates(texts: pa.Array) -> pa.Array:
    rows = (
        [(*span, evidence(text, span)) for span in find_candidate_spans(text)]
        for text in to_strings(texts)
    )
    return pa.array(rows, pa.list_(_CANDIDATE_ARROW_TYPE))
