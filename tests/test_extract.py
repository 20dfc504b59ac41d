"""Tests for the extract stage. All malformed files are synthetic."""

from __future__ import annotations

import pytest

from tests.builders import write_export, collect_sorted_rows
from tripledger.plans.deliveries import null_token_counts
from tripledger.plans.layers import import_raw
from tripledger.schema import PAYMENTS


def test_null_tokens_are_counted_under_duplicate_header(spark, tmp_path):
    write_export(tmp_path, PAYMENTS, "amount amount", ["1", "N/A"])
    counts_df = null_token_counts(spark, str(tmp_path), 2025)
    assert collect_sorted_rows(counts_df) == [("payments", "Valor", "N/A", 1)]
