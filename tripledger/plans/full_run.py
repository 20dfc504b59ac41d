"""End-to-end pipeline: run the extract, silver and gold stages in sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripledger.plans.extract import LoadOptions, load_files
from tripledger.plans.gold import build_gold, gold_report
from tripledger.plans.silver import refresh_silver
from tripledger.sources.landing import list_files
from tripledger.sources.warehouse import Warehouse


def run_full_pipeline(
    warehouse: Warehouse,
    folder: str,
    year: int,
    load_options: LoadOptions = LoadOptions(),
    *,
    thousands: str | None = None,
    subtract_refunds: bool = False,
    per_trip: bool = False,
) -> DataFrame:
    """Load new exports for ``year`` from ``folder``, rebuild silver and gold, and return a report.

    Each stage reads the tables written by the previous one. A run interrupted at any point can be
    restarted and produces the same tables. Options are forwarded to the stages.
    """
    load_files(warehouse, list_files(warehouse.spark, folder), year, load_options)
    refresh_silver(warehouse, thousands=thousands, subtract_refunds=subtract_refunds)
    build_gold(warehouse, per_trip=per_trip)
    return gold_report(warehouse)
