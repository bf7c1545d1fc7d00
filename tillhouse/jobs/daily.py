"""The daily pipeline, as a single Spark application that any scheduler can run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from tillhouse.jobs.landing import copy_to_warehouse
from tillhouse.jobs.load import Loads, load_bronze
from tillhouse.jobs.marts import Models, build_marts
from tillhouse.quality.checks import CheckReport, run_checks
from tillhouse.quality.suite import MODEL_CHECKS
from tillhouse.sources.lake import Lake
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyRun:
    """The result of a daily run: processed loads, published models and the data quality report."""

    loads: Loads
    models: Models
    checks: CheckReport


def run_day(
    lake: Lake,
    start_date: date | str,
    end_date: date | str | None = None,
    warehouse: Warehouse | None = None,
) -> DailyRun:
    """Load the raw files for a date or date range, fully rebuild the marts, and run the checks.

    A failing stage raises and later stages are skipped. Every stage overwrites its own output, so
    the run is idempotent and safe to retry after any failure. Failed data quality checks neither
    raise nor block publishing the marts; inspect `checks.passed` for the result.
    """
    loads = load_bronze(lake, start_date, end_date)
    if warehouse is not None:
        silver_tables = {
            dataset: lake.silver(dataset).read_loads(dates)
            for dataset, dates in loads.items()
        }
        copy_to_warehouse(warehouse, silver_tables, replacing=loads)
    models = build_marts(lake)
    return DailyRun(loads, models, run_checks(models, MODEL_CHECKS))
