"""Data quality: model checks, quarantine, pre-publish validation, reconciliation and profiling."""
