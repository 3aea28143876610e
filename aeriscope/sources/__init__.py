"""Inputs: CSV exports, table catalogs and required-input checks."""

from aeriscope.sources.catalog import MissingInputsError, load_catalog, load_required
from aeriscope.sources.csv import NULL_TOKENS, read_csv

__all__ = ["MissingInputsError", "load_catalog", "load_required", "NULL_TOKENS", "read_csv"]
