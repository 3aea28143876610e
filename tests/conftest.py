"""Fixtures of the test suite (defined in support.py)."""

from support import data_root, sf0001, sf001, spark

__all__ = ["data_root", "sf0001", "sf001", "spark"]
