"""Spark-native reconciliation of a multi-year capital programme against its budget."""

from fundflow.config import DEFAULT, Programme

__all__ = ["DEFAULT", "Programme"]
