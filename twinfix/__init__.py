"""Pairing and auditing position reports of SIMs that share a vessel, on Spark."""

__version__ = "0.1.0"
