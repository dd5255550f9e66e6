"""Ingest, join, store and analyse hourly electricity consumption and spot prices with Spark."""

from wattledger.settings import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
