"""Readers for the shop's source tables (Parquet and JDBC) and the JDBC sink."""

from ledgerline.sources.tables import (
    ShopSources,
    read_source,
    read_sources,
    stream_source,
)
from ledgerline.sources.jdbc import read_jdbc_ranges, write_jdbc_pages

__all__ = [
    "ShopSources",
    "read_jdbc_ranges",
    "read_source",
    "read_sources",
    "stream_source",
    "write_jdbc_pages",
]
