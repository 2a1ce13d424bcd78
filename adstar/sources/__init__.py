"""Typed reads of feeds and landed payloads, and the star-schema storage."""

from adstar.sources.payloads import (
    explode_payloads, json_feed_scan, parse_payload, quarantined_payloads, read_payload_files,
)
from adstar.sources.tables import Tables, read_table
from adstar.sources.warehouse import LoadError, Warehouse, require_not_null

__all__ = [
    "LoadError", "Tables", "Warehouse", "explode_payloads", "json_feed_scan", "parse_payload",
    "quarantined_payloads", "read_payload_files", "read_table", "require_not_null",
]
