"""Readers for the input tables."""
from feedlens.sources.tables import (
    POST_SCHEMA,
    read_accounts,
    read_brands,
    read_export_files,
    read_partner_results,
    read_posts,
    read_search_results,
    read_table,
    table_path,
)

__all__ = [
    "POST_SCHEMA",
    "read_accounts",
    "read_brands",
    "read_export_files",
    "read_partner_results",
    "read_posts",
    "read_search_results",
    "read_table",
    "table_path",
]
