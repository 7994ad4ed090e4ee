"""Sources: landed API pages, stored tables and the paged API itself."""

from fundwise.sources.pages import landed_records, parse_pages, unnest_records
from fundwise.sources.tables import read_table

__all__ = ["landed_records", "parse_pages", "read_table", "unnest_records"]
