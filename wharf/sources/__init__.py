"""Sources: delimited files, staging folders, catalog tables, JDBC and file listings."""
from wharf.sources.files import file_inventory

__all__ = [
    "file_inventory",
]
