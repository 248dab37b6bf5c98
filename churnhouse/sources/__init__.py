"""Reading raw extracts, storing layer tables and exporting serving tables."""

from churnhouse.sources.raw import Extracts, read_extract, read_extracts

__all__ = ["Extracts", "read_extract", "read_extracts"]
