"""DataFrame-to-DataFrame jobs of the mart, grouped by layer and purpose."""

from pathlib import Path

_MART_TABLES_SQL = (Path(__file__).with_name("mart_tables.sql")).read_text()


def with_mart_tables(select: str) -> str:
    """Prefix a DuckDB SELECT with the CTEs that define the mart tables over
    the raw feeds (see ``mart_tables.sql``)."""
    return _MART_TABLES_SQL.rstrip() + "\n" + select.strip() + "\n"
