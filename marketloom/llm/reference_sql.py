"""DuckDB reference queries that independently validate the parts of the corpus jobs expressible in SQL."""

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def load_reference_sql(name: str) -> str:
    """Load the query in ``sql/<name>.sql``. It expects each input table as a view of the same name."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
