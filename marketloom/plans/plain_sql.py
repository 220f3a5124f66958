"""Reference DuckDB SQL for each job's expected output, used as an independent check of the Spark plans.

Each query file is named after its job. Its first line may declare dependencies, as in ``-- uses: quotes, entries``,
which are prepended as common table expressions (CTEs). A dependency is looked up in the query's folder and then in
``sql/shared``. A dotted name such as ``house.panels`` is a variant that defines the CTE ``panels``.

DuckDB divides decimals as doubles. Where a result needs exact rounding, the SQL first rounds to ten or twelve
decimal places so that floating-point error does not affect ties.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
USES_DIRECTIVE = "-- uses:"


def load_plain_sql(name: str, folder: Path = SQL_DIR) -> str:
    """Load ``<folder>/<name>.sql`` with its CTEs. The query expects the input tables as views of the same names."""
    query = (folder / f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    _collect_dependencies(query, folder, ctes)
    if not ctes:
        return query
    definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"


def _collect_dependencies(query: str, folder: Path, ctes: dict[str, str]) -> None:
    first_line = query.partition("\n")[0]
    if not first_line.startswith(USES_DIRECTIVE):
        return
    for name in first_line.removeprefix(USES_DIRECTIVE).replace(",", " ").split():
        local_path = folder / f"{name}.sql"
        body = (
            local_path if local_path.exists() else SQL_DIR / "shared" / local_path.name
        ).read_text(encoding="utf-8")
        _collect_dependencies(body, folder, ctes)
        ctes.setdefault(name.rpartition(".")[2], body)
