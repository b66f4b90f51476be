"""Load the reference SQL that defines each query's expected result.

Most queries have a companion DuckDB ``.sql`` file, written for clarity rather than scale. The tests compare
each query's output against it. A file declares its dependencies in a ``-- uses:`` line, where
``one AS other`` substitutes ``one`` for ``other`` in all subsequent CTEs.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` with its dependencies inlined as CTEs. It expects views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, cte_name: str) -> None:
        sql = SQL_FILES[file_stem].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency.split()[0], dependency.split()[-1])
        ctes.setdefault(cte_name, sql)

    add_cte(name, name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
