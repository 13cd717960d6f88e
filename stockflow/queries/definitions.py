"""Reference SQL definitions of the queries, which the tests run on DuckDB as an independent check.

Definitions favour readability over performance. A definition can read others as CTEs by listing
them in a comment line that starts with ``-- uses:``. It can also inline one as a subquery with
``@name``, which lets it override that definition's input tables.
"""

import re
from pathlib import Path

FOLDER = Path(__file__).with_name("sql")


def definition(name: str, *folders: Path) -> str:
    """Build self-contained SQL for a definition. ``folders`` are searched after ``FOLDER``."""
    files = {
        file.stem: file
        for folder in (*folders, FOLDER)
        for file in folder.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"(?m)^-- uses:(.*)", sql))
        ):
            collect_ctes(dependency)
        inlined_sql = re.sub(
            r"@(\w+)", lambda match: f"({definition(match[1], *folders)})", sql
        )
        ctes.setdefault(cte_name, inlined_sql)

    collect_ctes(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
