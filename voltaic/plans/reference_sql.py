"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is DuckDB SQL over the stored tables registered
as views under their names; it states the query's result directly (window
functions over all rows, exact kernel sums) rather than the way the Spark
operator computes it, so comparing the two checks the operator.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``.

    A file may start with lines ``-- uses: <query> AS <alias>``; each such
    query's SQL becomes a common table expression named ``<alias>`` and the
    rest of the file continues that ``WITH`` clause (with further ``, name AS
    (...)`` definitions or directly with ``SELECT``).
    """
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        path = SQL_DIR / "parts" / f"{name}.sql"
    return expand_uses(path.read_text())


def expand_uses(text: str) -> str:
    """Prefix SQL text with the common table expressions its ``-- uses:`` lines name."""
    uses = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            other, alias = (part.strip() for part in line.removeprefix("-- uses:").split(" AS "))
            uses.append(f"{alias} AS (\n{reference_sql(other)}\n)")
    if not uses:
        return text
    return "WITH " + ",\n".join(uses) + "\n" + text



def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
