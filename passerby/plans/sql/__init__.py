"""Reference SQL implementations of the reports, written in DuckDB's dialect against the raw tables.

The queries favour clarity over speed and share no code with the Spark plans, so they serve as an independent
test oracle. A query can use the CTEs defined in ``shared/`` and reference another report as ``{report_name}``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SHARED_TABLES = ("sites", "footfall", "demographics", "affinity", "inbox", "filters")


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query`` to form a complete statement."""
    ctes = ",\n".join(
        (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8")
        for name in _SHARED_TABLES
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query}\n)"


def load_statements() -> dict[str, str]:
    """Load the complete statement for each report that has a SQL file, keyed by report name."""
    return {
        path.stem: with_shared_ctes(_load_query(path.stem))
        for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def _load_query(name: str) -> str:
    query = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda match: _load_query(match[1]), query)
