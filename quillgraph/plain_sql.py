"""Reference implementations of the jobs in plain DuckDB SQL.

The statements are stored in ``sql/<job>.sql`` next to the jobs. They are written for clarity rather than
scale; the tests compare each job with its statement. A ``-- include: <name>`` line expands to
the common table expressions in ``jobs/sql/shared/<name>.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
SHARED_SQL_DIR = PACKAGE_DIR / "jobs" / "sql" / "shared"
INCLUDE_PATTERN = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def load_statements() -> dict[str, str]:
    """Load all available SQL statements with includes expanded, keyed by job name."""
    return {
        path.stem: _expand_includes(path)
        for path in sorted(PACKAGE_DIR.glob("*/sql/*.sql"))
    }


def _expand_includes(path: Path) -> str:
    return INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(SHARED_SQL_DIR / f"{match[1]}.sql").rstrip(),
        path.read_text(encoding="utf-8"),
    )
