"""DuckDB reference queries for the jobs, run against views named after the source tables.

The statements are deliberately naive and share no logic with the jobs they validate. A `{{name}}`
placeholder includes the statement in `name.sql` as a subquery.
"""

import re
from importlib.resources import files


def expand_includes(sql: str) -> str:
    """Replace each `{{name}}` placeholder in `sql` with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)


def statement(name: str) -> str:
    """Load `<name>.sql` and expand its includes."""
    return expand_includes(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def statement_names() -> set[str]:
    """Return the names accepted by `statement`."""
    file_names = (file.name for file in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}
