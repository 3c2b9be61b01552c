"""Plain SQL statements of what the jobs return, used to check them in tests.

Each ``<name>.sql`` file states one job's result over the input tables as
DuckDB reads them (registered as views under their table names). Two shared
statements are written out once and put in front as common table
expressions when a file reads them: ``typed_lines`` (every export line typed
by the cleaning rules) and ``cleaned`` (the cleaned reservations).
"""

from __future__ import annotations

import re
from importlib import resources

# Shared statements by the name files refer to them, in dependency order.
_SHARED = {"typed_lines": "typed_lines", "cleaned": "cleaned_reservations"}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    shared = {f"{v}.sql" for v in _SHARED.values()}
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name not in shared)


def _uses(body: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", body) is not None


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The reference statement of job ``name``, self-contained."""
    body = _strip_comments(_text(name)).strip()
    needed = []
    for alias, file in _SHARED.items():
        if _uses(body, alias) or any(_uses(_text(f), alias) for a, f in _SHARED.items()
                                     if a != alias and _uses(body, a)):
            needed.append((alias, file))
    if not needed:
        return body
    ctes = ",\n".join(f"{alias} AS (\n{_strip_comments(_text(file)).strip()}\n)"
                      for alias, file in needed)
    m = re.match(r"(?is)^WITH\s+(RECURSIVE\s+)?", body)
    if m:
        return f"WITH RECURSIVE {ctes},\n{body[m.end():]}"
    return f"WITH RECURSIVE {ctes}\n{body}"
