"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``.sql`` file is one query over the raw tables registered as views under
their own names.  ``{ws}`` stands for a Unicode white-space character class
and ``{name}`` for the body of ``name.sql``, so a report can start from the
clean lines or the feature table without repeating them.  The test suite
runs these files in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

# Unicode White_Space characters, as an RE2 character class.
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


@cache
def load(name: str) -> str:
    """The full text of ``name.sql`` with includes expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

    def expand(m: re.Match) -> str:
        key = m.group(1)
        if key == "ws":
            return WHITE_SPACE_CLASS
        return load(key).strip().rstrip(";")

    return _INCLUDE.sub(expand, text)


# Shared building blocks rather than queries of their own.
HELPERS = {"feature_stages", "scored_candidates", "raw_dates", "typed_records"}


def query_names() -> list[str]:
    """Names of the queries with reference SQL."""
    return [n for n in names() if n not in HELPERS]
