"""DuckDB statements that state what some reward queries return.

They read the source tables registered as views under their own names and are
used to cross-check the Spark operators on small data. A statement may embed
another as ``{name}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


@cache
def reference_sql(name: str) -> str:
    """The statement in ``name.sql`` with embedded statements expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
