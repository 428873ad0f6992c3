"""Table-building jobs and the reports built on them.

Some reports carry reference SQL (DuckDB dialect) beside their code, in
``<name>.sql``, stating the same result over the landed tables registered
as views under their table names. :func:`reference_sql` returns it with
``{{other}}`` references to other reference queries expanded.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_REF = re.compile(r"\{\{(\w+)\}\}")


@cache
def reference_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return _REF.sub(lambda m: reference_sql(m.group(1)), text)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
