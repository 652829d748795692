"""Reference SQL kept beside the jobs, for checking them with an independent engine.

Each ``.sql`` file in this folder states one job's result in plain SQL over the
plant tables as views. A file may embed another with ``{{name}}``, which is
replaced by that file's text as a parenthesised subquery.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{([a-z_]+)\}\}")


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(\n" + reference_sql(m.group(1)) + ")", text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
