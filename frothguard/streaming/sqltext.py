"""Reference SQL of the streaming jobs' final tables (see ``plans.sqltext``)."""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    return (Path(__file__).parent / f"{name}.sql").read_text()
