"""End-to-end jobs. Each job wires readers, operators and writers for one purpose.

Some jobs ship a SQL statement (``<job>.sql`` beside the job module) that states the same
result in plain SQL over the source tables; :func:`sql_text` returns it. It is used to
check the job against an independent SQL engine. ``@{other_job}`` in a statement stands for the
statement of another job, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"@\{(\w+)\}", lambda job: f"({sql_text(job[1])})", text)


def sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
