"""Results of some queries written as DuckDB SQL over the raw exports.

``layers.sql`` defines the flattened events as common table expressions; every
other file is the final SELECT of one query and is named after it. They state, in an
independent engine, what the Spark jobs compute, and the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "layers")
