"""DuckDB SQL reference implementations that independently define each query's expected result.

Each statement is stored in ``sql/<name>.sql`` next to the code it describes, and references the input
tables by name. A ``${other}`` placeholder expands to another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def load_statement(name: str) -> str:
    """Load the named statement and recursively expand its subquery placeholders."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
