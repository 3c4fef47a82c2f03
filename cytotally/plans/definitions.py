"""Load the reference SQL definitions that the queries are tested against."""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\$\{(\w+)\}")


def definition(name: str, package: str = "cytotally.plans") -> str:
    """Read ``sql/<name>.sql`` from a package, recursively expanding ``${other}`` includes."""
    template = (resources.files(package) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return _INCLUDE.sub(lambda match: "\n" + definition(match[1]), template)
