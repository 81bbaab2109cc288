"""Load user-defined data quality checks from a JSON file.

The file contains a list of objects. Each has a unique `name`, the `table` to check, the `test`
type, and an optional `severity` (error or warn). Each type takes these additional fields:

    not_null, unique     column
    accepted_values      column, values
    relationships        column, to, and `field` if the parent column has a different name
    expression_is_true   expression, a row-level SQL condition
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import replace
from pathlib import Path
from typing import Any

from larder.quality import checks
from larder.quality.checks import ERROR, WARN, Check

EXAMPLE_TESTS = Path(__file__).with_name("example_tests.json")


def read_checks(path: str | Path) -> list[Check]:
    """Read check definitions from a local JSON file."""
    parsed_checks = list(
        map(parse_check, json.loads(Path(path).read_text(encoding="utf-8")))
    )
    if len({check.title for check in parsed_checks}) < len(parsed_checks):
        raise ValueError("The names of tests must not repeat.")
    return parsed_checks


def parse_check(declaration: Mapping[str, Any]) -> Check:
    """Parse a check definition. Raise ValueError for a missing, unknown or misspelt field."""
    params = dict(declaration)
    name = params.pop("name", None)
    severity = params.pop("severity", ERROR)
    if not name or severity not in (ERROR, WARN):
        raise ValueError(
            f"{declaration} needs a name, and a severity of {ERROR} or {WARN}."
        )
    factories = {
        "not_null": lambda table, column: checks.not_null(table, column)[0],
        "unique": lambda table, column: checks.unique(table, column)[0],
        "accepted_values": _accepted_values,
        "relationships": _relationships,
        "expression_is_true": _expression_is_true,
    }
    if params.get("test") not in factories:
        raise ValueError(f"The test {name} must be one of {', '.join(factories)}.")
    try:
        check = factories[params.pop("test")](**params)
    except TypeError as error:
        raise ValueError(f"The test {name} has the wrong members: {error}") from error
    return replace(check, title=name, severity=severity)


def _accepted_values(table: str, column: str, values: list) -> Check:
    if not values or not isinstance(values, list) or None in values:
        raise TypeError("values must be a list that is not empty and holds no null")
    return checks.accepted_values(table, column, values)


def _relationships(table: str, column: str, to: str, field: str | None = None) -> Check:
    return checks.relationship(table, column, to, field)


def _expression_is_true(
    table: str, expression: str, column: str | None = None
) -> Check:
    return Check(table, column, "expression_is_true", expression)
