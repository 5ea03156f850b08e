"""Array literals of arbitrary length."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def json_array_literal(elements: Iterable[str], element_type: str) -> Column:
    """Build an array literal from JSON-encoded elements.

    Spark constant-folds this into one literal, whereas ``array(lit(...), ...)`` costs one JVM call per element.
    """
    return from_json(lit(f"[{','.join(elements)}]"), f"array<{element_type}>")


def array_literal(values: Iterable[int | float | str], element_type: str) -> Column:
    """Build an array literal from numbers or strings."""
    return json_array_literal(map(json.dumps, values), element_type)
