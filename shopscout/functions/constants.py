"""Small lookup tables embedded in the query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, lit


def lookup_constant(values: Sequence[int], index: Column) -> Column:
    """Return ``values[index]``. The list is sent to the JVM as one JSON string, which Spark constant-folds."""
    return get(
        from_json(lit(json.dumps(list(values))), "array<bigint>"), index.cast("int")
    )
