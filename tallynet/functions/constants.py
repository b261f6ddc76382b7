"""Complex-type literals for query plans."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: object, schema: str) -> Column:
    """Build a single typed literal from a list or dict. ``lit`` would build it per element, without a schema."""
    return from_json(lit(json.dumps(value)), schema)
