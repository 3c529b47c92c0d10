"""Helpers for converting Python configuration values to literal columns."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a typed literal column from a list or dictionary, which may be nested or empty."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def map_lookup(
    key: Column, mapping: Mapping[str, Any], value_type: str = "string"
) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    return F.try_element_at(
        typed_literal(dict(mapping), f"map<string,{value_type}>"), key
    )
