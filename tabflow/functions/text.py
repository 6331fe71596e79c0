"""Dictionary lookups and header romanization."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    from_json,
    ifnull,
    lit,
    lower,
    map_from_arrays,
    split,
    transform,
    try_element_at,
)


def lookup_value(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small dictionary, returning null if it is not found."""
    if not mapping:
        return lit(None)
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup_map, key)


def romanize(header: Column, transliterations: Mapping[str, str]) -> Column:
    """Replace each mapped character with its romanized syllable, then lowercase the result."""
    if not transliterations:
        return lower(header)
    lookup_map = from_json(lit(json.dumps(transliterations)), "map<string, string>")
    characters = split(header, "")
    syllables = transform(
        characters, lambda char: ifnull(try_element_at(lookup_map, char), char)
    )
    return lower(array_join(syllables, ""))
