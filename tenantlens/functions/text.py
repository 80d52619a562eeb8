"""Helpers for null and empty strings, substring matching and ordered replacements."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collate,
    collect_set,
    from_json,
    lit,
    lower,
    map_from_arrays,
    replace,
    sort_array,
    try_element_at,
    when,
    zeroifnull,
)

ColumnOrName = Column | str
Replacements = Sequence[tuple[str, str]]


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string so both are grouped and counted as the same value."""
    return coalesce(text, lit(""))


def normalize_case(text: ColumnOrName) -> Column:
    """Lowercase text and replace null with an empty string, for comparing addresses and ids."""
    return null_to_empty(lower(text))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return a filter predicate that matches non-null, non-empty strings."""
    return as_column(text) != ""


def is_true(condition: ColumnOrName) -> Column:
    """Return a non-nullable boolean, treating null as false."""
    return coalesce(condition, lit(False))


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Check whether ``text`` contains any of the substrings."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def first_matching_label(
    text: ColumnOrName,
    rules: Mapping[str, Sequence[str]],
    otherwise: str | None = None,
    ignore_case: bool = False,
) -> Column:
    """Return the first label in ``rules`` with a substring that occurs in ``text``."""
    text_col = lower(text) if ignore_case else as_column(text)
    case_expr = when(text_col.isNull(), otherwise)
    for label, substrings in rules.items():
        search_terms = (
            [substring.lower() for substring in substrings]
            if ignore_case
            else substrings
        )
        case_expr = case_expr.when(contains_any(text_col, search_terms), label)
    return case_expr.otherwise(otherwise)


def value_for(
    key: ColumnOrName, values: Mapping[str, object], value_type: str
) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    lookup_map = map_from_arrays(lit(list(values)), lit(list(values.values())))
    return try_element_at(lookup_map.cast(f"map<string, {value_type}>"), as_column(key))


def replace_in_order(
    text: Column, replacements: Replacements, ignore_case: bool = False
) -> Column:
    """Apply literal replacements sequentially, each to the result of the previous one.

    The replacements are a single array value in the query plan, so any number is supported.
    """
    pairs = from_json(lit(json.dumps(list(replacements))), "array<array<string>>")

    def apply_replacement(acc: Column, pair: Column) -> Column:
        if not ignore_case:
            return replace(acc, pair[0], pair[1])
        return replace(collate(acc, "UTF8_LCASE"), pair[0], pair[1]).cast("string")

    return aggregate(pairs, text, apply_replacement)


def concat_sorted_distinct(column: ColumnOrName, separator: str = ", ") -> Column:
    """Aggregate a group's distinct non-null values into a sorted, delimited string."""
    return array_join(sort_array(collect_set(column)), separator)


def count_non_null_entries(array_col: ColumnOrName) -> Column:
    """Count the non-null elements of an array, returning 0 for a null array."""
    return zeroifnull(array_size(array_compact(array_col))).cast("bigint")


def decimal_number(text: ColumnOrName, number_type: str) -> Column:
    """Parse a number with ``.`` as the decimal separator in any locale. Return null if invalid."""
    text = as_column(text)
    return when(
        text.rlike(r"^-?\d+(\.\d+)?([eE][-+]?\d+)?\z"), text.try_cast(number_type)
    )
