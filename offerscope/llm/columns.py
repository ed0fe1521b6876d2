"""Column expressions that operate within a single document and need no shuffle."""

from __future__ import annotations

import json
import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string and replace nulls with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def is_ascii(text: Column) -> Column:
    """Check whether the text contains only ASCII (single-byte) characters."""
    return length(text) == octet_length(text)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. The slower ``translate`` is used only for non-ASCII text."""
    return when(is_ascii(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all words from the text, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal of a nested type. Spark parses it once, during query planning."""
    return from_json(lit(json.dumps(value)), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, for any associative ``combine``.

    Appending to an array copies it, so a plain fold would be quadratic. Instead, each pass doubles
    the window that an element aggregates, so only a logarithmic number of passes is needed.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda item, index: when(index < stride, item).otherwise(
                combine(get(acc, index - stride), item)
            ),
        )

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(
            transform(levels, lambda n: F.pow(2, n).cast("int")), values, scan_step
        )

    return bind(items, scan)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names.

    The struct passes through a generator (``explode``) so that Catalyst does not re-evaluate it
    for each field or filter. Filters on the other columns are still pushed down.
    """
    temp_col = f"_{uuid.uuid4().hex}"
    exploded_df = df.withColumn(temp_col, explode(array(struct_col)))
    field_names = exploded_df.schema[temp_col].dataType.names
    return exploded_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)
