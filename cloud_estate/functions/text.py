"""Name templates and string helpers."""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from cloud_estate.conventions import TEMPLATE_FIELDS

# Escape sequence that keeps a literal brace from being read as a placeholder during rendering.
_ESCAPED_BRACE = "{_"


def all_non_empty(*columns: Column) -> Column:
    """Return whether all the string columns are non-null and non-empty."""
    condition = F.lit(True)
    for column in columns:
        condition &= column.isNotNull() & (column != "")
    return condition


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def concat_sorted(items: Column) -> Column:
    """Sort the non-null items and join them with commas."""
    return F.array_join(F.sort_array(items), ",")


def differing_fields(fields: Sequence[str], left: Column, right: Column) -> Column:
    """Return the names of the fields that differ between two structs, using null-safe equality."""
    names = [F.when(~left[field].eqNullSafe(right[field]), field) for field in fields]
    return F.array_compact(F.array(*names))


def escape_template(text: Column) -> Column:
    """Escape a string into a compiled template that renders verbatim, including placeholders."""
    return F.replace(text, F.lit("{"), F.lit(_ESCAPED_BRACE))


def compile_template(template: Column) -> Column:
    """Compile a name template for `fill_template` by escaping non-placeholder opening braces."""
    placeholder_pattern = "|".join(map(re.escape, TEMPLATE_FIELDS))
    return F.regexp_replace(template, rf"(?!{placeholder_pattern})\{{", _ESCAPED_BRACE)


def fill_template(template: Column, column_prefix: str = "") -> Column:
    """Render a compiled template, substituting the row's deployment inputs verbatim.

    Nulls render as empty strings. `column_prefix` is prepended to the input column names to
    support inputs nested in a struct.
    """
    for placeholder, column_name in TEMPLATE_FIELDS.items():
        value = escape_template(F.coalesce(column_prefix + column_name, F.lit("")))
        template = F.replace(template, F.lit(placeholder), value)
    return F.replace(template, F.lit(_ESCAPED_BRACE), F.lit("{"))
