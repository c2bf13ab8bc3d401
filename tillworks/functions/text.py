"""Surrogate key and slug generation."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.names import ColumnOrName, as_column

# The null placeholder and field separator for surrogate keys.
# Keys already stored in warehouses were hashed with these exact values.
KEY_NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"

# Regex replacements, applied in order, that turn lowercase text into an identifier.
SLUG_RULES = (("[ -]+", "_"), ("[^a-z0-9_]+", ""), ("^(?=[0-9])", "_"))

# All characters whose lowercase form starts with a-z. Translating only these avoids loading Unicode case tables.
UPPERCASE_LETTERS = (
    string.ascii_uppercase + "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"
)
LOWERCASE_LETTERS = string.ascii_lowercase + "ik"


def surrogate_key(
    fields: Sequence[ColumnOrName], nulls_as_empty: bool = False
) -> Column:
    """Generate a deterministic MD5 surrogate key from the fields.

    `nulls_as_empty` produces the legacy key, which doesn't distinguish null from the empty string.
    """
    null_placeholder = F.lit("" if nulls_as_empty else KEY_NULL_PLACEHOLDER)
    return F.md5(
        F.concat_ws(
            KEY_SEPARATOR,
            *(F.coalesce(as_column(f).cast("string"), null_placeholder) for f in fields)
        )
    )


def slugify(text: ColumnOrName) -> Column:
    """Convert free text to an identifier of a-z, 0-9 and underscores that doesn't start with a digit."""
    slug = F.translate(text, UPPERCASE_LETTERS, LOWERCASE_LETTERS)
    for pattern, replacement in SLUG_RULES:
        slug = F.regexp_replace(slug, pattern, replacement)
    return slug


def slugify_name(name: str) -> str:
    """Apply the `slugify` rules to a column name."""
    slug = name.lower()
    for pattern, replacement in SLUG_RULES:
        slug = re.sub(pattern, replacement, slug)
    return slug
