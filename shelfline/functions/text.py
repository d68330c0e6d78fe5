"""String expressions for product names, category paths and comma-separated lists."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return F.nullif(text, F.lit(""))


def department(category: Column | str = "category") -> Column:
    """Return the top level of a category path."""
    return F.substring_index(category, "|", 1)


def category_ancestors(category: Column | str = "category") -> Column:
    """Return every prefix of a category path, from the department to the full path."""
    path = F.col(category) if isinstance(category, str) else category
    return F.transform(
        F.split(path, r"\|"),
        lambda _, index: F.call_function(
            "substring_index", path, F.lit("|"), index + 1
        ),
    )


def brand(product_name: Column | str = "product_name") -> Column:
    """Return the first word of a product name, in lowercase."""
    return F.lower(F.substring_index(F.trim(product_name), " ", 1))


def words(text: Column | str) -> Column:
    """Split text in any script into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def without_accents(text: Column) -> Column:
    """Strip accents from Latin letters, in both composed and decomposed form."""
    accented, combining_marks = (
        "".join(map(chr, range(*bounds))) for bounds in ((0xC0, 0x250), (0x300, 0x370))
    )
    base_letters = "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in accented
    )
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, text).otherwise(
        F.translate(text, accented + combining_marks, base_letters)
    )


def split_comma_list(text: Column | str) -> Column:
    """Split a comma-separated list and trim each item. Empty items keep their position."""
    return F.transform(F.split(text, ","), lambda item: F.trim(item))
