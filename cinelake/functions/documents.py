"""Column expressions for movie documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.schemas import SCALAR_FIELDS

KEYWORD_LIST = "keywords.keywords"
REVIEW_LIST = "reviews.results"


def list_length(column_path: str) -> Column:
    """Return the length of an array column, or 0 if the array or its parent struct is null."""
    return F.coalesce(F.array_size(column_path), F.lit(0))


def has_keywords() -> Column:
    """Check whether the keyword array is non-empty, which makes a document searchable."""
    return list_length(KEYWORD_LIST) > 0


def keyword_names() -> Column:
    """Return the non-null keyword names in their original order, or null if the array is null."""
    return F.array_compact(F.col(KEYWORD_LIST)["name"])


def keyword_text() -> Column:
    """Join the non-null keyword names with single spaces, returning an empty string if there are none."""
    return F.concat_ws(" ", F.col(KEYWORD_LIST)["name"])


def list_lengths() -> dict[str, Column]:
    """Return a document's n_keywords and n_reviews expressions, keyed by column name."""
    return {
        "n_keywords": list_length(KEYWORD_LIST),
        "n_reviews": list_length(REVIEW_LIST),
    }


def flatten_document() -> list[Column]:
    """Flatten a document into report columns: its scalar fields plus its keyword and review counts."""
    return [
        *map(F.col, SCALAR_FIELDS),
        *(length.alias(name) for name, length in list_lengths().items()),
    ]
