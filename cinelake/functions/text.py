"""Column expressions for tokenizing and normalizing text and for parsing titles and genres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating site's placeholder for a movie with no genres.
NO_GENRES = "(no genres listed)"

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Lowercase the text and tokenize it into maximal runs of Unicode letters or numbers, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words (runs of Unicode letters or numbers) in the text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast("long")


def label(text: Column) -> Column:
    """Lowercase and trim text for tag and search matching."""
    return F.trim(F.lower(text))


def normalize_alphanumeric(text: Column) -> Column:
    """Lowercase the text and remove everything except Unicode letters and numbers."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "")


def genre_list(genres: Column) -> Column:
    """Split a '|'-delimited string into an array of distinct, non-empty genres; empty for null."""
    return F.array_distinct(
        F.array_remove(F.split(F.coalesce(genres, F.lit("")), r"\|"), "")
    )


def genres_or_placeholder(genres: Column) -> Column:
    """Return the genre array, defaulting to the site's placeholder if it is empty or null."""
    return F.when(F.size(genres) > 0, genres).otherwise(F.array(F.lit(NO_GENRES)))


def title_year(title: Column) -> Column:
    """Extract the year from a catalogue title that ends in ' (yyyy)'; null otherwise."""
    return F.nullif(F.regexp_extract(title, r" \((\d{4})\) *\z", 1), F.lit(""))


def title_name(title: Column) -> Column:
    """Return a catalogue title up to the first ' (', moving a trailing ', The' to the front."""
    name = F.substring_index(title, " (", 1)
    with_leading_article = F.concat(
        F.lit("The "), F.left(name, F.length(name) - len(", The"))
    )
    return F.when(name.endswith(", The"), with_leading_article).otherwise(name)


def titles_match(catalog_title: Column, document_title: Column) -> Column:
    """Return whether the titles match, allowing trailing ' (...)' groups and spaces in the catalogue title."""
    suffix = F.substr(catalog_title, F.length(document_title) + 1)
    is_match = catalog_title.startswith(document_title) & suffix.rlike(
        r"\A(?: \([^()]*+\))*+ *\z"
    )
    return F.coalesce(is_match, F.lit(False))
