"""Quality filtering in Spark SQL: text metrics, two fixed base rules and a learned decision list.

Texts are never truncated, and each row is evaluated on its text alone, so null or duplicate ids and
duplicate rows need no special handling. A null or empty text scores 0 on every metric and is rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm import decision_list
from cinelake.llm.columns import WORD_PATTERN, let, null_to_empty, words
from cinelake.llm.decision_list import Rule
from cinelake.operators.ranking import max_row_per_key
from cinelake.storage import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Ratio features available to learned rules, as (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    id_column: str = "doc_id",
    text: str = "text",
) -> list[Rule]:
    """Learn rules to reject documents that pass the base rules but have quality 0 in `labels`.

    Trains on at most `max_examples` labelled documents, sampled by id hash. Null ids and null labels
    are dropped. Examples are deduplicated by id, keeping the worst label and the longest text.
    Returns no rules unless both classes are present.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"),
        (F.col("quality").cast("int") == 0).alias("target"),
    ).dropna()
    sample = valid_labels.orderBy(F.xxhash64("id"), "target").limit(max_examples)
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text).alias("text")
    ).join(F.broadcast(sample), "id")
    metrics = _compute_metrics(texts, "text").filter(~F.col("base_failed"))
    feature_columns = ["n_words", *RATIOS]
    examples = max_row_per_key(
        metrics.select("row.id", "row.target", *feature_columns),
        ["id"],
        ["target", *feature_columns],
    )
    examples = materialize(
        examples.withColumn("held_back", F.pmod(F.hash("id"), F.lit(3)) == 0),
        "examples",
    )
    return decision_list.learn_rules(examples.coalesce(1), feature_columns)


def apply_quality_rules(
    documents: DataFrame, rules: Sequence[Rule], text: str = "text"
) -> DataFrame:
    """Add `COUNT_COLUMNS`, base_failed, kept and reason to every row, replacing columns with those names.

    The base rules reject texts with fewer than 10 words or with over 20% of their words in 5-word windows
    that repeat within the text. reason is 'base', the first matching learned rule, or null if the row is kept.
    """
    evaluated = _evaluate_rules(documents, rules, text)
    added_columns = [*COUNT_COLUMNS, "base_failed", "kept", "reason"]
    input_columns = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in added_columns
    ]
    return evaluated.select(*input_columns, *added_columns)


def drop_rejected(
    documents: DataFrame, rules: Sequence[Rule], text: str = "text"
) -> DataFrame:
    """Return the rows that `apply_quality_rules` marks as kept, unchanged. Does not shuffle."""
    return _evaluate_rules(documents, rules, text).filter("kept").select("row.*")


def _evaluate_rules(
    documents: DataFrame, rules: Sequence[Rule], text: str
) -> DataFrame:
    reason = F.when(F.col("base_failed"), "base").otherwise(
        decision_list.first_match(rules)
    )
    return _compute_metrics(documents, text).withColumns(
        {"kept": reason.isNull(), "reason": reason}
    )


def _compute_metrics(documents: DataFrame, text: str) -> DataFrame:
    """Return each input row as a `row` struct, along with its counts, ratios and base_failed."""
    # Emit the counts through a generator so that predicate pushdown cannot cause them to be recomputed.
    counts = F.inline(
        F.transform(
            F.array(words(text)),
            lambda word_array: _text_counts(null_to_empty(text), word_array),
        )
    )
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return documents.select(F.struct("*").alias("row"), counts).withColumns(
        {**ratios, "base_failed": base_failed}
    )


def _text_counts(text: Column, word_array: Column) -> Column:
    def build_counts(lines: Column) -> Column:
        counts = {
            "n_words": F.size(word_array),
            "word_chars": F.length(F.concat_ws("", word_array)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(word_array),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        build_counts,
    )


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by windows that repeat within the text. Windows are compared by 64-bit hash."""
    starts = F.sequence(F.lit(0), F.size(word_array) - REPEAT_WINDOW)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(word_array[start + n] for n in range(REPEAT_WINDOW))
        ),
    )

    def count_from_hashes(windows: Column) -> Column:
        indexed = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeats,
            let(let(F.sort_array(indexed), _repeated_starts), _count_covered_words),
        ).otherwise(0)

    return F.when(
        F.size(word_array) > REPEAT_WINDOW, let(hashes, count_from_hashes)
    ).otherwise(0)


def _repeated_starts(ordered: Column) -> Column:
    """Return the start positions of duplicate windows in ascending order. `ordered` must be sorted by window hash."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        return (F.get(ordered, i - 1).window == entry.window) | (
            F.get(ordered, i + 1).window == entry.window
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda total, n: total + n)
