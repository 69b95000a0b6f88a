"""Tests for quality statistics against a brute-force reference, and for learned rules on held-out data."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinelake.llm import decision_list, quality
from cinelake.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    uses_python_workers,
    remove_repeated_windows,
    words,
)
from tests.support import assert_rows


def reference_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_repeated_words = len(tokens) - len(remove_repeated_windows([text], 5)[0])
    base_failed = len(tokens) < 10 or 100 * n_repeated_words > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
        not base_failed,
    )


def test_base_statistics_match_reference(spark):
    repeated_phrase = "a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 9),
        random_text(1, 10),
        "x " * 5,
        "x " * 6,
        "#1 <b>\n\n \n#1 <b>\n \n#1 <b>\r\n#1 <b>",
    ]
    texts += [
        f"{repeated_phrase} {random_text(2, n)} {repeated_phrase}" for n in (39, 40)
    ] + [random_text(3, 50_000, vocabulary=20)]
    texts += [random_text(seed, 60, vocabulary=3) for seed in range(20)]
    actual_df = quality.apply_quality_rules(make_df(spark, list(enumerate(texts))), [])
    assert not uses_python_workers(actual_df)
    assert_rows(
        actual_df.drop("text", "reason"),
        [(doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)],
    )


def test_sequential_covering_learns_conjunction_and_second_rule_despite_noise(spark):
    features = {
        name: F.pmod(F.hash("id", F.lit(name)), F.lit(20))
        for name in ("x", "y", "z", "noise")
    }
    true_label = ((F.col("x") > 9) & (F.col("y") <= 7)) | (F.col("z") > 17)
    features_df = spark.range(0, 4000, 1, 1).withColumns(features)
    labeled_df = features_df.withColumns(
        {
            "target": true_label != (F.col("id") % 41 == 0),
            "held_back": F.col("id") % 3 == 0,
        }
    )
    rules = decision_list.learn_rules(labeled_df.filter("id < 3000"), list(features))
    assert [sorted(map(str, rule.conditions)) for rule in rules] == [
        ["x > 9.5", "y <= 7.5"],
        ["z > 17.5"],
    ]
    assert (
        features_df.filter("id >= 3000")
        .filter(decision_list.first_match(rules).isNotNull() != true_label)
        .isEmpty()
    )


def test_learned_rules_generalize_to_held_out_labels(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    rules = quality.learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = (
        quality.apply_quality_rules(docs_df, rules)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("not base_failed")
    )
    pass_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.1


def test_handles_duplicate_rows_nulls_and_column_name_collisions(spark):
    valid_rows = [(1, random_text(1, 20), "x", "y")] * 2 + [
        (None, random_text(2, 20), None, None)
    ]
    docs_df = make_df(
        spark,
        [*valid_rows, (2, None, "x", "y")],
        "doc_id long, text string, kept string, row string",
    )
    labels_df = make_df(
        spark, [(1, 1), (1, 0), (None, 0), (2, None)], "doc_id long, quality int"
    )
    assert quality.learn_quality_rules(docs_df, labels_df) == []
    assert_rows(quality.drop_rejected(docs_df, []), valid_rows)
    assert_rows(
        quality.apply_quality_rules(docs_df, []).select("kept", "row"),
        [(True, "y")] * 2 + [(True, None), (False, "y")],
    )


def test_handles_empty_input(spark):
    rules = quality.learn_quality_rules(
        make_df(spark, []), make_df(spark, [], "doc_id long, quality int")
    )
    assert quality.apply_quality_rules(make_df(spark, []), rules).isEmpty()
