"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998), in Spark SQL.

A sampling rate of 1.4 gives every document in a source one copy, and a second with probability 0.4.
Independent draws would accumulate rounding error and miss the target. Pivotal sampling instead pairs
documents and randomly transfers mass (size times probability) between them until one is rounded up or
down; the other carries the remainder forward. This preserves each document's expectation and the source's
total. Groups of about `FAN_IN` are sampled in parallel, and their undecided items are merged by tree reduction.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.columns import let
from cinelake.llm.working import prevent_broadcast
from cinelake.operators.joins import skew_safe_join
from cinelake.operators.ordering import add_row_numbers
from cinelake.storage import materialize

FAN_IN = 128


def measure_sources(
    documents: DataFrame, size: Column, source: str = "source"
) -> DataFrame:
    """Return (source, source_size, n_documents). Null is a separate source; null and negative sizes count as 0."""
    aggregations = F.sum(_non_negative_size(size)).alias("source_size"), F.count(
        "*"
    ).alias("n_documents")
    return materialize(
        documents.groupBy(F.col(source).alias("source")).agg(*aggregations), "sources"
    )


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add a `weight` column by cycling through `weights`, with sources in code point order and null last."""
    numbered = add_row_numbers(sources, [], [F.asc_nulls_last("source")], "position")
    weight_idx = ((F.col("position") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_idx]
    ).drop("position")


def compute_target_sizes(
    sources: DataFrame, share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Add a `target` column that allocates `share` of the total `source_size` in proportion to `weight`.

    Each target is capped at `max_repeats` times its source size, and the excess is iteratively redistributed to
    uncapped sources. If all sources are capped, the mix is smaller than requested. A null weight counts as 0.
    """
    sources = materialize(sources, "weights")
    weight = F.greatest("weight", F.lit(0.0))
    max_target = F.col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = weight * scale > max_target
        remaining_size = F.sum("source_size") * share - F.zeroifnull(
            F.sum(F.when(is_capped, max_target))
        )
        next_scale = sources.agg(
            F.try_divide(remaining_size, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(max_target, weight * scale))
        scale = next_scale


def plan_copies(
    documents: DataFrame,
    targets: DataFrame,
    size: Column,
    id_column: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return (row, size, source_size, target, copies), where the struct `row` is the whole input row.

    `copies` is target / source_size, rounded up or down. The one document per source left undecided by
    the tree reduction is rounded to the nearest integer, so each source is within half a document of its
    target. The result is deterministic for the given rows and `seed`, regardless of order or partitioning.

    Rows of size 0 and sources without a target get no copies. Duplicate rows and rows that share an id
    (including null) are sampled individually. An empty input produces an empty plan.
    """
    rates = targets.select(
        F.struct("source").alias("stratum"),
        "source_size",
        "target",
        F.try_divide("target", "source_size").alias("rate"),
        F.ceil(F.col("n_documents") / FAN_IN).alias("groups"),
    )
    rows = documents.select(
        F.struct("*").alias("row"),
        F.struct(F.col(source).alias("source")).alias("stratum"),
        F.xxhash64(F.lit(seed), id_column).alias("item"),
        _non_negative_size(size).alias("size"),
    )
    rows = skew_safe_join(_assign_unique_item_ids(rows), rates, "stratum", "left")
    fraction = F.col("rate") % 1
    # Wrap the size in a generator to block predicate pushdown, which would evaluate it twice.
    eligible = rows.filter(fraction > 0).withColumn(
        "size", F.explode(F.array(F.col("size").cast("double")))
    )
    items = eligible.withColumns(
        {"group": F.pmod("item", "groups"), "mass": F.col("size") * fraction}
    )
    selected = _hierarchical_pivotal_sample(
        items.filter(F.col("size") > 0), rates.agg(F.max("groups")).first()[0] or 1
    )
    with_extra = rows.join(
        prevent_broadcast(selected.withColumn("extra", F.lit(1))),
        ["stratum", "item"],
        "left",
    )
    copies = F.when(F.col("size") > 0, F.floor("rate") + F.zeroifnull("extra"))
    return with_extra.select(
        "row", "size", "source_size", "target", F.zeroifnull(copies).alias("copies")
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Build the mixed dataset by repeating each planned row `copies` times, with its original columns."""
    return plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _non_negative_size(size: Column) -> Column:
    return F.greatest(size.cast("long"), F.lit(0))


def _assign_unique_item_ids(rows: DataFrame) -> DataFrame:
    """Make `item` unique per row. Only rows with a duplicate `item` are shuffled and numbered by content."""
    duplicate_ids = materialize(
        rows.groupBy("item").count().filter(F.col("count") > 1).select("item"),
        "shared-ids",
    )
    if duplicate_ids.isEmpty():
        return rows
    # Identical rows are interchangeable, so their materialized order does not affect the mix.
    sort_keys = {
        "content": F.xxhash64(F.col("row").cast("string"), "size"),
        "place": F.monotonically_increasing_id(),
    }
    duplicates = materialize(
        skew_safe_join(rows, duplicate_ids, "item", "semi").withColumns(sort_keys),
        "sharing",
    )
    numbered = add_row_numbers(
        duplicates, ["item"], list(sort_keys), "number"
    ).withColumn("item", F.xxhash64("item", "number"))
    return skew_safe_join(rows, duplicate_ids, "item", "anti").union(
        numbered.select(*rows.columns)
    )


def _hierarchical_pivotal_sample(items: DataFrame, n_groups: int) -> DataFrame:
    """Sample (stratum, group, item, size, mass) rows and return (stratum, item) for those rounded up."""
    selected_dfs = []
    while n_groups:
        # Process large items first, so the remaining undecided item tends to be small.
        sorted_items = F.sort_array(
            F.collect_list(F.struct("size", "item", "mass")), asc=False
        )
        grouped = items.groupBy("stratum", "group").agg(sorted_items.alias("players"))
        sampled = materialize(
            grouped.select(
                "stratum", "group", _pivotal_sample_group(F.col("players")).alias("end")
            ),
            "rounding",
        )
        selected_dfs.append(
            sampled.select("stratum", F.explode("end.winners").alias("item"))
        )
        items = sampled.select(
            "stratum",
            F.floor(F.col("group") / FAN_IN).alias("group"),
            "end.undecided.*",
        )
        n_groups = -(-n_groups // FAN_IN) if n_groups > 1 else 0
    selected_dfs.append(
        items.filter(2 * F.col("mass") >= F.col("size")).select("stratum", "item")
    )
    return reduce(DataFrame.union, selected_dfs)


def _pivotal_sample_group(items: Column) -> Column:
    """Reduce a group to its selected item ids (`winners`) and one `undecided` item."""
    initial_state = F.struct(
        items[0].alias("undecided"), F.array().cast("array<long>").alias("winners")
    )
    return F.aggregate(F.slice(items, 2, F.size(items)), initial_state, _pivotal_step)


def _pivotal_step(state: Column, other: Column) -> Column:
    """Randomly assign two items' combined mass to one of them, up to its size, preserving both expectations."""
    current = state["undecided"]
    total_mass = current["mass"] + other["mass"]
    max_mass = F.least(current["size"], total_mass)
    min_mass = F.greatest(total_mass - other["size"], F.lit(0.0))
    uniform = F.shiftrightunsigned(
        F.xxhash64(current["item"], other["item"]), 11
    ) / float(1 << 53)
    current_is_recipient = uniform * (max_mass - min_mass) < current["mass"] - min_mass

    def transfer_mass(pair: Column) -> Column:
        recipient, donor = pair[0], pair[1]
        is_selected = total_mass >= recipient["size"]
        remainder = donor.withField("mass", total_mass - recipient["size"])
        undecided = F.when(is_selected, remainder).otherwise(
            recipient.withField("mass", total_mass)
        )
        selected = F.when(
            is_selected, F.array_append(state["winners"], recipient["item"])
        ).otherwise(state["winners"])
        return F.struct(undecided.alias("undecided"), selected.alias("winners"))

    return let(
        F.when(current_is_recipient, F.array(current, other)).otherwise(
            F.array(other, current)
        ),
        transfer_mass,
    )
