"""Field-level profiling of the document snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cinelake.schemas import DOCUMENT_SCHEMA, INT, TEXT, make_struct
from cinelake.sources.tables import literal_table


def snapshot_profile(documents: DataFrame) -> DataFrame:
    """Compute the null, unknown and distinct counts and the min and max measure of each document field.

    The measure is the value itself for numbers and the length for strings and arrays. TMDB encodes
    unknown values as zero or empty, so measure 0 counts as unknown. All fields are profiled in one scan.
    """
    entries = F.posexplode(F.array(*map(_value_and_measure, DOCUMENT_SCHEMA))).alias(
        "position", "entry"
    )
    value_counts = (
        documents.select(entries)
        .groupBy("position", "entry.value", "entry.measure")
        .count()
    )
    measure, count = F.col("measure"), F.col("count")
    field_stats = value_counts.groupBy("position").agg(
        F.sum(count).alias("n_rows"),
        F.sum(F.when(measure.isNull(), count)).alias("n_null"),
        F.sum(F.when(measure == 0, count)).alias("n_unknown"),
        F.count(measure).alias("n_distinct"),
        F.min(measure).alias("min_measure"),
        F.max(measure).alias("max_measure"),
    )
    fields = literal_table(
        documents.sparkSession,
        enumerate(DOCUMENT_SCHEMA.names),
        make_struct(position=INT, field=TEXT),
    )
    return (
        fields.join(field_stats, "position", "left")
        .drop("position")
        .fillna(0, ["n_rows", "n_null", "n_unknown", "n_distinct"])
    )


def _value_and_measure(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, StructType):
        nested_array = value[field.dataType.names[0]]
        text = F.to_json(nested_array)
        measure = F.array_size(nested_array)
    elif isinstance(field.dataType, StringType):
        text, measure = value, F.length(value)
    else:
        # Adding zero normalizes -0.0 to 0.0.
        text, measure = (value + 0).cast("string"), value
    return F.struct(text.alias("value"), measure.cast("double").alias("measure"))
