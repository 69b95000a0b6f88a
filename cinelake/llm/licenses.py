"""Licence detection by sparse TF-IDF cosine similarity to templates, falling back to the nearest licensed folder."""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cinelake.llm.columns import let
from cinelake.llm.notices import TemplateIndex, extract_terms
from cinelake.operators.joins import skew_safe_join
from cinelake.operators.ranking import top_k
from cinelake.storage import materialize

# SPDX value for a licence that could not be determined.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-_][^/]*|\.(txt|md|rst|lesser))?$"
)
_MATCH_TYPE = pa.struct([("license", pa.string()), ("similarity", pa.float64())])


def detect_licenses(
    files: DataFrame,
    templates: DataFrame,
    min_similarity: float = 0.7,
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Add license, similarity, origin and license_path to every row, and drop the text column.

    `templates` has (license, template) rows, any number per licence, and is loaded in full by every task.
    Each template is matched to the most similar passage of a text: any span of lines and sentences,
    up to the whole text. A match must reach `min_similarity`, and is suppressed by a higher-scoring match
    on mostly the same words. The match with the most terms is selected, with ties broken by higher
    similarity and then by licence name. These results have origin 'own'.

    Outside licence files, a passage must share two keywords (terms other than stop words) with the
    template, one of them distinctive, to the extent that the template has such terms. A single rare
    term can reach the threshold, so the German 'mit', a comment 'reserved' or a table of zeros
    would otherwise be a false positive.

    Other files inherit from the nearest enclosing folder that contains a licence file (origin
    'inherited'), using the best match if there are several. An unmatched licence file propagates
    NOASSERTION, which blocks inheritance from higher folders. If nothing applies, the four columns are null.

    Paths are split on '/'. A null path inherits nothing, and a null or empty text can only inherit.
    Duplicate rows get identical results. The four columns overwrite existing columns of the same name.
    """
    path_parts = F.filter(F.split(path, "/"), lambda part: ~part.isin("", "."))
    output_columns = ("license", "similarity", "origin", "license_path")
    passthrough_columns = [
        files[f"`{name}`"]
        for name in files.columns
        if name != text and name.lower() not in output_columns
    ]
    input_df = files.select(
        F.struct(*passthrough_columns).alias("row"),
        F.col(path).alias("path"),
        let(
            path_parts,
            lambda parts: F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))),
        ).alias("folder"),
        F.coalesce(F.col(path).rlike(_LICENSE_FILE_PATTERN), F.lit(False)).alias(
            "is_license_file"
        ),
        F.col(text).alias("text"),
    )
    matched_df = materialize(
        input_df.withColumn("own", _match_file_license(templates, min_similarity)).drop(
            "text"
        ),
        "notices",
    )

    fallback_match = F.when(
        F.col("is_license_file"), _match_struct(F.lit(UNRECOGNISED), F.lit(0.0))
    )
    scanned_df = matched_df.withColumn(
        "own",
        F.coalesce("own", fallback_match).withField("license_path", F.col("path")),
    )
    resolved_df = skew_safe_join(
        scanned_df, _resolve_inherited_licenses(scanned_df), "folder", "left"
    )
    license_match = F.coalesce("own", "inherited")
    origin = F.when(F.col("own").isNotNull(), "own").when(
        license_match.isNotNull(), "inherited"
    )
    values = (
        license_match["license"],
        license_match["similarity"],
        origin,
        license_match["license_path"],
    )
    return resolved_df.select(
        "row.*", *(value.alias(name) for name, value in zip(output_columns, values))
    )


def compute_template_similarities(
    passages: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return (id, license, similarity) for every (id, passage) row and template that share a term.

    Term weight is (1 + ln count) * ln(1 + licences / licences containing the term); out-of-vocabulary
    terms have a document frequency of 1. Weights, and therefore results, do not depend on the corpus.
    """
    index = _index(templates)

    def score_passage(passage: str | None) -> list[tuple[str, float]]:
        similarities = index.cosines(extract_terms(passage or "")).tolist()
        return [
            (name, similarity)
            for name, similarity in zip(index.licenses, similarities)
            if similarity > 0
        ]

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [score_passage(text.as_py()) for text in texts], pa.list_(_MATCH_TYPE)
        )

    scores = F.arrow_udf(score_batch, from_arrow_type(pa.list_(_MATCH_TYPE)))("passage")
    return passages.select("id", F.inline(scores))


def _index(templates: DataFrame) -> TemplateIndex:
    return TemplateIndex(templates.select("license", "template").collect())


def _match_struct(license_name: Column, similarity: Column) -> Column:
    return F.struct(license_name.alias("license"), similarity.alias("similarity"))


def _match_file_license(templates: DataFrame, min_similarity: float) -> Column:
    """Return (license, similarity) for the notice in a file, or null. Duplicate files are matched once per batch."""
    index = _index(templates)

    def match_text(text: str | None, is_license_file: bool) -> tuple[str, float] | None:
        notice = index.notice(
            text or "", min_similarity, min_keywords=0 if is_license_file else 2
        )
        return notice and (notice.license, notice.similarity)

    def match_batch(texts: pa.Array, license_file_flags: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    cache(match_text), texts.to_pylist(), license_file_flags.to_pylist()
                )
            ),
            _MATCH_TYPE,
        )

    return F.arrow_udf(match_batch, from_arrow_type(_MATCH_TYPE))(
        "text", "is_license_file"
    )


def _resolve_inherited_licenses(scanned_df: DataFrame) -> DataFrame:
    """Return (folder, inherited) by joining each folder and its ancestors to licence files and keeping the nearest."""
    licenses_df = (
        scanned_df.where("is_license_file")
        .select("folder", "own")
        .toDF("ancestor", "inherited")
    )
    licenses_df = top_k(
        licenses_df, ["ancestor"], [F.desc("inherited.similarity"), "inherited"], 1
    )
    depths = F.explode(F.sequence(F.lit(0), F.size("folder"))).alias("depth")
    ancestors_df = (
        scanned_df.select("folder").dropna().distinct().select("folder", depths)
    )
    candidates_df = skew_safe_join(
        ancestors_df.withColumn("ancestor", F.slice("folder", 1, F.col("depth"))),
        licenses_df,
        "ancestor",
    )
    return top_k(candidates_df, ["folder"], [F.desc("depth")], 1).select(
        "folder", "inherited"
    )
