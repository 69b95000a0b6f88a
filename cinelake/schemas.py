"""Explicit schemas for the input and result tables. Schemas are never inferred from text files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def make_struct(**fields: DataType) -> StructType:
    """Return a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


DOCUMENT_SCHEMA = make_struct(
    id=LONG,
    title=TEXT,
    release_date=TEXT,
    budget=LONG,
    revenue=LONG,
    vote_average=DOUBLE,
    vote_count=LONG,
    tagline=TEXT,
    overview=TEXT,
    keywords=make_struct(keywords=ArrayType(make_struct(id=LONG, name=TEXT))),
    reviews=make_struct(
        results=ArrayType(make_struct(id=TEXT, author=TEXT, content=TEXT))
    ),
)
DOCUMENT_FIELDS = tuple(DOCUMENT_SCHEMA.names)
SCALAR_FIELDS = tuple(
    field.name
    for field in DOCUMENT_SCHEMA
    if not isinstance(field.dataType, StructType)
)

TABLE_SCHEMAS = {
    "ratings": make_struct(userid=LONG, movieid=LONG, rating=DOUBLE, timestamp=LONG),
    "user_tags": make_struct(userid=LONG, movieid=LONG, tag=TEXT, timestamp=LONG),
    "movie_catalog": make_struct(movieid=LONG, title=TEXT, genres=TEXT),
    "movie_links": make_struct(movieid=LONG, imdbid=TEXT, tmdbid=LONG),
    "csv_lines": make_struct(file_name=TEXT, line_no=LONG, line=TEXT),
    "catalog_lines": make_struct(file_name=TEXT, line_no=LONG, line=TEXT),
    "movie_docs": DOCUMENT_SCHEMA,
    "doc_changes": StructType(
        [*make_struct(line_id=LONG, file_day=DATE, arrived_at=TIME), *DOCUMENT_SCHEMA]
    ),
    "fetch_log": make_struct(tmdb_id=LONG, http_status=INT, ts=TIME, content=TEXT),
    "change_pages": make_struct(
        walk_id=LONG, feed_day=DATE, page=INT, http_status=INT, body=TEXT
    ),
    "id_export": make_struct(
        id=LONG, original_title=TEXT, popularity=DOUBLE, adult=BOOLEAN, video=BOOLEAN
    ),
}

RESULT_SCHEMAS = {
    "movies": make_struct(
        ml_movie_id=LONG,
        tmdb_movie_id=LONG,
        ml_genre=TEXT,
        release_year=INT,
        release_month=INT,
        release_day=INT,
        budget=LONG,
        revenue=LONG,
        title=TEXT,
        vote_average=DOUBLE,
        vote_count=LONG,
    ),
    "rating": make_struct(
        user_id=LONG, ml_movie_id=LONG, timestamp=LONG, rating=DOUBLE
    ),
    "rating_time": make_struct(
        timestamp=LONG, year=INT, month=INT, day=INT, hour=INT, week=INT, weekday=INT
    ),
    "movie_for_search": make_struct(
        tmdb_id=LONG, title=TEXT, keywords=TEXT, tagline=TEXT, overview=TEXT
    ),
}
