"""Fixed typed schemas of the tables the queries read.

Every reader applies one of these schemas instead of inferring types, so a
Parquet file and a headerless CSV file of the same table give the same
DataFrame, and no job pays for a schema-inference pass over its input.
"""

from __future__ import annotations

from pyspark.sql import types as T

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("runtime", T.DoubleType()),
        T.StructField("cost", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("popularity", T.DoubleType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.LongType()),
    ]
)

MOVIE_GENRES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("genre", T.StringType()),
    ]
)

# Raw delivered feed: one physical line of a headerless CSV file per row.
LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# The converter's output: four nullable text columns named by position.
RATINGS_TEXT = T.StructType([T.StructField(f"col{i}", T.StringType()) for i in range(1, 5)])

TABLES = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "movie_genres": MOVIE_GENRES,
    "movie_lines": LINES,
    "rating_lines": LINES,
}

MOVIE_COLUMNS = [f.name for f in MOVIES.fields]
RATING_COLUMNS = [f.name for f in RATINGS.fields]
