"""Column names and schemas shared by every operator."""

from __future__ import annotations

from pyspark.sql import types as T

USER = "user_id"
ITEM = "movie_id"
RATING = "rating"
TIME = "rated_at"
SCORE = "score"
RANK = "rank"

RATING_COLUMNS = [USER, ITEM, RATING, TIME]

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField(USER, T.LongType()),
        T.StructField(ITEM, T.LongType()),
        T.StructField(RATING, T.FloatType()),
        T.StructField(TIME, T.TimestampType()),
    ]
)

RATING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

GENOME_SCHEMA = T.StructType(
    [
        T.StructField(ITEM, T.LongType()),
        T.StructField("tag_id", T.IntegerType()),
        T.StructField("relevance", T.FloatType()),
    ]
)

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField(USER, T.LongType()),
        T.StructField(ITEM, T.LongType()),
        T.StructField(SCORE, T.DoubleType()),
    ]
)
