"""CSV scans of rating drops, tag scores and catalog files.

The rating scan reads each line as one raw field with Spark's CSV reader
(header line skipped per file, blank lines and line endings handled by the
reader) and types the fields itself, so every rule is explicit: ids are
decimal integers fitting 64 bits, the rating a finite decimal number (kept
even when out of range), the time ``yyyy-MM-dd HH:mm:ss`` in UTC. Malformed
fields become null; epoch seconds and the ``T`` form are not accepted here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.columns import GENOME_SCHEMA, ITEM, RATING, TIME, USER
from marquee.sources.drops import parse_datetime_utc, parse_id, strip_field

# A separator that never occurs in the text, so each line arrives as one field.
_WHOLE_LINE = "\u0001"
NO_GENRES = "(no genres listed)"


def read_lines(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The raw text lines of CSV files under ``path`` (column ``line``), header lines skipped."""
    return (
        spark.read.schema("line string")
        .option("header", header)
        .option("sep", _WHOLE_LINE)
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .csv(path)
    )


def parse_rating_fields(lines: DataFrame) -> DataFrame:
    """Type the four fields of each rating line; missing or malformed fields are null."""
    fields = F.split(F.regexp_replace(F.col("line"), "\r$", ""), ",", -1)
    stage = lines.select(
        *[F.when(F.size(fields) > i, strip_field(fields[i])).alias(f"_f{i}") for i in range(4)]
    )
    raw = [F.col(f"_f{i}") for i in range(4)]
    number = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
    rating = F.when(raw[2].rlike(number), raw[2].try_cast("float"))
    return stage.select(
        parse_id(raw[0], signed=True).alias(USER),
        parse_id(raw[1], signed=True).alias(ITEM),
        F.when(~F.isnan(rating), rating).alias(RATING),
        parse_datetime_utc(raw[3], allow_t=False).alias(TIME),
    )


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rating CSV files with a header and the fixed four-column schema."""
    return parse_rating_fields(read_lines(spark, path))


def read_genome_csv(spark: SparkSession, path: str) -> DataFrame:
    """Tag-score CSV files (movieId, tagId, relevance) with the fixed schema."""
    schema = "movieId bigint, tagId int, relevance float"
    df = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return df.select(
        F.col("movieId").alias(ITEM), F.col("tagId").alias("tag_id"), "relevance"
    ).to(GENOME_SCHEMA)


def read_inferred_csv(spark: SparkSession, path: str, types: dict[str, str] | None = None,
                      multiline: bool = False) -> DataFrame:
    """A CSV file or folder with a header; column types are inferred except those in ``types``.

    Overridden columns are read as the type asked for, not converted from the
    inferred one, so a text column keeps values such as 007. ``multiline`` allows
    line breaks in quoted fields; quotes within them are doubled.
    """
    def reader():
        return (
            spark.read.option("header", True).option("recursiveFileLookup", True)
            .option("multiLine", multiline).option("escape", '"' if multiline else "\\")
        )

    inferred = reader().option("inferSchema", True).csv(path)
    if not types:
        return inferred
    columns = [f"`{name}` {types.get(name, kind)}" for name, kind in inferred.dtypes]
    return reader().schema(", ".join(columns)).csv(path)


def genre_list(genres: Column) -> Column:
    """The genres of a pipe-separated text in order, each once; an empty list if there are none."""
    parts = F.array_distinct(F.split(F.coalesce(genres, F.lit("")), r"\|"))
    return F.filter(parts, lambda x: ~x.isin("", NO_GENRES))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The movie catalog (movieId, title, genres) with titles as written and genres as lists."""
    types = {"movieId": "bigint", "title": "string", "genres": "string"}
    raw = read_inferred_csv(spark, path, types, multiline=True)
    title = F.coalesce("title", F.lit(""))
    return raw.select(F.col("movieId").alias(ITEM), title.alias("title"), genre_list(F.col("genres")).alias("genres"))


def column_report(files: str, inferred: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per column of ``loaded``: the type inferred from the files, the type it has now, and its non-null values."""
    rows = [
        F.struct(F.lit(files).alias("files"), F.lit(name).alias("column"), F.lit(before).alias("inferred_type"),
                 F.lit(after).alias("final_type"), F.count(name).alias("non_null"))
        for (_, before), (name, after) in zip(inferred.dtypes, loaded.dtypes)
    ]
    return loaded.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def explore_files(spark: SparkSession, ratings: str, movies: str, tags: str) -> DataFrame:
    """Load rating, catalog and tag files and report how each column was read."""
    loads = {
        "ratings": (read_inferred_csv(spark, ratings), explore_ratings_csv(spark, ratings)),
        "movies": (read_inferred_csv(spark, movies, multiline=True), read_catalog_csv(spark, movies)),
        "tags": (read_inferred_csv(spark, tags, multiline=True), read_inferred_csv(spark, tags, {"tag": "string"}, multiline=True)),
    }
    return reduce(DataFrame.unionByName, [column_report(name, *pair) for name, pair in loads.items()])


def explore_ratings_csv(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """The exploration load of rating files: infer column types, then parse the
    timestamp column and give both ids the type asked for (``int`` halves their
    size; an id that does not fit raises an error)."""
    inferred = read_inferred_csv(spark, path)
    cols = inferred.columns[:4]
    typed = inferred.select(
        *[
            (F.col(c) if dict(inferred.dtypes)[c] in ("int", "bigint")
             else parse_id(strip_field(F.col(c).cast("string")), signed=True)).alias(name)
            for c, name in zip(cols[:2], (USER, ITEM))
        ],
        F.col(cols[2]).cast("string").try_cast("double").alias(RATING),
        F.coalesce(
            parse_datetime_utc(strip_field(F.col(cols[3]).cast("string"))),
            F.col(cols[3]).cast("string").try_cast("timestamp"),
        ).alias(TIME),
    )
    return typed.withColumns({c: F.col(c).cast(id_type) for c in (USER, ITEM)})
