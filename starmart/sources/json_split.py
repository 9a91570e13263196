"""Splitting raw file bodies into JSON object texts.

Log files arrive as one object per line, as pretty-printed objects one after
another, or as objects run together (``}{``), never inside an array.  Spark's
JSON reader returns only the first object of such a file, so bodies are split
with a regular expression over objects: a brace, then any run of
non-brace, non-quote characters or complete string literals, then the closing
brace, with objects nested a few levels deep inside.  Braces and escaped
quotes inside strings therefore never split.  The
quantifiers are possessive, so matching is linear and never backtracks.  Bodies
that nest deeper are rare; their braces are counted one by one.

A body is well formed when it is nothing but such objects and white space;
anything else (a file cut off inside an object, stray text) marks the whole
file as broken.  Each file is one row, so splitting needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRING = r'"(?:[^"\\]++|\\.)*+"'


def object_pattern(depth: int = 8) -> str:
    """A JSON object whose members nest objects at most ``depth`` levels deep.

    Java regular expressions cannot recurse, so the pattern is unrolled: each
    level allows runs of non-brace, non-quote text, string literals and
    objects of the level below.  Arrays need no special case, since only
    braces and quotes matter for finding where an object ends.
    """
    inner = r'\{(?:[^{}"]++|' + _STRING + r')*+\}'
    for _ in range(depth - 1):
        inner = r'\{(?:[^{}"]++|' + _STRING + "|" + inner + r')*+\}'
    return inner


# One JSON object: strings may hold braces and escaped characters.
OBJECT_PATTERN = object_pattern()
# A whole body made only of such objects and white space.
BODY_PATTERN = r"^\s*+(?:" + OBJECT_PATTERN + r"\s*+)*+$"


# Strings, single braces, other text, and a quote that nothing closes.
_PIECE = _STRING + r"""|[{}]|[^{}"]++|\""""


def _counted_texts(body: Column) -> Column:
    """Object texts of a body by counting braces, at any depth; NULL when it is not well formed."""
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"),
                     F.array().cast("array<string>").alias("found"), F.lit(True).alias("ok"))

    def step(now: Column, piece: Column) -> Column:
        depth = now["depth"] + F.when(piece == "{", 1).when(piece == "}", -1).otherwise(0)
        text = F.concat(now["text"], piece)
        ends = (piece == "}") & (depth == 0)
        outside = (now["depth"] == 0) & (piece != "{")
        return F.struct(
            depth.alias("depth"), F.when(ends | outside, F.lit("")).otherwise(text).alias("text"),
            F.when(ends, F.array_append(now["found"], text)).otherwise(now["found"]).alias("found"),
            (now["ok"] & (piece != '"') & ~(outside & ~piece.rlike(r"^\s*+$"))).alias("ok"))

    return F.aggregate(F.regexp_extract_all(body, F.lit(_PIECE), F.lit(0)), start, step,
                       lambda end: F.when(end["ok"] & (end["depth"] == 0), end["found"]))


def object_texts(body: Column) -> Column:
    """Array of the object texts of a body, in file order; NULL when it is not well formed."""
    closed = F.endswith(F.rtrim(body, F.lit(" \t\r\n")), F.lit("}"))
    return (F.when(body.rlike(BODY_PATTERN), F.regexp_extract_all(body, F.lit(OBJECT_PATTERN), 0))
            .when(closed, _counted_texts(body)))


def split_bodies(files: DataFrame, path_col: str = "file_path",
                 body_col: str = "body") -> DataFrame:
    """One row per object of every well-formed file: path, record_index, record.

    Files that are not well formed give no rows.
    """
    body = F.col(body_col)
    return (
        files.select(F.col(path_col).alias("file_path"),
                F.posexplode(object_texts(body)).alias("record_index", "record"))
        .withColumn("record_index", F.col("record_index").cast("int"))
    )


def read_raw_files(spark, folder: str) -> DataFrame:
    """Every file below ``folder``, at any depth, as (file_path, body) rows.

    Folder names such as ``2018/11`` are not turned into columns.  Each file
    becomes one row, so a single file must fit in one task; the landed log
    files are at most a few megabytes each.
    """
    return (spark.read.option("recursiveFileLookup", "true")
            .text(folder, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("value").alias("body")))
