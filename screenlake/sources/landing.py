"""Landed CSV files: batch and streaming readers with header checking.

Layout: ``<landing>/<feed>/<file>.csv``.  A feed's full-load file is
``prime_<feed>_10k.csv`` and its increments match ``<feed>_*``.

Every file is read with the feed's declared all-text schema and
``enforceSchema=false``, so Spark compares each file's header with the
declared names (case-insensitively, in order) and fails the read of a file
whose columns are renamed or reordered instead of silently swapping values.

Quoting follows RFC 4180: a field with a comma or quote is quoted and a quote
inside it is doubled.  An unquoted empty field reads as NULL and a quoted
empty field (``""``) as the empty string, so both survive a round trip.  The landing metadata of
every row comes from the file itself: ``landing_file`` is the file name and
``arrived_at`` its modification time, the moment it landed, as UTC wall-clock
time (independent of the session time zone).

A large file may land in parts, so that many tasks can write and read it:
``<file>.csv``, ``<file>.csv.part-1`` and so on, each with the header and the same
modification time.  All their rows have the name without the suffix as ``landing_file``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from screenlake.functions.rules import utc_wall_clock
from screenlake.sources.feeds import ARRIVED_AT, FEEDS, FULL_LOAD_PREFIX, LANDING_FILE, Feed

# Text that marks NULL inside the CSV parser; it is never written by producers,
# so only truly empty (unquoted) fields become NULL.
PARSER_NULL_MARK = "\ue000"

# Reader column that receives the text of records with a wrong number of fields.
MALFORMED = "_malformed"

# Files stay eligible for streaming whatever their age, so a file that lands
# late is still loaded exactly once.
MAX_FILE_AGE = "36500d"

# Upper bound on files per stream batch: a backlog is loaded as a series of
# bounded batches rather than one batch of unbounded size.
DEFAULT_FILES_PER_TRIGGER = 1000


def landing_name(file_name: Column | str) -> Column:
    """The name of the landed file that a file is, or is a part of."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(name.contains(".part-"), F.regexp_replace(name, r"[.]part-[0-9]+$", "")).otherwise(name)


def feed_dir(landing_dir: str, feed: Feed | str) -> str:
    name = feed.name if isinstance(feed, Feed) else feed
    return f"{landing_dir.rstrip('/')}/{name}"


def full_load_glob(landing_dir: str, feed: Feed) -> str:
    return f"{feed_dir(landing_dir, feed)}/{FULL_LOAD_PREFIX}*"


def increment_glob(landing_dir: str, feed: Feed) -> str:
    return f"{feed_dir(landing_dir, feed)}/{feed.increment_glob}"


def csv_options() -> dict[str, str]:
    """How fields are quoted and which are NULL, for every reader of landed text."""
    return {"nullValue": PARSER_NULL_MARK, "escape": '"', "mode": "PERMISSIVE"}


def _csv_options(reader, feed: Feed):
    return reader.schema(feed.landing_schema).option("header", True).option("enforceSchema", False).options(**csv_options())


def _with_landing_metadata(df: DataFrame, feed: Feed, *more: Column) -> DataFrame:
    """Bronze names for the landed header, plus landing file and arrival time."""
    return df.select(
        *[F.col(f"`{h}`").alias(c) for h, c in zip(feed.header, feed.columns)],
        landing_name("_metadata.file_name").alias(LANDING_FILE),
        utc_wall_clock(F.col("_metadata.file_modification_time")).alias(ARRIVED_AT),
        *more,
    )


def read_landed(spark: SparkSession, path: str, feed: Feed | str) -> DataFrame:
    """Batch read of landed files of one feed (a file, folder or glob)."""
    spec = FEEDS[feed] if isinstance(feed, str) else feed
    return _with_landing_metadata(_csv_options(spark.read, spec).csv(path), spec)


def _with_malformed(reader, spec: Feed):
    """Let the parser hand over the text of records with a wrong number of fields instead of cutting them.

    Without the columns that a query leaves out the parser could not tell, so it reads them all.
    """
    schema = StructType([*spec.landing_schema.fields, StructField(MALFORMED, StringType())])
    return _csv_options(reader, spec).schema(schema).option("columnNameOfCorruptRecord", MALFORMED).option("columnPruning", False)


def read_sound_lines(spark: SparkSession, paths: list[str], feed: Feed) -> DataFrame:
    """Like :func:`read_landed`, with ``malformed`` as a last column, for files whose records all end with their line.

    ``malformed`` is the whole text of a record with too many or too few fields, and NULL for sound records.
    """
    return _with_landing_metadata(_with_malformed(spark.read, feed).csv(paths), feed, F.col(MALFORMED).alias("malformed"))


def record_fields(record: Column | str) -> Column:
    """The fields of one record's text, unquoted; NULL where empty."""
    text = F.concat(F.lit(","), record)
    raw = F.regexp_extract_all(text, F.lit(r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'), F.lit(1))
    bare = lambda x: F.when(x.startswith('"'), F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x)
    return F.transform(raw, lambda x: F.nullif(bare(x), F.lit("")))


def _file_stream(reader, max_files_per_trigger: int | None):
    return reader.option("maxFileAge", MAX_FILE_AGE).option(
        "maxFilesPerTrigger", int(max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER)
    )


def stream_landed(
    spark: SparkSession, path: str, feed: Feed | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of files as they land, oldest first, each file once per checkpoint.

    Each batch takes at most ``max_files_per_trigger`` files (default
    :data:`DEFAULT_FILES_PER_TRIGGER`).
    """
    spec = FEEDS[feed] if isinstance(feed, str) else feed
    reader = _file_stream(_csv_options(spark.readStream, spec), max_files_per_trigger)
    return _with_landing_metadata(reader.csv(path), spec)


def stream_landed_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files that land, one row (``path, modificationTime, length``) each, without reading them."""
    reader = _file_stream(spark.readStream.format("binaryFile"), max_files_per_trigger)
    return reader.schema("path string, modificationTime timestamp, length long, content binary").load(path).drop("content")


def check_landed_headers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landed file: whether its header has the declared names in the declared order, and the header.

    Names are compared without regard to case, as the loads do.  Only the first
    line of a file is parsed.  Columns: ``feed, landing_file, accepted, header``.
    """
    reports = []
    for feed in FEEDS.values():
        lines = (
            spark.read.text(f"{feed_dir(landing_dir, feed)}/*")
            .where("_metadata.file_block_start = 0")
            .select(F.col("_metadata.file_name").alias("file_name"), "value", F.monotonically_increasing_id().alias("line"))
        )
        first = lines.groupBy("file_name").agg(F.min_by("value", "line").alias("value"))
        header = record_fields("value")
        declared = F.array(*[F.lit(name.lower()) for name in feed.header])
        accepted = F.transform(header, lambda name: F.lower(F.coalesce(name, F.lit("")))) == declared
        # Of a file in parts, a rejected part speaks for all.
        files = first.groupBy(landing_name("file_name").alias(LANDING_FILE)).agg(F.min(F.struct(accepted.alias("accepted"), header.alias("header"))).alias("least"))
        reports.append(files.select(F.lit(feed.name).alias("feed"), LANDING_FILE, "least.accepted", "least.header"))
    return reduce(DataFrame.union, reports)
