"""The landing area: plain and gzip JSON Lines files in one directory per feed.

Gzip files are not splittable (one task per file), so feeds should land as many moderately sized
files. File names must be unique across feeds, because the load history tracks files by name.
"""

import gzip
import io
import re
import zlib
from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    rtrim,
    shiftleft,
    substring_index,
    unix_micros,
    url_decode,
)

from truecurve.operators.frames import empty_frame, union_all
from truecurve.operators.joins import lookup
from truecurve.schemas import INPUT_SCHEMAS
from truecurve.session import materialize, materialize_table
from truecurve.sources.paths import java_paths_to_strings, exists

# Supported file extensions. Any other file is reported as rejected.
FILE_EXTENSIONS = (".json", ".jsonl", ".ndjson", ".gz")

# Gzip files up to this size are validated in memory in parallel; larger ones need one scan each.
IN_MEMORY_BYTES = 128 << 20

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def write_ordered_documents(
    documents: DataFrame, output_dir: str, order: Sequence[str]
) -> None:
    """Write the ``document`` column to ``output_dir``, one per line, partitioned by ``feed``.

    Files are evenly sized regardless of feed size. Their part numbers and lines are sorted by
    ``order``, so :func:`read_ordered_lines` can recover the ordering.
    """
    sorted_df = documents.repartitionByRange("feed", *order).sortWithinPartitions(
        "feed", *order
    )
    writer = sorted_df.select("feed", "document").write.partitionBy("feed")
    writer.options(compression="gzip", maxRecordsPerFile=0).text(output_dir)


def read_ordered_lines(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read lines written by :func:`write_ordered_documents`, adding a ``fetch_order`` sort key."""
    part_number = regexp_extract("file_name", r"^part-(\d+)", 1).cast("bigint")
    row_index = col("line_id") % (1 << _ROW_BITS)
    return _read_lines(spark, uris).withColumn(
        "fetch_order", shiftleft(part_number, _ROW_BITS) + row_index
    )


def list_landing_files(spark: SparkSession, landing_dir: str) -> list[str]:
    """List file URIs under ``landing_dir``, skipping hidden files that start with . or _."""
    if not exists(spark, landing_dir):
        return []
    df = spark.read.option("recursiveFileLookup", True).text(landing_dir)
    return java_paths_to_strings(spark, df._jdf.inputFiles())


def describe_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Return the ``uri``, ``file_name`` and ``feed`` of each file without opening it."""
    files = spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))
    return files.select("uri", *_file_columns("uri"))


def read_landing_area(
    spark: SparkSession, landing_dir: str, load_history: DataFrame | None = None
) -> DataFrame:
    """Read the files in ``landing_dir`` as numbered lines with the ``landing_lines`` schema.

    Files in ``load_history`` are not opened. ``landed_at`` is the file's modification time. Every
    other file yields at least one row: an empty file has null text, and an unreadable file has an
    error message as line 0. That message is not valid JSON, so the whole file is rejected.
    """
    uris = list_landing_files(spark, landing_dir)
    if uris and load_history is not None:
        new_files = describe_files(spark, uris).join(
            load_history, "file_name", "left_anti"
        )
        uris = [row.uri for row in new_files.select("uri").collect()]
    corrupt_paths = _find_corrupt_gzip_files(
        spark, [uri for uri in uris if uri.endswith(".gz")]
    )
    readable = [
        uri
        for uri in uris
        if uri.endswith(FILE_EXTENSIONS) and _uri_to_path(uri) not in corrupt_paths
    ]
    dfs = [empty_frame(spark, INPUT_SCHEMAS["landing_lines"])]
    if readable:
        dfs.append(_read_numbered_lines(spark, readable))
    if unreadable := sorted({*uris} - {*readable}):
        error_columns = {
            "line_no": lit(0),
            "line_text": lit("unreadable as plain or gzip JSON lines"),
        }
        dfs.append(
            describe_files(spark, unreadable).drop("uri").withColumns(error_columns)
        )
    return union_all(dfs)


def _uri_to_path(uri: str) -> str:
    """Extract the path for comparisons, since Spark formats URIs with either one slash or three."""
    return urlsplit(uri).path


def _read_files(spark: SparkSession, source: str, uris: Sequence[str]) -> DataFrame:
    escaped = [re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(uri)) for uri in uris]
    return (
        spark.read.format(source)
        .options(lineSep="\n", recursiveFileLookup=True)
        .load(escaped)
    )


def _find_corrupt_gzip_files(spark: SparkSession, uris: Sequence[str]) -> set[str]:
    """Return the paths of files that fail to decompress fully or have a bad checksum."""

    def is_corrupt(content: bytes) -> bool:
        try:
            with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
                while stream.read(1 << 20):
                    pass
        except (EOFError, OSError, zlib.error):
            return True
        return False

    @arrow_udf("boolean")
    def is_corrupt_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [is_corrupt(content.as_py()) for content in contents], pa.bool_()
        )

    if not uris:
        return set()
    files = _read_files(spark, "binaryFile", uris).withColumn(
        "uri", col("_metadata.file_path")
    )
    is_small = col("length") <= IN_MEMORY_BYTES
    corrupt_uris, large_uris = (
        [row.uri for row in files.filter(condition).select("uri").collect()]
        for condition in (is_small & is_corrupt_udf("content"), ~is_small)
    )
    return {
        _uri_to_path(uri)
        for uri in corrupt_uris + [uri for uri in large_uris if _scan_fails(spark, uri)]
    }


def _scan_fails(spark: SparkSession, uri: str) -> bool:
    try:
        _read_files(spark, "text", [uri]).count()
    except Py4JJavaError as exc:
        if "FAILED_READ_FILE" not in str(exc):
            raise
        return True
    return False


def _read_numbered_lines(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read and number each file's lines, offsetting file splits by their cumulative line counts."""
    file_keys = ["feed", "file_name"]
    lines = materialize(_read_lines(spark, uris))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(*file_keys).orderBy("block")
    )
    blocks = materialize_table(
        lines.groupBy(*file_keys, "block")
        .agg(F.max("line_id").alias("last_id"), count("*").alias("lines"))
        .withColumn("shift", cumulative_lines - col("last_id"))
    )
    line_no = (col("line_id") + col("shift")).alias("line_no")
    joined_df = lookup(lines, blocks, [*file_keys, "block"])
    empty_files = (
        describe_files(spark, uris).drop("uri").join(blocks, file_keys, "left_anti")
    )
    return union_all(
        [joined_df.select(*file_keys, line_no, "landed_at", "line_text"), empty_files]
    )


def _file_columns(uri: str) -> list[Column]:
    """Derive ``file_name`` and ``feed``, the latter from a ``<feed>`` or ``feed=<feed>`` parent."""
    # A plus sign is literal in a URI, so escape it to stop url_decode turning it into a space.
    encoded = substring_index(uri, "/", -2)
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    feed = substring_index(substring_index(decoded, "/", 1), "=", -1)
    return [substring_index(decoded, "/", -1).alias("file_name"), feed.alias("feed")]


def _read_lines(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read lines. One task scans each ``block`` in order, so its line IDs are consecutive."""
    microsecond = expr("INTERVAL '0.000001' SECOND")
    mtime_since_epoch = unix_micros("_metadata.file_modification_time") * microsecond
    return _read_files(spark, "text", uris).select(
        *_file_columns("_metadata.file_path"),
        (lit("1970-01-01").cast("timestamp_ntz") + mtime_since_epoch).alias(
            "landed_at"
        ),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_id"),
        rtrim("value", lit("\r")).alias("line_text"),
    )
