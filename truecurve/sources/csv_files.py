"""Lossless CSV reading and writing.

Files are UTF-8 with a header and RFC 4180 quoting. Null is written as an empty field and the empty
string as ``""``. Quotes, backslashes, line breaks and leading or trailing spaces are preserved.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from truecurve.sources.paths import glob_paths

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable (one task per file), so keep them small.
ROWS_PER_FILE = 1_000_000


def overwrite_csv_partitions(df: DataFrame, base_dir: str, partition_col: str) -> None:
    """Write CSV partitioned by ``partition_col``, overwriting only the partitions in ``df``.

    The rebalance hint coalesces a small partition into one file and splits a large one over tasks.
    """
    (
        df.hint("rebalance", partition_col)
        .write.partitionBy(partition_col)
        .mode("overwrite")
        .options(
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=ROWS_PER_FILE,
            **_CSV_OPTIONS,
        )
        .csv(base_dir)
    )


def list_partition_values(
    spark: SparkSession, base_dir: str, partition_col: str
) -> list[str]:
    """Return the values of ``partition_col`` that have a partition directory."""
    return [
        path.rsplit("=", 1)[-1]
        for path in glob_paths(spark, f"{base_dir}/{partition_col}=*")
    ]


def truncate_csv_partition(
    df: DataFrame, base_dir: str, partition_col: str, value: str
) -> None:
    """Overwrite one partition with a header-only file that has the columns of ``df``."""
    df.limit(0).write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        f"{base_dir}/{partition_col}={value}"
    )


def read_partitioned_csv(spark: SparkSession, base_dir: str, schema: str) -> DataFrame:
    """Read all files under ``base_dir``, failing on any row that does not match ``schema``."""
    options = {
        # With the default nullValue, Spark reads "" as null, so use a random sentinel instead.
        "nullValue": uuid.uuid4().hex,
        # Defaults to the NUL character, which the parser would then drop from the data.
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
        "mode": "FAILFAST",
        "recursiveFileLookup": True,
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(base_dir)
