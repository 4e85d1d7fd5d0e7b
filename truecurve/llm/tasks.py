"""Helpers for applying Python functions to Arrow batches of text in size-limited blocks."""

import io
import os
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from truecurve.llm.arrays import Texts, slices_by_size
from truecurve.llm.corpus import other_columns, text_or_empty
from truecurve.session import set_defaults, get_checkpoint_dir
from truecurve.sources.paths import qualify_path, get_fs_and_path

BLOCK_BYTES = 1 << 20
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}

_SHIPPED_CONTEXTS = WeakSet()
_SHIP_LOCK = Lock()

Batches = Iterable[pa.RecordBatch]
DerivedBatch = tuple[pa.RecordBatch, Sequence[pa.Array]]


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the workers without installing it there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _SHIP_LOCK:
        # A package imported from an archive was already shipped when the job was submitted.
        if sc in _SHIPPED_CONTEXTS or not package_dir.is_dir():
            return
        if sc.master.partition("[")[0] == "local":
            python_path = sc.environment.get("PYTHONPATH")
            search_paths = [
                str(package_dir.parent),
                *([python_path] if python_path else []),
            ]
            sc.environment["PYTHONPATH"] = os.pathsep.join(search_paths)
        else:
            sc.addPyFile(_shared_archive(spark, package_dir))
        _SHIPPED_CONTEXTS.add(sc)


def _shared_archive(spark: SparkSession, package_dir: Path) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    path = qualify_path(
        spark, f"{get_checkpoint_dir(spark)}/truecurve-{uuid.uuid4().hex}.zip"
    )
    file_system, hadoop_path = get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(buffer.getvalue())
    return path


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with this package shipped to the workers and a byte limit per batch."""
    _ship_package(df.sparkSession)
    set_defaults(df.sparkSession, _ARROW_BATCH_CONF)
    return df.mapInArrow(func, schema)


def iter_text_blocks(
    batches: Batches, text_col: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield (batch slice, texts) pairs with about ``block_bytes`` bytes of ``text_col`` each."""
    for batch in filter(len, batches):
        for start, end in slices_by_size(
            Texts.of(batch[text_col]).offsets, block_bytes
        ):
            block = batch.slice(start, end - start)
            yield block, Texts.of(block[text_col])


def valid_utf8_text() -> Column:
    """Return text that Python can decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty())


def map_last_column(
    df: DataFrame,
    func: Callable[[Batches], Iterable[DerivedBatch]],
    derived_schema: StructType,
) -> DataFrame:
    """Replace the last column, passed to ``func`` as ``value``, with the columns it derives.

    The other columns are temporarily renamed to their positions because Spark cannot pass every
    column name to Python.
    """
    renamed_df = df.toDF(*map(str, range(len(df.columns) - 1)), "value")
    schema = StructType([*renamed_df.schema.fields[:-1], *derived_schema])

    def build_batches(batches: Batches) -> Batches:
        for batch, derived_cols in func(batches):
            yield pa.record_batch(
                [*batch.columns[:-1], *derived_cols], names=schema.names
            )

    return map_batches(renamed_df, build_batches, schema).toDF(
        *df.columns[:-1], *derived_schema.names
    )


def derive_from_text(
    docs: DataFrame,
    func: Callable[[Texts], Sequence[pa.Array]],
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns in ``schema_ddl``, computed by ``func`` for each block."""

    def process_blocks(batches: Batches) -> Iterator[DerivedBatch]:
        return (
            (block, func(texts))
            for block, texts in iter_text_blocks(batches, "value", block_bytes)
        )

    derived_schema = StructType.fromDDL(schema_ddl)
    passthrough_cols = other_columns(docs, "text", *derived_schema.names)
    return map_last_column(
        docs.select(*passthrough_cols, valid_utf8_text()),
        process_blocks,
        derived_schema,
    )
