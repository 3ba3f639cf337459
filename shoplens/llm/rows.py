"""Run a function over whole texts while every column of their table passes through."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.words import slices


def annotate(docs: DataFrame, column: str, result: T.DataType, function: Callable[[], Callable[..., pa.Array]], size: int = 4 << 20, extra: Sequence[str] = ()) -> DataFrame:
    """Two columns, row (all columns of docs as a struct) and result (one value per row).

    function is called once per task and gives the function that maps an array
    of texts to an array of results; it also gets the columns named in extra.
    Rows come in runs of about size bytes of
    text.  Packing the row keeps clashing column names apart; read it back with
    select("row.*").
    """
    packed = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    place, others = docs.columns.index(column), [docs.columns.index(name) for name in extra]
    schema = T.StructType([packed.schema["row"], T.StructField("result", result)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = function()
        texts = lambda batch: batch.column(0).field(place)
        for part in slices(batches, size, texts):
            yield pa.RecordBatch.from_arrays([part.column(0), apply(texts(part), *(part.column(0).field(k) for k in others))], ["row", "result"])

    return packed.mapInArrow(run, schema)


def row_number(docs: DataFrame) -> Column:
    """A number for each row that depends only on its file and its place there, not on how Spark cuts the files.

    docs must come straight from Parquet files.
    """
    source = docs.metadataColumn("_metadata")
    return F.xxhash64(source["file_path"]).bitwiseXOR(source["row_index"])


def number_rows(docs: DataFrame) -> DataFrame:
    """number (unique, the same whenever the stored table is read; see row_number) and row (all columns as a struct)."""
    return docs.select(row_number(docs).alias("number"), F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
