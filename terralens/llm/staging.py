"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import pickle
import uuid
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from terralens.session import checkpoint_root


def staging_path(df: DataFrame, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(df.sparkSession)}/staged/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later steps start from the files, so a lost executor costs a re-read and
    no step that feeds several others runs twice.
    """
    path = staging_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Shared:
    """A value that every worker gets once, together with the code of its class.

    Spark's own broadcast names the class only, which workers without this
    package could not find. Arrays are sent beside the rest and used where they
    arrive, read-only, so that a worker never holds them twice.
    """

    def __init__(self, spark: SparkSession, value: Any):
        arrays: list[pickle.PickleBuffer] = []
        code = cloudpickle.dumps(value, protocol=5, buffer_callback=arrays.append)
        self._sent = spark.sparkContext.broadcast([code, [a.raw().tobytes() for a in arrays]])

    @property
    def value(self) -> Any:
        held = self._sent.value
        if held[0] is not None:
            held[:] = [None, pickle.loads(held[0], buffers=held[1])]
        return held[1]

    def unpersist(self) -> None:
        self._sent.unpersist()


def numbered_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns that text operators read: ``doc_id`` and ``text``.

    A null text counts as empty. Rows without an id are left out. Ids must be
    whole numbers: order decides which of two equal texts is the first.
    """
    if not isinstance(docs.select(id_col).schema[0].dataType, IntegralType):
        raise TypeError(f"column {id_col!r} must hold whole numbers; number the rows and keep the old ids beside them")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).filter("doc_id IS NOT NULL")


def without(df: DataFrame, *names: str) -> list[Column]:
    """The columns of ``df`` whose names (in any case) are not among ``names``."""
    taken = {n.lower() for n in names}
    return [df[f"`{c}`"] for c in df.columns if c.lower() not in taken]


def extended(schema: StructType, fields: str) -> StructType:
    """``schema`` followed by fields in DDL form."""
    return StructType(schema.fields + StructType.fromDDL(fields).fields)
