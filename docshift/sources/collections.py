"""Scans of exported collections with declared schemas."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.schemas import COLLECTIONS


def collection_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(source_dir, f"{name}.{fmt}")


#: Extended JSON wraps values that JSON has no type for in objects with one of these keys, by declared type.
_WRAPPERS = {
    T.StringType: ["$oid"],
    T.IntegerType: ["$numberInt", "$numberLong"],
    T.LongType: ["$numberLong", "$numberInt"],
    T.DoubleType: ["$numberDouble", "$numberDecimal", "$numberLong", "$numberInt"],
    T.TimestampType: ["$date"],
    T.BinaryType: ["$binary"],
}


def _inside(value: Column, *keys: str) -> Column:
    """What an object holds under the first of ``keys`` that it has, or ``value`` itself."""
    return F.coalesce(*[F.try_variant_get(value, f"$['{key}']", "variant") for key in keys], value)


def _shape(kind: T.DataType) -> str:
    """A declared type with a variant in place of each plain value."""
    if isinstance(kind, T.StructType):
        return f"struct<{', '.join(f'`{f.name}`: {_shape(f.dataType)}' for f in kind)}>"
    if isinstance(kind, T.ArrayType):
        return f"array<{_shape(kind.elementType)}>"
    if isinstance(kind, T.MapType):
        return f"map<string, {_shape(kind.valueType)}>"
    return "variant"


def _each(value: Column, kind: T.DataType, place: str, read: Callable[[Column, T.DataType, str], Column]) -> Column:
    """A value of the shape of ``kind`` with ``read`` applied to each plain value; absent fields are null."""
    if isinstance(kind, T.StructType):
        fields = [_each(value[f.name], f.dataType, f"{place}.{f.name}", read).alias(f.name) for f in kind]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda v: _each(v, kind.elementType, place, read))
    if isinstance(kind, T.MapType):
        return F.transform_values(value, lambda _, v: _each(v, kind.valueType, place, read))
    return read(value, kind, place)


def _unreadable(text: Column, kind: T.DataType, place: str) -> Column:
    wanted = "date" if isinstance(kind, T.TimestampType) else kind.simpleString()
    return F.raise_error(F.concat(F.lit(f"unreadable {wanted} in {place}: "), text)).cast(kind)


def _text(value: Column, kind: T.DataType, place: str) -> Column:
    """The text of a variant without its wrapper."""
    plain = _inside(value, *_WRAPPERS.get(type(kind), []))
    if isinstance(kind, T.TimestampType):
        plain = _inside(plain, "$numberLong")
    if isinstance(kind, T.BinaryType):
        plain = _inside(plain, "base64")
    text = F.variant_get(plain, "$", "string")
    if not isinstance(kind, T.StringType):
        return text
    # an object or a list is no text, but a text can look like one
    nested = F.left(text, F.lit(1)).isin("{", "[") & F.schema_of_variant(plain).rlike("^(OBJECT|ARRAY)")
    return F.when(nested, _unreadable(text, kind, place)).otherwise(text)


def _typed(text: Column, kind: T.DataType, place: str) -> Column:
    """A text as its declared type; one that cannot be read is an error."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.TimestampType):  # ISO 8601, or milliseconds since 1970
        moment = text.try_cast("timestamp")
        # a failed cast to a number is slow, so a text with a time of day is not tried as one
        found = F.when(text.contains(":"), moment).otherwise(F.coalesce(F.timestamp_millis(text.try_cast("long")), moment))
    elif isinstance(kind, T.BinaryType):
        found = F.try_to_binary(text, F.lit("base64"))
    else:
        found = text.try_cast(kind)
    return F.when(text.isNotNull(), F.coalesce(found, _unreadable(text, kind, place)))


def parse_documents(lines: DataFrame, schema: T.StructType, name: str = "document") -> DataFrame:
    """Typed documents of JSON lines (column ``value``), plain or in MongoDB's extended form.

    Each value is decoded by its declared type, so a text that looks like an extended value stays
    a text.  A line that is no JSON object, and a value that its type cannot hold, stop the job with
    an error that names the field; empty lines are passed over.
    """
    documents = lines.filter(F.trim("value") != "").select(F.variant_get(F.parse_json("value"), "$", _shape(schema)).alias("d"))
    # two steps, so that each text is taken out once and then read
    texts = documents.select(*[_each(F.col("d")[f.name], f.dataType, f"{name}.{f.name}", _text).alias(f.name) for f in schema])
    return texts.select(*[_each(F.col(f.name), f.dataType, f"{name}.{f.name}", _typed).alias(f.name) for f in schema])


def scan_collection(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """All documents of a collection, read with its declared schema.

    ``fmt`` is ``parquet`` (one file or folder per collection) or ``json``
    (JSON lines, plain or in MongoDB's extended form).  The schema is never inferred, so absent fields read as
    NULL and Catalyst can prune nested columns at the scan.
    """
    schema = COLLECTIONS[name]
    reader = spark.read.schema(schema)
    path = collection_path(source_dir, name, fmt)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return parse_documents(spark.read.text(path), T.StructType.fromDDL(schema), name)
    raise ValueError(f"unsupported format {fmt}")


def scan_optional(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame | None:
    """A collection that an export may lack, or None when it was not exported."""
    try:
        df = scan_collection(spark, source_dir, name, fmt)
        df.schema  # resolves the path
        return df
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def scan_blobs(
    spark: SparkSession, source_dir: str, with_content: bool = False, fmt: str = "parquet"
) -> DataFrame:
    """Stored-file metadata, optionally with the bytes.

    Joins on metadata never carry ``content``; the bytes are attached only
    where files are copied.
    """
    blobs = scan_collection(spark, source_dir, "blob_files", fmt)
    return blobs if with_content else blobs.drop("content")


def scan_target(spark: SparkSession, target_dir: str, table: str) -> DataFrame:
    """A table already written to the target folder."""
    return spark.read.parquet(os.path.join(target_dir, table))
