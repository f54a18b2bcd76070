"""JSON documents with an inferred schema.

Schema inference runs on the executors: each line is parsed to a variant,
``schema_of_variant_agg`` merges the per-document schemas in a distributed
aggregate, and only the merged schema (one short string) reaches the
driver.  The merged variant types are mapped to the types Spark's JSON
reader infers: whole numbers become BIGINT, other numbers DOUBLE, and a
field holding values of conflicting types becomes text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


#: A type that follows a field's name or opens an array, or a quoted name.
_TYPE = re.compile(r"`(?:[^`]|``)*`|(?<=: )[A-Z]+(?:\(\d+,\s*\d+\))?|(?<=ARRAY<)[A-Z]+(?:\(\d+,\s*\d+\))?|^OBJECT")
_READER_TYPES = {"OBJECT": "STRUCT", "DECIMAL": "DOUBLE", "FLOAT": "DOUBLE", "VARIANT": "STRING", "VOID": "STRING",
                 "INT": "BIGINT", "SMALLINT": "BIGINT", "TINYINT": "BIGINT"}


def _to_reader_types(variant_schema: str) -> str:
    def mapped(found: re.Match) -> str:
        return _READER_TYPES.get(found[0].split("(")[0], found[0])
    return _TYPE.sub(mapped, variant_schema)


#: Options that make Spark's JSON functions keep to the JSON standard.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECT_START = r"^[ \t\r\n]*\{"


def is_json_object(value: F.Column) -> F.Column:
    """True when the whole text is one JSON object; keys may repeat.

    Spark's JSON functions stop after the first value and ignore what follows.
    So the text is read as the first item of an array that ends with the
    text's own hash: both items are found only if the text is one whole value.
    """
    mark = F.md5(value)
    items = F.from_json(F.concat(F.lit("["), value, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT)
    whole = value.rlike(_OBJECT_START) & (F.size(items) == 2) & (items[1] == mark)
    return F.coalesce(whole, F.lit(False))


def with_json_object(docs: DataFrame, schema: StructType, output: str, value_col: str = "value") -> DataFrame:
    """The rows whose whole text is one JSON object (as in ``is_json_object``),
    with that object as ``output``.

    Each text is parsed once: the closing item that proves it whole stands in the
    same array as the object.
    """
    value, mark = F.col(value_col), F.xxhash64(value_col)
    items = F.from_json(F.concat(F.lit("["), value, F.lit(',{"_mark":'), mark.cast("string"), F.lit("}]")),
                        ArrayType(StructType([*schema.fields, StructField("_mark", StringType())])), STRICT)
    # Conditions cannot be pushed below the generator, where they would parse again.
    parsed = (docs.withColumns({"_items": items, "_whole": mark.cast("string")})
              .select(*docs.columns, F.inline(F.array(F.struct("_items", "_whole")))))
    whole = (F.size("_items") == 2) & (F.col("_items")[1]["_mark"] == F.col("_whole"))
    return (parsed.where(whole & value.rlike(_OBJECT_START))
            .select(*docs.columns, F.col("_items")[0].alias(output)))


def infer_json_schema(docs: DataFrame, value_col: str = "value") -> StructType:
    """The merged schema of the JSON objects in a text column."""
    parsed = docs.where(is_json_object(F.col(value_col))).select(F.try_parse_json(F.col(value_col)).alias("v"))
    merged = parsed.where("v is not null").agg(F.schema_of_variant_agg("v")).first()[0]
    if merged is None or not merged.startswith("OBJECT<"):
        return StructType([])
    return StructType.fromDDL(_to_reader_types(merged)[len("STRUCT<"):-1])


def parse_json_column(docs: DataFrame, schema: StructType, value_col: str = "value",
                      keep=("line_no",)) -> DataFrame:
    """Typed rows of the JSON objects of a text column; other lines are
    dropped (see ``invalid_json_lines``)."""
    keep = [c for c in keep if c in docs.columns]
    return (docs.where(is_json_object(F.col(value_col)))
            .select(*keep, F.from_json(F.col(value_col), schema, STRICT).alias("_d"))
            .select(*keep, "_d.*"))


def invalid_json_lines(docs: DataFrame, value_col: str = "value", keep=("line_no",)) -> DataFrame:
    """Lines that are not a JSON object, with their text."""
    keep = [c for c in keep if c in docs.columns]
    return docs.where(~is_json_object(F.col(value_col))).select(*keep, value_col)


def json_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a folder of JSON files with the ``file_name`` they are
    stored under, as ``<path>/file_name=<name>/``.  A line ends at LF, CR or
    CR LF."""
    return spark.read.schema("value STRING, file_name STRING").text(path)
