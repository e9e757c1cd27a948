"""Strict, line-by-line ingestion of raw CSV files.

Spark's CSV reader repairs malformed quoting and accepts "inf" or "1d" as numbers. This module first uses a regex
to validate that each line follows RFC 4180 and each field is a valid literal of its declared type. Invalid lines
are quarantined unchanged and never affect adjacent lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lotline.session import ensure_parallelism
from lotline.sources.store import StoredResult

# Strings that represent null in the source files.
NULL_MARKERS = ("", "NA", "NaN", "NULL")

# Spark's CSV parser treats this as a record terminator. During parsing it is swapped for "\n", which no line contains.
_RECORD_END = "\uffff"

_TEXT_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
_LITERAL_PATTERNS = {
    LongType(): r"[+-]?[0-9]++",
    FloatType(): _DECIMAL_PATTERN,
    DoubleType(): _DECIMAL_PATTERN,
    DateType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as rows of ``file_name``, ``line_text`` and ``place``, a sort key that gives file order."""
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line_text"),
        sort_key.alias("place"),
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse one record per line, replacing ``line_text`` with ``valid``, the schema's columns and ``rejected_line``.

    The schema's first field is the key and must be non-null. Empty lines and headers are skipped.
    """
    key, record = schema.names[0], col("_record")
    passthrough = [name for name in lines_df.columns if name != "line_text"]
    is_well_formed = record.rlike(rf"\A{','.join(map(_field_pattern, schema))}\z")
    escaped_record = when(is_well_formed, replace(record, lit(_RECORD_END), lit("\n")))
    string_schema = ", ".join(f"`{name}` string" for name in schema.names)
    typed_df = (
        lines_df.withColumn("_record", regexp_replace("line_text", r"\r\z", ""))
        .filter(
            ~col("line_text").isin("", "\r") & ~col("line_text").startswith(f"{key},")
        )
        .withColumn("_fields", from_csv(escaped_record, string_schema, {"escape": '"'}))
        .selectExpr(
            *passthrough,
            "line_text",
            "_fields",
            *[f"{_value(field)} AS `{field.name}`" for field in schema],
        )
    )
    is_valid_sql = " AND ".join(
        [f"`{key}` IS NOT NULL", *map(_range_check_sql, schema)]
    )
    return typed_df.withColumn("valid", expr(is_valid_sql)).selectExpr(
        *passthrough,
        "valid",
        *[f"CASE WHEN valid THEN `{name}` END AS `{name}`" for name in schema.names],
        "CASE WHEN NOT valid THEN line_text END AS rejected_line",
    )


def load_lines(
    lines_df: DataFrame, schema: StructType, result: StoredResult
) -> DataFrame:
    """Parse the lines once and persist the result for later runs to reuse.

    A single pass writes the valid (``outcome=loaded``) and rejected (``outcome=quarantined``) partitions.
    """

    def write(output_dir: str) -> None:
        outcome = when(col("valid"), "loaded").otherwise("quarantined")
        parse_lines(ensure_parallelism(lines_df), schema).withColumn(
            "outcome", outcome
        ).write.partitionBy("outcome").parquet(output_dir)

    output_schema = StructType(
        [
            StructField("file_name", StringType()),
            StructField("valid", BooleanType()),
            *schema,
            StructField("rejected_line", StringType()),
        ]
    )
    return (
        lines_df.sparkSession.read.schema(output_schema)
        .parquet(result.reuse_or_build(write))
        .drop("outcome")
    )


def _field_pattern(field: StructField) -> str:
    """Build a regex for an optionally quoted field: any text for strings, otherwise a typed literal or null marker."""
    if field.dataType == StringType():
        return f"(?:{_TEXT_PATTERN})"
    padded = f" *+(?:{'|'.join([_LITERAL_PATTERNS[field.dataType], *filter(None, NULL_MARKERS)])})?+ *+"
    return f'(?>"{padded}"|{padded})'


def _value(field: StructField) -> str:
    field_ref = f"_fields.`{field.name}`"
    if field.dataType == StringType():
        return f"CASE WHEN {field_ref} NOT IN {NULL_MARKERS} THEN replace({field_ref}, '\\n', '{_RECORD_END}') END"
    cast_sql = f"try_cast({field_ref} AS {field.dataType.simpleString()})"
    return (
        f"nanvl({cast_sql}, NULL)"
        if isinstance(field.dataType, FractionalType)
        else cast_sql
    )


def _range_check_sql(field: StructField) -> str:
    """Build a SQL predicate that rejects well-formed but out-of-range values, such as overflows or February 30."""
    if isinstance(field.dataType, FractionalType):
        return f"NOT abs(`{field.name}`) <=> double('inf')"
    return f"(`{field.name}` IS NOT NULL OR coalesce(trim(_fields.`{field.name}`), '') IN {NULL_MARKERS})"
