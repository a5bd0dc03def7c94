"""Read folders and files in place from any storage using Spark's native readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierline.operators.conform import conform
from tierline.operators.inference import infer_schema

# Avro requires the external spark-avro module on the classpath.
FOLDER_FORMATS = ("parquet", "orc", "json", "csv", "xml", "avro", "text")


def read_folder(
    spark: SparkSession,
    path: str,
    file_type: str | None = None,
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read a folder as ``file_type`` (case-insensitive, default Parquet). A malformed record fails the read."""
    file_format = (file_type or "parquet").lower()
    if file_format not in FOLDER_FORMATS:
        raise ValueError(
            f"Unknown file format {file_type!r}; choose from {FOLDER_FORMATS}"
        )
    return spark.read.load(
        path, file_format, schema, **({"mode": "FAILFAST"} | options)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    delimiter: str = ",",
    **options: str,
) -> DataFrame:
    """Read CSV files with a header. Large files are split unless ``multiLine`` is enabled in ``options``.

    Without a ``schema``, types are inferred, which costs an extra pass. With one, a mismatched
    header or a value that cannot be cast fails the read.
    """
    df = _load_csv(spark, path, schema, delimiter, options)
    return df if schema else conform(df, infer_schema(df))


def read_csv_as_strings(
    spark: SparkSession, path: str, delimiter: str = ",", **options: str
) -> DataFrame:
    """Read CSV files with a header as string columns. Empty fields are null."""
    return _load_csv(spark, path, None, delimiter, options)


def _load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    delimiter: str,
    options: dict,
) -> DataFrame:
    default_options = {
        "sep": delimiter,
        "header": "true",
        "escape": '"',
        "enforceSchema": "false",
    }
    return read_folder(spark, path, "csv", schema, **(default_options | options))
