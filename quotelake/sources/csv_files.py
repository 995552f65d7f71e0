"""Read and write CSV with double-quoted fields, where embedded quotes are escaped by doubling."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    inline,
    lit,
    struct,
    to_csv,
    when,
)

from quotelake.catalog import Field, TableSpec, to_ddl
from quotelake.functions.times import LOSSLESS_TIMESTAMP_OPTIONS
from quotelake.session import with_column_once
from quotelake.sources.csv_records import read_records
from quotelake.sources.ndjson import compression_for, with_origin


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect options.

    An unquoted empty field is null, as is `null_text` if set, while `""` is an empty string. With
    `multiline` off, fields cannot contain line breaks and uncompressed files are read without a
    shuffle (see `csv_records`). If unset, it is enabled only for schemas with a free-text column,
    such as headlines.
    """

    delimiter: str = ","
    header: bool = True
    null_text: str | None = None
    multiline: bool | None = None

    def fitted_to(self, fields: Sequence[Field]) -> CsvFormat:
        """Return this format with `multiline` inferred from `fields` if it is unset."""
        needs_multiline = any(field.multiline for field in fields)
        return (
            replace(self, multiline=needs_multiline) if self.multiline is None else self
        )

    @property
    def options(self) -> dict[str, str]:
        return {
            "sep": self.delimiter,
            "escape": '"',
            # Defaults to the NUL character, which the reader would then drop from quoted fields.
            "charToEscapeQuoteEscaping": '"',
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }


def write_csv(df: DataFrame, path: str, csv_format: CsvFormat = CsvFormat()) -> None:
    """Write `df` in order as part files in the new directory `path`; gzip if it ends in .gz."""
    # Cast decimals to strings, as the CSV writer uses scientific notation for small values.
    decimal_cols = [
        name for name, data_type in df.dtypes if data_type.startswith("decimal")
    ]
    output_df = df.withColumns(
        {name: col(name).try_cast("string") for name in decimal_cols}
    )
    output_df.write.options(**csv_format.options, **LOSSLESS_TIMESTAMP_OPTIONS).csv(
        str(path),
        header=csv_format.header,
        nullValue=csv_format.null_text,
        compression=compression_for(path),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    fields: Sequence[Field],
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read a CSV dump exactly as written, failing on any record that does not match the schema."""
    df = _read_with_origin(
        spark, path, to_ddl(fields), csv_format.fitted_to(fields), mode="FAILFAST"
    )
    return df.select(*(field.name for field in fields))


def read_csv_records(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    tenant: str | None,
    csv_format: CsvFormat,
) -> DataFrame:
    """Read CSV records as string fields for validation. Malformed rows have a null `record`."""
    csv_format = csv_format.fitted_to(spec.fields)
    raw_df = _read_with_origin(
        spark,
        path,
        f"{_string_schema(spec)}, broken string",
        csv_format,
        columnNameOfCorruptRecord="broken",
    )
    record = struct(*spec.columns)
    return raw_df.select(
        "line_id",
        "file_path",
        lit(tenant).cast("string").alias("session_tenant"),
        coalesce("broken", to_csv(record, csv_format.options)).alias("line_text"),
        when(col("broken").isNull(), record).alias("record"),
    )


def split_csv_lines(
    lines_df: DataFrame, spec: TableSpec, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Parse CSV ingested as raw lines, like `read_csv_records`. All empty fields become null."""
    if csv_format.header:
        headers_df = lines_df.groupBy("file_path").agg(
            F.min("line_id").alias("line_id")
        )
        lines_df = lines_df.join(headers_df, ["file_path", "line_id"], "anti")
    delimiter = re.escape(csv_format.delimiter)
    field_pattern = rf'(?:"(?:[^"]++|"")*+"|(?!")[^{delimiter}]*+)'
    record_pattern = (
        rf"\A{field_pattern}(?:{delimiter}{field_pattern}){{{len(spec.fields) - 1}}}\z"
    )
    options = {**csv_format.options, "nullValue": csv_format.null_text or ""}
    line = col("line_text")
    record = when(
        line.rlike(record_pattern), from_csv(line, _string_schema(spec), options)
    )
    return with_column_once(lines_df, "record", record)


def _string_schema(spec: TableSpec) -> str:
    return to_ddl([Field(name) for name in spec.columns])


def _read_with_origin(
    spark: SparkSession,
    path: str,
    schema: str,
    csv_format: CsvFormat,
    **extra_options: str,
) -> DataFrame:
    """Read CSV records with source metadata columns.

    Gzip is not splittable, so Spark's built-in reader suffices for it even in multiline mode.
    """
    # Spark reads `""` as null unless `nullValue` is another string, so default to a unique sentinel.
    null_value = csv_format.null_text or uuid.uuid4().hex
    options = {
        **csv_format.options,
        **extra_options,
        "timeZone": "UTC",
        "nullValue": null_value,
    }
    reader = spark.read.options(**options, recursiveFileLookup=True)
    scan_df = reader.csv(
        str(path), schema, header=csv_format.header, multiLine=csv_format.multiline
    )
    if not csv_format.multiline or all(
        file.endswith(".gz") for file in scan_df.inputFiles()
    ):
        return with_origin(scan_df, None)
    records_df = read_records(spark, path, csv_format.delimiter, csv_format.header)
    parsed_fields = inline(array(from_csv("line_text", schema, options)))
    return records_df.select("line_id", "file_path", parsed_fields)
