"""Read and write CSV directories compatible with spreadsheets and databases (RFC 4180, UTF-8)."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from boutbook.functions.numbers import replace_nan_with_null
from boutbook.functions.text import quoted
from boutbook.sources.tables import text_compression_options

# Spark's defaults would trim whitespace and escape quotes with a backslash.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable across tasks, so cap the number of rows per file.
ROWS_PER_FILE = 250_000


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    keep_empty_text: bool = True,
    compression: str = "none",
) -> DataFrame:
    """Write the rows as CSV, overwriting any existing output, and read them back.

    Null and NaN are written as empty fields. Empty strings are written as quoted empty fields,
    which other tools also read as empty but :func:`read_csv` distinguishes from null. If
    ``keep_empty_text`` is false, empty strings become null.
    """
    formatted_doubles = {
        name: _format_number(name) for name, dtype in rows.dtypes if dtype == "double"
    }
    formatted_df = replace_nan_with_null(rows).withColumns(formatted_doubles)
    writer = formatted_df.write.mode("overwrite").options(lineSep="\n", **CSV_OPTIONS)
    writer = writer.options(
        maxRecordsPerFile=ROWS_PER_FILE, **text_compression_options(compression)
    )
    writer.option("emptyValue", '""' if keep_empty_text else "").csv(path)
    return read_csv(rows.sparkSession, path, rows.schema)


def _format_number(column: str) -> Column:
    """Format a double, avoiding scientific notation (``4.0000001E7``) for whole-number ids."""
    number_expr = quoted(column)
    bigint_expr = f"try_cast({number_expr} AS bigint)"
    return expr(
        f"if({bigint_expr} = {number_expr}, string({bigint_expr}) || '.0', string({number_expr}))"
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with the given schema, failing on a header mismatch or a malformed record.

    Line endings are detected from each file's header, so Windows (CRLF) files also load.
    """
    return spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # Use a sentinel that never occurs in the data, so only unquoted empty fields are null.
        nullValue=uuid.uuid4().hex,
    )
