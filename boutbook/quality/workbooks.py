"""Pre-ingestion checks for uploaded workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    inline,
    nullif,
    octet_length,
    sha2,
    when,
)

from boutbook.scale.joins import lookup
from boutbook.schemas import KEPT_COLUMNS
from boutbook.sources.workbooks import summarize

# Retained columns that the pipeline recomputes, overwriting any workbook values.
RECOMPUTED_COLUMNS = ("weight", "w_name", "l_name")


def inspect_headers(uploads: DataFrame) -> DataFrame:
    """List the headers of readable workbooks and how the pipeline would handle each column."""
    header = col("header")
    occurrences = array_size(F.filter("row_headers", lambda other: other == header))
    action = (
        when(occurrences > 1, "collision")
        .when(header == "wt", "weight_source")
        .when(header.isin(*RECOMPUTED_COLUMNS), "replaced")
        .when(header.isin(*sorted(KEPT_COLUMNS)), "kept")
        .otherwise("dropped")
    )
    return (
        summarize(uploads.select("workbook_id", "content"))
        .select(
            "workbook_id", col("headers.header").alias("row_headers"), inline("headers")
        )
        .select(
            "workbook_id", "position", "raw_header", "header", action.alias("action")
        )
    )


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Return each upload's size, ``digest``, status and row count, decoding it only once."""
    return summarize(
        uploads.select(
            "workbook_id",
            "file_name",
            octet_length("content").cast("long").alias("size_bytes"),
            sha2("content", 256).alias("digest"),
            "content",
        )
    )


def build_intake_report(upload_summaries: DataFrame) -> DataFrame:
    """Report :func:`inspect_uploads` results, linking identical files to their first upload."""
    originals = upload_summaries.groupBy("digest").agg(
        F.min("workbook_id").alias("original_id")
    )
    return lookup(upload_summaries, originals, ["digest"]).select(
        "workbook_id",
        "file_name",
        "size_bytes",
        "status",
        "data_rows",
        nullif("original_id", "workbook_id").alias("duplicate_of"),
    )
