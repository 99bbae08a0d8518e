"""Incremental ingestion of CSV claim exports into a typed table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from claimgauge.operators.eligibility import with_service_month
from claimgauge.sources.files import HadoopPath
from claimgauge.sources.schemas import SOURCE_SCHEMAS, to_ddl
from claimgauge.sources.stored import TableSpec
from claimgauge.streaming.runner import MAX_FILE_AGE, get_batch_table, start

# UTF-8 with a header; quotes are escaped by doubling. An unquoted empty field is null, a quoted one an empty string.
EXPORT_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

LOADED, REJECTED = "loaded", "rejected"

# Loaded and rejected rows share a table so each file is parsed once. Only rejected rows populate `file` and `line`.
EXPORTED_CLAIMS = TableSpec(
    "exported_claims",
    {
        **SOURCE_SCHEMAS["claims"],
        "file": "string",
        "line": "string",
        "status": "string",
        "service_month": "date",
    },
    partition_by=("status", "service_month"),
)


def _parse_new_files(export_path: HadoopPath) -> DataFrame:
    reader = export_path.spark.readStream.schema(
        to_ddl({**SOURCE_SCHEMAS["claims"], "line": "string"})
    ).options(
        **EXPORT_CSV_OPTIONS,
        maxFileAge=MAX_FILE_AGE,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord="line",
        # Spark reads any field equal to this option as null, so use a random sentinel to preserve empty strings.
        nullValue=uuid.uuid4().hex,
    )
    is_rejected = col("line").isNotNull()
    return with_service_month(reader.csv(str(export_path))).withColumns(
        {
            "file": when(is_rejected, col("_metadata.file_path")),
            "status": when(is_rejected, REJECTED).otherwise(LOADED),
        }
    )


def load_exports(export_dir: str, target_dir: HadoopPath) -> DataFrame:
    """Ingest new export files and return all loaded claims.

    Rows are partitioned by service month. Records with a field that cannot be parsed as its declared type are
    quarantined, and a header mismatch fails the load. A streaming query is used because its checkpoint tracks
    processed files; it stops once all available files have been read.
    """
    batch_table = get_batch_table(EXPORTED_CLAIMS, target_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_table.part(batch_id).overwrite(batch_df)

    writer = _parse_new_files(
        HadoopPath(target_dir.spark, export_dir)
    ).writeStream.foreachBatch(write_batch)
    start(writer, EXPORTED_CLAIMS.name, target_dir, every=None).awaitTermination()
    return (
        batch_table.read()
        .filter(col("status") == LOADED)
        .select(*SOURCE_SCHEMAS["claims"])
    )


def read_rejected_lines(target_dir: HadoopPath) -> DataFrame:
    """Return the source file and raw text of each quarantined record."""
    return (
        get_batch_table(EXPORTED_CLAIMS, target_dir)
        .read()
        .filter(col("status") == REJECTED)
        .select("file", "line")
    )
