"""Exactly-once claim ingestion: redelivered duplicates are dropped and corrections are kept."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from claimgauge.sources.files import HadoopPath
from claimgauge.sources.schemas import SOURCE_SCHEMAS, to_ddl
from claimgauge.streaming.runner import start

LANDED_CLAIMS = "landed_claims"


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows across the entire history of the stream.

    The state store holds a 32-byte digest instead of each full row. Streaming deduplication has no map-side
    combine, so each task first deduplicates within its own Arrow batches. Otherwise, a heavily duplicated
    row would skew the shuffle and overload one task.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column("_digest")
            yield batch.take(pc.index_in(digests.unique(), digests))

    hashed_df = df.withColumn("_digest", unhex(sha2(to_json(struct("*")), 256)))
    return (
        hashed_df.mapInArrow(deduplicate_arrow_batches, hashed_df.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def start_claim_ingestion_stream(
    claims: DataFrame, folder: HadoopPath, *, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends deduplicated claim rows to ``landed_claims``."""
    writer = (
        deduplicate_rows(claims)
        .writeStream.format("parquet")
        .option("path", str(folder / LANDED_CLAIMS))
    )
    return start(writer, LANDED_CLAIMS, folder, every)


def landed_claims(folder: HadoopPath) -> DataFrame:
    """Read the claims from all committed micro-batches."""
    return folder.spark.read.schema(to_ddl(SOURCE_SCHEMAS["claims"])).parquet(
        str(folder / LANDED_CLAIMS)
    )
