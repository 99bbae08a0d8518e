"""The source tables, read with their declared schemas."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from claimgauge.session import run_concurrently
from claimgauge.sources.files import HadoopPath
from claimgauge.sources.schemas import ALL_SCHEMAS, SOURCE_SCHEMAS, to_ddl


class SourceError(ValueError):
    """A source table is missing or does not match its declared schema."""


def _source(name: str) -> property:
    return property(lambda sources: sources.table(name), doc=f"The rows of ``{name}``.")


@dataclass(frozen=True)
class Sources:
    """A folder that holds each source table as a Parquet file or folder called ``<table>.parquet``.

    Tables are loaded lazily. ``given`` overrides tables with DataFrames from elsewhere, such as
    a catalog, a database or a micro-batch. ``pinned_files`` holds the file fingerprints of the
    tables loaded by :meth:`pinned`.
    """

    spark: SparkSession
    folder: str
    given: Mapping[str, DataFrame] = field(default_factory=dict)
    pinned_files: Mapping[str, str] = field(default_factory=dict)

    claims = _source("claims")
    registries = _source("registries")
    patients = _source("patients")
    companies = _source("companies")
    holdings = _source("holdings")
    clinic_sites = _source("clinic_sites")
    cities = _source("cities")
    regions = _source("regions")
    record_services = _source("record_services")
    pricelist_groups = _source("pricelist_groups")
    group_clusters = _source("group_clusters")
    service_tree = _source("service_tree")

    def table(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name].select(*ALL_SCHEMAS[name])
        return self.spark.read.schema(to_ddl(ALL_SCHEMAS[name])).parquet(
            str(self.path(name))
        )

    def path(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, str(self.folder)) / f"{name}.parquet"

    def using(self, **tables: DataFrame) -> Sources:
        """Return a copy with the given tables overridden."""
        still_pinned = {
            name: fingerprint
            for name, fingerprint in self.pinned_files.items()
            if name not in tables
        }
        return replace(self, given={**self.given, **tables}, pinned_files=still_pinned)

    def pinned(self) -> Sources:
        """Validate the sources and snapshot their file listings, so that all steps of a run see the same rows.

        Fingerprints are taken first, so a file arriving in between triggers change detection on the next run.
        """
        if self.pinned_files.keys() == SOURCE_SCHEMAS.keys():
            return self
        fingerprints = self.checked().state()
        tables = dict(
            zip(
                SOURCE_SCHEMAS,
                run_concurrently(self.spark, self.table, SOURCE_SCHEMAS),
                strict=True,
            )
        )
        return replace(self.using(**tables), pinned_files=fingerprints)

    def shares(self, name: str, other: Sources) -> bool:
        """Return whether both instances read the table from the same DataFrame or folder, so its rows are identical."""
        return self.given.get(name) is other.given.get(name) and (
            name in self.given or self.folder == other.folder
        )

    def exist(self) -> bool:
        """Return whether any source data is available. Reports can also run from stored tables alone."""
        return bool(self.given) or HadoopPath(self.spark, str(self.folder)).exists()

    def checked(self) -> Sources:
        """Validate the source schemas and return ``self``, or raise a :class:`SourceError` listing all errors.

        Without validation, a missing column would be read as nulls and a type mismatch would only
        fail mid-job. This reads one file footer per table and no rows.
        """
        errors_by_table = run_concurrently(self.spark, self._problems, SOURCE_SCHEMAS)
        errors = [error for table_errors in errors_by_table for error in table_errors]
        if errors:
            raise SourceError("; ".join(errors))
        return self

    def state(self) -> dict[str, str]:
        """Return a fingerprint of each table's files, to detect possible changes without reading rows.

        Unpinned overrides cannot be fingerprinted, so they get a random value and always appear changed.
        """

        def get_fingerprint(name: str) -> str:
            return self.pinned_files.get(name) or (
                uuid.uuid4().hex if name in self.given else self.path(name).state()
            )

        return dict(
            zip(
                SOURCE_SCHEMAS,
                run_concurrently(self.spark, get_fingerprint, SOURCE_SCHEMAS),
                strict=True,
            )
        )

    def _problems(self, name: str) -> list[str]:
        try:
            df = (
                self.given[name]
                if name in self.given
                else self.spark.read.parquet(str(self.path(name)))
            )
        except AnalysisException:
            return [f"table {name} is missing from {self.folder}"]
        actual_types = dict(df.dtypes)
        return [
            (
                f"column {name}.{column} is {actual_types[column]}, not {expected_type}"
                if column in actual_types
                else f"column {name}.{column} is missing"
            )
            for column, expected_type in SOURCE_SCHEMAS[name].items()
            if actual_types.get(column) != expected_type
        ]
