"""Versioned Parquet tables with atomic commits."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paytally.operators.joins import join_dimension
from paytally.sources.buckets import apply_write_layout
from paytally.sources.versions import Versions, next_folder_name

# After this many upserts or appends, their folders are compacted into one. No row is rewritten twice.
MAX_CHANGE_FOLDERS = 16
MAX_APPENDED_FOLDERS = 256


class Table:
    """A merge-on-read table made up of base data folders and change folders.

    An upsert writes only the changed keys, which are merged at read time, so its cost scales with the
    size of the change rather than the table. ``compact`` merges the changes into the base data.

    Methods that take a ``batch`` id skip batches that are already committed, which makes them
    exactly-once sinks for a single streaming query.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._versions = Versions(spark, location)

    def exists(self) -> bool:
        return self._versions.latest()["number"] > 0

    def read(self) -> DataFrame:
        """Read a snapshot of the latest version. Later commits don't affect the result."""
        version = self._published()
        schema = StructType.fromJson(version["schema"])
        rows = self._read_parts(version, version["parts"])
        if not version["changes"]:
            return rows
        changed_keys = (
            self._scan(schema, version["changes"]).select(*version["keys"]).distinct()
        )
        changed_rows = (
            self._latest_changes(version)
            .where("NOT _removed")
            .drop("_removed", "_version")
        )
        return join_dimension(
            rows, changed_keys, version["keys"], "anti", nulls_match=True
        ).union(changed_rows)

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        batch: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> "Table":
        """Overwrite the table with ``rows``.

        ``verify`` is called on the written data before the commit. If it raises, the table is unchanged.
        """
        version = self._versions.latest()
        if not _is_batch_committed(version, batch):
            metadata = {
                "schema": rows.schema.jsonValue(),
                "parts": [self._write_part(rows, version, partition_by)],
            }
            if verify:
                verify(self._read_parts(metadata, metadata["parts"]))
            self._publish(
                version,
                batch,
                partition_by=partition_by,
                changes=[],
                folded=0,
                **metadata,
            )
        return self

    def append(self, rows: DataFrame, batch: int | None = None) -> "Table":
        """Append rows with schema evolution. New columns are null in existing rows."""
        version = self._versions.latest()
        if version["number"] == 0:
            return self.replace(rows, batch=batch)
        if not _is_batch_committed(version, batch):
            self._require_compacted(version)
            new_part = self._write_part(rows, version, version["partition_by"]) | {
                "appended": True
            }
            parts = [*self._gather_appends(version), new_part]
            self._publish(
                version, batch, schema=_merge_schema(version, rows), parts=parts
            )
        return self

    def last_appended(self) -> DataFrame:
        """Read back the rows written by the most recent ``append``."""
        version = self._published()
        return self._scan(
            StructType.fromJson(version["schema"]), [version["parts"][-1]["folder"]]
        )

    def replace_where(self, rows: DataFrame, condition: str) -> "Table":
        """Replace the rows matching a SQL condition on the partition column, without rewriting existing files."""
        version = self._published()
        self._require_compacted(version)
        negated_condition = f"({condition}) IS NOT TRUE"
        parts = [
            part | {"filter": f"{part.get('filter', 'TRUE')} AND {negated_condition}"}
            for part in version["parts"]
            if part.get("filter") != condition
        ]
        new_part = self._write_part(
            rows.where(condition), version, version["partition_by"]
        )
        self._versions.publish(
            version, parts=[*parts, new_part | {"filter": condition}]
        )
        return self

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        touched: DataFrame | None = None,
        batch: int | None = None,
    ) -> "Table":
        """Insert or replace all rows for each key in ``rows``, and delete keys that appear only in ``touched``."""
        version = self._versions.latest()
        if version["number"] == 0:
            return self.replace(rows, batch=batch)
        if _is_batch_committed(version, batch):
            return self
        if version["changes"] and version["keys"] != list(keys):
            raise ValueError(
                f"{self.location} is keyed by {version['keys']}, not by {list(keys)}"
            )
        change_rows = rows.withColumn("_removed", F.lit(False))
        if touched is not None:
            change_rows = change_rows.unionByName(
                touched.selectExpr(*keys, "TRUE AS _removed"), allowMissingColumns=True
            )
        changes = list(version["changes"])
        compacted_count = version.get("folded", 0)
        if len(changes) - compacted_count >= MAX_CHANGE_FOLDERS:
            changes[compacted_count:] = [
                self._write(
                    self._latest_changes(
                        version | {"changes": changes[compacted_count:]}
                    ),
                    version,
                )
            ]
            compacted_count += 1
        changes.append(
            self._write(
                change_rows.withColumn("_version", F.lit(version["number"])), version
            )
        )
        self._publish(
            version,
            batch,
            schema=_merge_schema(version, rows),
            keys=list(keys),
            changes=changes,
            folded=compacted_count,
        )
        return self

    def compact(self) -> "Table":
        """Rewrite the table as one folder, so that reading it is a plain scan again."""
        return self.replace(self.read(), self._published()["partition_by"])

    def folders_in_use(self) -> list[str]:
        """List the latest version's data folders. A retention job may delete the others, but not ``_versions``."""
        version = self._published()
        names = [part["folder"] for part in version["parts"]] + version["changes"]
        return [f"{self.location}/{name}" for name in names]

    def _publish(self, version: dict, batch: int | None, **changes) -> None:
        self._versions.publish(
            version, **changes, **({} if batch is None else {"batch": batch})
        )

    def _published(self) -> dict:
        version = self._versions.latest()
        if "parts" not in version:
            raise FileNotFoundError(f"No table is stored at {self.location}")
        return version

    def _require_compacted(self, version: dict) -> None:
        if version["changes"]:
            raise ValueError(f"{self.location} has pending upserts; compact it first")

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.location}/{name}" for name in folders)
        )

    def _read_parts(self, version: dict, parts: list[dict]) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        unfiltered_folders = [
            part["folder"] for part in parts if not part.get("filter")
        ]
        scans = [self._scan(schema, unfiltered_folders)] if unfiltered_folders else []
        for part in parts:
            if part.get("filter"):
                scans.append(
                    self._scan(schema, [part["folder"]])
                    .where(part["filter"])
                    .select(*schema.names)
                )
        return reduce(DataFrame.union, scans)

    def _gather_appends(self, version: dict) -> list[dict]:
        """Return the version's parts, compacting appended ones at the folder limit. Each row is compacted only once."""
        appended_parts = [part for part in version["parts"] if part.get("appended")]
        if len(appended_parts) < MAX_APPENDED_FOLDERS:
            return version["parts"]
        compacted_part = self._write_part(
            self._read_parts(version, appended_parts), version, version["partition_by"]
        )
        return [
            *(part for part in version["parts"] if not part.get("appended")),
            compacted_part,
        ]

    def _latest_changes(self, version: dict) -> DataFrame:
        schema = (
            StructType.fromJson(version["schema"])
            .add("_removed", "boolean")
            .add("_version", "integer")
        )
        changes = self._scan(schema, version["changes"])
        if len(version["changes"]) == 1:
            return changes
        latest_versions = changes.groupBy(*version["keys"]).agg(
            F.max("_version").alias("_version")
        )
        return join_dimension(
            changes, latest_versions, latest_versions.columns, "semi", nulls_match=True
        )

    def _write(
        self, rows: DataFrame, version: dict, partition_by: str | None = None
    ) -> str:
        name = next_folder_name(version)
        apply_write_layout(rows, partition_by).write.parquet(
            f"{self.location}/{name}", partitionBy=partition_by
        )
        return name

    def _write_part(
        self, rows: DataFrame, version: dict, partition_by: str | None
    ) -> dict:
        part = {"folder": self._write(rows, version, partition_by)}
        # Partition discovery works on one root folder at a time; a no-op filter forces a separate scan of this part.
        return part | {"filter": "TRUE"} if partition_by else part


def _is_batch_committed(version: dict, batch: int | None) -> bool:
    return batch is not None and batch <= version.get("batch", -1)


def _merge_schema(version: dict, rows: DataFrame) -> dict:
    schema = StructType.fromJson(version["schema"])
    existing_columns = {name.lower() for name in schema.names}
    return StructType(
        [
            *schema,
            *(
                field
                for field in rows.schema
                if field.name.lower() not in existing_columns
            ),
        ]
    ).jsonValue()
