"""Parquet tables with atomic batch commits.

A batch is written to a staging directory that Parquet readers ignore, then renamed to
`batch=<number>`. A job that fails before the rename leaves the table unchanged. If two jobs start
from the same version, only one commits the next batch and the other fails. This requires storage
with atomic directory renames.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, regexp_extract, struct
from pyspark.sql.types import StructType

from loanmart.operators.sizes import input_bytes
from loanmart.runtime import run_concurrently
from loanmart.sources.folders import Folder

_BATCH_GLOB = "batch=*"
_OVERWRITE_MARKER = "_REPLACES_EARLIER"
_COMPACTION_MANIFEST = "_MERGES_ALL_BUT.json"
_REJECTED_DIR = "_refused"
_METADATA_FILE = "_note.json"


@dataclass(frozen=True)
class StagedBatch:
    """An uncommitted batch that is not yet visible to readers."""

    folder: Folder
    target: Folder

    def note(self, metadata: dict) -> None:
        """Write metadata to commit with the batch, such as the inputs it was built from."""
        self.folder.write_note(_METADATA_FILE, json.dumps(metadata, indent=2))

    def commit(self) -> None:
        """Atomically make the batch visible to readers."""
        self.folder.rename_to(self.target)


class BatchTable:
    """A snapshot of a table, taken when this object is created.

    Args:
        folder: the directory containing the batches.
        schema: the table schema; inferred from the files if omitted.
        opening: external Parquet paths with the initial rows that predate the first batch.

    Attributes:
        version: the next batch number.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | None = None,
        opening: Sequence[str] = (),
    ) -> None:
        self._folder = folder
        self._schema = schema
        self._opening = list(opening)
        self._batches = folder.names(_BATCH_GLOB)
        self.version = (
            _parse_batch_number(self._batches[-1]) + 1 if self._batches else 0
        )

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(self._opening or self._batches)

    def paths(self) -> list[str]:
        """Return the Parquet paths that make up this snapshot."""
        return list(self._parts().values())

    def added_since(self, version: int) -> list[str] | None:
        """Return the paths appended since `version`, or None if the changes aren't append-only."""
        new_batches = [
            name for name in self._batches if _parse_batch_number(name) >= version
        ]
        if version > self.version or self._marked(_OVERWRITE_MARKER).intersection(
            new_batches
        ):
            return None
        compactions = self._marked(_COMPACTION_MANIFEST)
        return [
            f"{self._folder.path}/{name}"
            for name in new_batches
            if name not in compactions
        ]

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally from a subset of the table's paths."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self._folder.path}")
        reader = self._folder.spark.read
        reader = reader.schema(self._schema) if self._schema else reader
        return reader.parquet(*(self.paths() if paths is None else paths))

    def read_latest(self, key: str) -> DataFrame:
        """Read the latest row for each key. Intended for tables maintained with `update`."""
        return latest_by_batch(self._read_with_batch_number(), key)

    def has_refused(self) -> bool:
        """Return whether any batch has a rejected-rows output, even an empty one."""
        return bool(self._marked(_REJECTED_DIR))

    def read_refused(self, schema: str | None = None) -> DataFrame:
        """Read the rejected rows of all committed batches, with their `batch` number.

        If `schema` is omitted, the schemas of all loads are merged, which triggers a Spark job.
        """
        batch_names = self._folder.names_holding(_BATCH_GLOB, _REJECTED_DIR)
        if not batch_names:
            raise FileNotFoundError(
                f"no batch of {self._folder.path} records refused rows"
            )
        paths = [
            f"{self._folder.path}/{name}/{_REJECTED_DIR}/*.parquet"
            for name in batch_names
        ]
        batch_no = regexp_extract(
            "_metadata.file_path", f"([0-9]+)/{_REJECTED_DIR}/[^/]+$", 1
        )
        reader = self._folder.spark.read.option("mergeSchema", True)
        rejected_df = (reader.schema(schema) if schema else reader).parquet(*paths)
        return rejected_df.withColumn("batch", batch_no.cast("long"))

    def last_note(self) -> dict | None:
        """Return the latest batch's metadata, if any."""
        if not self._batches:
            return None
        return json.loads(
            (self._folder / self._batches[-1]).read_note(_METADATA_FILE) or "null"
        )

    def has_tag(self, tag: str) -> bool:
        """Return whether a batch with this tag is committed. Used to keep writes idempotent."""
        return bool(self._folder.names_holding(_BATCH_GLOB, f"_TAG-{tag}"))

    def tags(self, pattern: str) -> list[str]:
        """Return the committed tags that match a glob pattern."""
        return [
            n.removeprefix("_TAG-")
            for n in self._folder.names(f"{_BATCH_GLOB}/_TAG-{pattern}")
        ]

    def begin(self, replace: bool = False) -> StagedBatch:
        """Start a batch for the caller to fill. With `replace`, its commit overwrites the table."""
        staging_dir = self._folder / f"_staged-{uuid.uuid4().hex}"
        if replace:
            staging_dir.write_note(_OVERWRITE_MARKER)
        return StagedBatch(staging_dir, self._folder / f"batch={self.version:09d}")

    def stage(
        self,
        df: DataFrame,
        replace: bool = False,
        tag: str | None = None,
        refused: DataFrame | None = None,
    ) -> StagedBatch:
        """Write the next batch to staging. With `replace`, its commit overwrites the table.

        Rejected rows passed as `refused` are committed with the batch but aren't part of the table.
        """
        batch = self.begin(replace)
        staging_dir = batch.folder
        outputs = {staging_dir.path: df}
        if refused is not None:
            outputs[f"{staging_dir.path}/{_REJECTED_DIR}"] = refused
        run_concurrently(
            staging_dir.spark,
            lambda path: outputs[path].write.parquet(path, "append"),
            outputs,
        )
        if tag:
            staging_dir.write_note(f"_TAG-{tag}")
        return batch

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Atomically append rows to the table."""
        self.stage(df, tag=tag).commit()

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table. Earlier batches stay on disk for in-flight readers."""
        self.stage(df, replace=True, tag=tag).commit()

    def update(
        self, df: DataFrame, key: str, tag: str | None = None, most_batches: int = 50
    ) -> None:
        """Upsert rows by key. Only `df` is written until `most_batches` triggers a compaction."""
        self.stage_update(df, key, tag, most_batches).commit()

    def stage_update(
        self, df: DataFrame, key: str, tag: str | None = None, most_batches: int = 50
    ) -> StagedBatch:
        """Stage an upsert without committing it. See `update`."""
        if len(self.paths()) < most_batches:
            return self.stage(df, tag=tag)
        updates_df = df.withColumn("batch", lit(self.version))
        all_versions_df = self._read_with_batch_number().unionByName(updates_df)
        return self.stage(latest_by_batch(all_versions_df, key), replace=True, tag=tag)

    def merge_small_batches(
        self, sort_cols: Sequence[str], least: int, small_bytes: int
    ) -> None:
        """Compact the parts under `small_bytes` into one batch, if there are `least` or more."""
        parts = self._parts()
        small = [
            name
            for name in parts
            if input_bytes(self.read([parts[name]])) < small_bytes
        ]
        if len(small) >= least:
            batch = self.stage(
                self.read([parts[name] for name in small]).orderBy(*sort_cols)
            )
            batch.folder.write_note(
                _COMPACTION_MANIFEST, json.dumps(sorted(parts.keys() - small))
            )
            batch.commit()

    def _parts(self) -> dict[str, str]:
        """Return the active data paths, keyed by names independent of the table's location."""
        parts = {f"opening={index}": path for index, path in enumerate(self._opening)}
        parts |= {name: f"{self._folder.path}/{name}" for name in self._batches}
        rewrites = self._marked(f"{{{_OVERWRITE_MARKER},{_COMPACTION_MANIFEST}}}")
        if not rewrites:
            return parts
        last = max(rewrites)
        retained = json.loads(
            (self._folder / last).read_note(_COMPACTION_MANIFEST) or "[]"
        )
        return {
            name: parts[name]
            for name in retained + self._batches[self._batches.index(last) :]
        }

    def _marked(self, marker: str) -> set[str]:
        if not self._batches:
            return set()
        return set(self._folder.names_holding(_BATCH_GLOB, marker)).intersection(
            self._batches
        )

    def _read_with_batch_number(self) -> DataFrame:
        return self._folder.spark.read.option("basePath", self._folder.path).parquet(
            *self.paths()
        )


def _parse_batch_number(batch_name: str) -> int:
    return int(batch_name.partition("=")[2])


def latest_by_batch(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `batch`."""
    values = struct(*df.drop(key, "batch").columns)
    return (
        df.groupBy(key)
        .agg(max_by(values, "batch").alias("latest"))
        .select(key, "latest.*")
    )
