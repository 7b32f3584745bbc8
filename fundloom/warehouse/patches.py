"""Copy-on-write updates that rewrite only the files containing affected rows.

A *patch* holds the rewritten files and a list of the files they supersede. It is staged first, and takes
effect when the table's patch number is committed, which can happen atomically with other
tables. Readers union the batches and patches, and skip superseded files without opening them.
A patch stores `batch_no` as a regular column, so one patch file can replace files from many batches.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from fundloom.functions.expressions import is_in
from fundloom.operators.frames import union_by_name
from fundloom.sources import files, folders
from fundloom.sources.batches import BATCH_NO, BatchStore, batch_path
from fundloom.warehouse.generations import GenerationStore

# A row's relative file path, starting at its batch or patch directory so the warehouse can be relocated.
FILE_COLUMN = "_file"
PATCHES_DIR = "_patches"
MANIFEST_FILE = "_note.json"


class _PatchManifest(NamedTuple):
    """A patch's superseded files, the batches it may contain rows from, and whether it modifies any rows."""

    retired: Sequence[str]
    batches: Sequence[int]
    changes_rows: bool


@dataclass(frozen=True)
class PatchLog:
    """The patches applied to the `batches` of one table generation, cached on first access.

    The patch count is tracked in `generations` under the name `counter`.
    """

    batches: BatchStore
    generations: GenerationStore
    counter: str

    def changes(self) -> int:
        """Count the patches that modify data rather than just move rows between files."""
        return sum(manifest.changes_rows for manifest in self._notes.values())

    def read(
        self, schema: str, requested_batches: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the current rows of the requested batches (all by default), with partition columns and `_file`."""
        spark, batch_numbers = self.batches.spark, set(self.batches.numbers())
        batch_numbers = (
            batch_numbers
            if requested_batches is None
            else batch_numbers.intersection(requested_batches)
        )
        dfs = [self.batches.read(schema, sorted(batch_numbers))]
        paths = [
            self._path(patch_no)
            for patch_no, manifest in self._notes.items()
            if batch_numbers.intersection(manifest.batches)
        ]
        if paths:
            reader = spark.read.schema(dfs[0].schema).option(
                "basePath", folders.join(self.batches.path, PATCHES_DIR)
            )
            dfs.append(
                reader.parquet(*paths).filter(
                    "true"
                    if requested_batches is None
                    else is_in(BATCH_NO, batch_numbers)
                )
            )
        file_expr = self._file_of(
            "_metadata.file_path" if batch_numbers else "string(NULL)"
        )
        return union_by_name(
            df.selectExpr(*dfs[0].columns, file_expr) for df in dfs
        ).filter(self._is_current())

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each active file. Files are only listed, not opened."""
        batch_paths = (
            batch_path(self.batches.path, batch_no)
            for batch_no in self.batches.numbers()
        )
        paths = [*batch_paths, *map(self._path, self._notes)]
        if not paths:
            return {}
        files_df = self.batches.spark.read.load(
            paths, "binaryFile", recursiveFileLookup=True
        )
        return dict(
            files_df.selectExpr(self._file_of("path"), "length")
            .filter(self._is_current())
            .collect()
        )

    def stage(
        self, df: DataFrame, superseded_files: Sequence[str], changes_rows: bool
    ) -> None:
        """Stage the next patch, overwriting any left by a failed run. It takes effect once `counter` is committed."""
        source_batches = set()
        for prefix, number in {
            tuple(file.partition("/")[0].split("=")) for file in superseded_files
        }:
            source_batches.update(
                [int(number)]
                if prefix == BATCH_NO
                else self._notes[int(number)].batches
            )
        path = self._path(len(self._notes) + 1)
        manifest = _PatchManifest(
            superseded_files, sorted(source_batches), changes_rows
        )
        files.replace_table(df, path, self.batches.subfolders)
        folders.write_text(
            self.batches.spark,
            folders.join(path, MANIFEST_FILE),
            json.dumps(manifest._asdict()),
        )

    @cached_property
    def _notes(self) -> dict[int, _PatchManifest]:
        patch_numbers = range(1, self.generations.number(self.counter) + 1)
        raw_manifests = (
            folders.read_text(
                self.batches.spark, folders.join(self._path(patch_no), MANIFEST_FILE)
            )
            for patch_no in patch_numbers
        )
        return {
            patch_no: _PatchManifest(**json.loads(text))
            for patch_no, text in zip(patch_numbers, raw_manifests)
        }

    def _file_of(self, path: str) -> str:
        return f"substring_index({path}, '/', {-2 - len(self.batches.subfolders)}) AS {FILE_COLUMN}"

    def _is_current(self) -> str:
        return f"NOT {is_in(FILE_COLUMN, (file for manifest in self._notes.values() for file in manifest.retired))}"

    def _path(self, patch_no: int) -> str:
        return folders.join(self.batches.path, PATCHES_DIR, f"patch={patch_no}")
