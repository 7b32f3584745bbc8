"""Atomic table replacement: readers see the old data until the new data is fully written.

Each table alternates between two directories. New data is staged in the inactive one. A single empty
commit marker, whose filename lists tables and their new generation numbers, then switches those tables
atomically. The previous directory is left unchanged until the table is replaced again.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from fundloom.sources import folders

COMMITS_DIR = "_switches"
GENERATION_SLOTS = ("a", "b")


@dataclass(frozen=True)
class GenerationStore:
    """Tracks table generations under a root directory. A dot in a table name denotes a subdirectory."""

    spark: SparkSession
    root: str

    def current(self, name: str) -> str:
        """Return the directory of a table's current generation."""
        return self._folder(name, self.number(name))

    def spare(self, name: str) -> str:
        """Return the staging directory for a table's next generation."""
        return self._folder(name, self.number(name) + 1)

    def switch(self, *names: str) -> None:
        """Atomically commit the staged generations of these tables. A name may also be a standalone counter."""
        commit_marker = ",".join(f"{name}={self.number(name) + 1}" for name in names)
        folders.write_text(
            self.spark, folders.join(self.root, COMMITS_DIR, commit_marker), ""
        )

    def number(self, name: str) -> int:
        """Return the latest committed generation number for a name, or 0 if there is none."""
        commit_markers = folders.list_dir(
            self.spark, folders.join(self.root, COMMITS_DIR)
        )
        entries = (
            entry.partition("=")
            for marker in commit_markers
            for entry in marker.split(",")
        )
        return max(
            (int(generation) for table, _, generation in entries if table == name),
            default=0,
        )

    def _folder(self, name: str, generation: int) -> str:
        return folders.join(
            self.root,
            *name.split("."),
            GENERATION_SLOTS[generation % len(GENERATION_SLOTS)],
        )
