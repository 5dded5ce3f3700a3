"""A transaction log that tracks a table's data folders and commits changes atomically.

Writers never modify a folder that is visible to readers. They write to a new folder, then commit a numbered
journal entry that references it. The latest entry defines the table, so a failed write has no effect and
readers get snapshot isolation.
"""

import json
import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession

from hirehouse.sources.files import Folder

# Spark ignores names that start with an underscore unless they contain an equals sign.
JOURNAL_FOLDER = "_journal"
WRITE_ID_COLUMN = "_write_id"


class Journal:
    """The transaction log and data folders of the table at ``path``. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def state(self) -> dict | None:
        """Return the latest committed state, if any."""
        latest_entry = self._newest()
        return (
            json.loads(self.folder.read_text(JOURNAL_FOLDER, latest_entry))
            if latest_entry
            else None
        )

    def commit(self, state: dict) -> None:
        """Commit ``state`` atomically by writing a temporary file and renaming it."""
        version = int((self._newest() or "0").removesuffix(".json")) + 1
        temp_name = f"{uuid.uuid4().hex}.draft"
        self.folder.write_text(json.dumps(state), JOURNAL_FOLDER, temp_name)
        self.folder.rename(
            f"{JOURNAL_FOLDER}/{temp_name}", f"{JOURNAL_FOLDER}/{version:010d}.json"
        )

    def new_write(self) -> str:
        """Generate a unique folder name for a new write."""
        return f"{WRITE_ID_COLUMN}=w{uuid.uuid4().hex}"

    def superseded(self, active_paths: Collection[str]) -> list[str]:
        """List old journal entries, along with data folders and partitions not in ``active_paths``."""
        active_write_dirs, stale_paths = {
            path.partition("/")[0] for path in active_paths
        }, []
        for write_dir in self.folder.names():
            if write_dir in active_write_dirs:
                partition_dirs = (
                    f"{write_dir}/{name}"
                    for name in self.folder.names(write_dir)
                    if "=" in name
                )
                stale_paths += (
                    partition_dir
                    for partition_dir in partition_dirs
                    if partition_dir not in active_paths
                )
            elif write_dir.startswith(f"{WRITE_ID_COLUMN}="):
                stale_paths.append(write_dir)
        latest_entry = self._newest()
        stale_paths += (
            f"{JOURNAL_FOLDER}/{name}"
            for name in self.folder.names(JOURNAL_FOLDER)
            if name != latest_entry
        )
        return [self.folder.child(name) for name in stale_paths]

    def _newest(self) -> str | None:
        return self.folder.last_match("*.json", JOURNAL_FOLDER)
