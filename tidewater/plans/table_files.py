"""Where a table's rows lie, and how a new state takes over from the old one.

A table has two folders of rows, of which one is current.  Whatever rewrites
the table fills the other one and then makes it current by creating an empty
file, a single step on every file system.  Until then, and if anything fails
before, readers see the old rows.  The old folder stays until the next rewrite,
so readers that began earlier can finish.

Appended rows lie in a folder of their load below the current one.  A load may
hide them until all of its tables are written; hidden rows are not read.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

FOLDERS = ("rows-0", "rows-1")
SWAPS, HIDDEN = "_swaps", "_hidden"


@dataclass(frozen=True)
class NextState:
    """A written state that is not yet current. Writing it again gives an equal one, and it takes over once."""

    root: str
    number: int
    files: TableFiles = field(compare=False, repr=False)

    def __call__(self) -> None:
        self.files.swap(self.number)


class TableFiles:
    """The folders of one table below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def _create(self, path: str, overwrite: bool) -> None:
        self._fs.create(self._path(path), overwrite).close()

    def _swapped(self) -> int:
        return max(map(int, self._names(f"{self.root}/{SWAPS}")), default=0)

    def current(self) -> str:
        return f"{self.root}/{FOLDERS[self._swapped() % 2]}"

    def spare(self) -> str:
        """The folder for the table's next state; Spark empties it when it overwrites it."""
        return f"{self.root}/{FOLDERS[(self._swapped() + 1) % 2]}"

    def next_state(self) -> NextState:
        return NextState(self.root, self._swapped() + 1, self)

    def exist(self) -> bool:
        return bool(self._fs.exists(self._path(self.current())))

    def swap(self, number: int) -> None:
        """Make the spare folder current. Fails if another writer did so in the meantime."""
        self._create(f"{self.root}/{SWAPS}/{number:012d}", overwrite=False)

    def of_load(self, load_id: str) -> str:
        """The folder of one load's appended rows."""
        return f"{self.current()}/_load_id={quote(load_id, safe=' ')}"

    def hide(self, load_id: str) -> None:
        self._create(f"{self.current()}/{HIDDEN}/{quote(load_id, safe=' ')}", overwrite=True)

    def show(self, load_id: str) -> None:
        """Undo ``hide`` of the same run."""
        self._fs.delete(self._path(f"{self.current()}/{HIDDEN}/{quote(load_id, safe=' ')}"), False)

    def hidden(self) -> list[str]:
        return [unquote(name) for name in self._names(f"{self.current()}/{HIDDEN}")]

    def data_files(self) -> list[tuple[str, int]]:
        """Paths and sizes of the files that a reader of the table opens."""
        out, hidden = [], {f"/_load_id={quote(name, safe=' ')}/" for name in self.hidden()}
        found = self._fs.listFiles(self._path(self.current()), True) if self.exist() else None
        while found is not None and found.hasNext():
            file = found.next()
            path = file.getPath().toString()
            if not file.getPath().getName().startswith(("_", ".")) and f"/{HIDDEN}/" not in path and not any(
                    part in path for part in hidden):
                out.append((path, int(file.getLen())))
        return out
