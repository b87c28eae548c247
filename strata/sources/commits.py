"""A table's history as numbered entries on shared storage.

A writer finishes its data first and then adds the next entry, which names it.  An entry is
moved into place only if its number is still free, so of two writers that finish together
one comes second and builds on the other's entry.  Readers take the highest number.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class CommitLog:
    """The entries in one folder, each a small JSON object."""

    def __init__(self, spark: SparkSession, folder: str):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.folder = folder
        self.files = self._path(folder).getFileSystem(self.conf)
        #: Renaming without options never replaces a file.
        self.keep_existing = spark.sparkContext._gateway.new_array(self.jvm.org.apache.hadoop.fs.Options.Rename, 0)

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(name)

    def last(self) -> tuple[int, dict]:
        """The highest number and its entry; 0 and nothing before the first commit."""
        found = self.files.globStatus(self._path(f"{self.folder}/[0-9]*")) or []
        if not len(found):
            return 0, {}
        newest = max(found, key=lambda f: f.getPath().getName()).getPath()
        stream = self.files.open(newest)
        try:
            return int(newest.getName()), json.loads(self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def add(self, build: Callable[[dict], dict | None]) -> dict:
        """Add the entry that ``build`` makes from the last one, which it returns.

        ``build`` runs again when another writer was faster; if it gives ``None``, nothing is added."""
        draft = self._path(f"{self.folder}/.draft-{uuid.uuid4().hex}")
        context = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.files.getUri(), self.conf)
        while True:
            number, last = self.last()
            entry = build(last)
            if entry is None:
                return last
            stream = self.files.create(draft, True)
            stream.write(bytearray(json.dumps(entry).encode()))
            stream.close()
            try:
                context.rename(draft, self._path(f"{self.folder}/{number + 1:020d}"), self.keep_existing)
                return entry
            except Exception as error:
                if "FileAlreadyExistsException" not in str(error):
                    raise
