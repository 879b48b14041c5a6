"""Tables that change together.

A run often has to extend several tables at once: logs, counters, ratings. Each
table is a list of Parquet folders, and one small file per finished run lists the
folders of all tables. Data is written first and the file last, so readers see
either everything a run wrote or nothing, and the files tell which runs are done.
Nothing is ever changed in place or deleted; a run that fails leaves folders that
no file names.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, types as T

from drivesense.sources.sinks import write_together


class TableSet:
    """The tables below ``root``, a folder on shared storage.

    One run at a time may change a set; a second one that commits meanwhile fails
    and can be repeated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _file_system(self):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        folder = path(f"{self.root}/commits")
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder, path

    def latest(self) -> dict:
        """The newest commit: its number, the ids of all runs so far and the folders of every table."""
        files, folder, _ = self._file_system()
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        done = [name for name in names if name.endswith(".json") and not name.startswith("_")]
        if not done:
            return {"number": 0, "runs": [], "tables": {}}
        return json.loads(self.spark.read.text(f"{folder}/{max(done)}", wholetext=True).first()[0])

    def read(self, name: str, schema: T.StructType | str) -> DataFrame:
        """The rows of a table after the newest commit; none if it was never written."""
        folders = self.latest()["tables"].get(name, [])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def write(self, run_id: str, append: Mapping[str, DataFrame] | None = None, replace: Mapping[str, DataFrame] | None = None) -> bool:
        """Append to and replace tables in one step; returns False if the run was done before."""
        before = self.latest()
        if run_id in before["runs"]:
            return False
        folders = {name: f"{self.root}/data/{name}/{uuid.uuid4().hex}" for name in [*(append or {}), *(replace or {})]}
        write_together({folders[name]: frame for name, frame in {**(append or {}), **(replace or {})}.items()})
        self.commit(before, run_id, {name: [folders[name]] for name in append or {}}, {name: [folders[name]] for name in replace or {}})
        return True

    def commit(self, before: dict, run_id: str, append: Mapping[str, list[str]], replace: Mapping[str, list[str]]) -> None:
        """Make folders of complete data part of their tables, on top of the commit ``before``."""
        tables = {**before["tables"], **replace}
        for name, added in append.items():
            tables[name] = [*tables.get(name, []), *added]
        number = before["number"] + 1
        text = json.dumps({"number": number, "runs": [*before["runs"], run_id], "tables": tables})
        files, folder, path = self._file_system()
        pending, final = path(f"{folder}/_{uuid.uuid4().hex}"), path(f"{folder}/{number:08d}.json")
        stream = files.create(pending)
        stream.write(bytearray(text.encode()))
        stream.close()
        if files.exists(final) or not files.rename(pending, final):
            raise RuntimeError(f"another run has changed the tables in {self.root}; repeat run {run_id}")
