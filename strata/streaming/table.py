"""A table that a stream keeps current, one row per key, written a micro-batch at a time.

A batch adds one run of files with its own rows. Runs are merged once a few have gathered,
together with older ones up to twice their size, so a row is rewritten less often than the
table doubles, and a batch costs in proportion to its own rows. Readers take the best row
of each key over all runs, of which there are few.

A record (``commits/<batch>.json``) names the runs after each batch. Readers go by the newest
record, so they never see a part of a batch, and a batch that is delivered again after a
restart is known by its number and skipped.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.operators.dedup import latest_per_key
from strata.operators.runs import first_to_merge
from strata.operators.sinks import folder_bytes, hadoop_fs

# So many runs gather before they are merged.
GATHERED_RUNS = 4


class RunTable:
    """``order`` names the columns whose greatest values choose a key's row."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, order: list[str]):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.key, self.order = key, order

    def last_commit(self) -> dict | None:
        fs, folder = hadoop_fs(self.spark, f"{self.root}/commits")
        if not fs.exists(folder):
            return None
        names = sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName().endswith(".json"))
        if not names:
            return None
        stream = fs.open(hadoop_fs(self.spark, f"{self.root}/commits/{names[-1]}")[1])
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def last_batch(self) -> int:
        record = self.last_commit()
        return -1 if record is None else int(record["batch"])

    def read(self) -> DataFrame | None:
        record = self.last_commit()
        return None if record is None else self._best([self._run(run["path"]) for run in record["runs"]])

    def _run(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _best(self, parts: list[DataFrame]) -> DataFrame:
        return parts[0] if len(parts) == 1 else latest_per_key(reduce(DataFrame.unionByName, parts), [self.key], self.order)

    def _write(self, rows: DataFrame) -> dict:
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
        return {"path": path, "bytes": folder_bytes(self.spark, path)}

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        """Put the rows of a batch in; a batch already applied is skipped."""
        record = self.last_commit() or {"batch": -1, "runs": []}
        if batch_id <= record["batch"]:
            return
        best = latest_per_key(rows.select(*self.schema.fieldNames()), [self.key], self.order)
        runs = [*record["runs"], self._write(best)]
        first = first_to_merge(runs, GATHERED_RUNS)
        if first is not None:
            runs[first:] = [self._write(self._best([self._run(run["path"]) for run in runs[first:]]))]
        # Renamed into place when whole, so that readers never meet half a record.
        fs, draft = hadoop_fs(self.spark, f"{self.root}/commit-{batch_id:09d}.draft")
        stream = fs.create(draft, True)
        try:
            stream.write(bytearray(json.dumps({"batch": batch_id, "runs": runs}).encode("utf-8")))
        finally:
            stream.close()
        _, target = hadoop_fs(self.spark, f"{self.root}/commits/{batch_id:09d}.json")
        if not fs.mkdirs(target.getParent()) or not fs.rename(draft, target):
            raise RuntimeError(f"batch {batch_id} was already recorded")
