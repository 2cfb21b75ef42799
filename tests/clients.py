"""Clients that write requests to files, in place of a search index and a list store."""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.sql import DataFrame


class FolderBulkClient:
    """Writes each bulk request as one NDJSON file in ``folder``.

    File names start with a nanosecond clock reading, so sorting them gives
    the order in which one writer sent its requests.
    """

    def __init__(self, folder: str):
        self.folder = folder
        os.makedirs(folder, exist_ok=True)

    def bulk(self, lines: list[str]) -> None:
        name = f"bulk-{time.time_ns():020d}-{uuid.uuid4().hex}.ndjson"
        with open(os.path.join(self.folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")


def read_index(spark, folder: str) -> DataFrame:
    """The documents a folder of bulk requests leaves in an index: the last
    write per id, by file name and position within the file."""
    from pyspark.sql import functions as F

    files = spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("file"),
        F.filter(F.split("value", "\n"), lambda x: x != "").alias("lines"),
    )
    pairs = files.select(
        "file",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.floor(F.size("lines") / 2).cast("int") - 1),
                lambda i: F.struct(F.get("lines", 2 * i).alias("action"), F.get("lines", 2 * i + 1).alias("doc")),
            )
        ).alias("pos", "p"),
    )
    ids = pairs.select(
        F.get_json_object("p.action", "$.index._id").alias("doc_id"), "p.doc", "file", "pos"
    )
    latest = ids.groupBy("doc_id").agg(F.max_by("doc", F.struct("file", "pos")).alias("document"))
    return latest


class FolderListClient:
    """Records ``LPUSH`` commands as JSON lines, one file per task."""

    def __init__(self, folder: str):
        os.makedirs(folder, exist_ok=True)
        self.path = os.path.join(folder, f"lpush-{uuid.uuid4().hex}.jsonl")
        self.handle = open(self.path, "w", encoding="utf-8")
        self.seq = 0

    def lpush(self, key, value) -> None:
        self.handle.write(json.dumps({"key": key, "value": value, "seq": self.seq}) + "\n")
        self.seq += 1

    def close(self) -> None:
        self.handle.close()
