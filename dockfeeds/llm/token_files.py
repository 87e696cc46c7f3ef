"""Token counts of the documents in flat token files that have no index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored


def document_lengths(
    files: DataFrame, end_id: int, dtype: str = "<u2", block_tokens: int = 4 * 1024 * 1024
) -> DataFrame:
    """Start and token count of every document in flat files of ids of type ``dtype``.

    ``files`` has ``path`` (a URI that every executor can open) and ``bytes``. Each document ends with
    ``end_id``. Returns ``path``, ``document`` (place in its file, from 0), ``start``, ``n_tokens``
    (without the end) and ``closed`` (false for ids after a file's last end).

    Files are read in blocks of ``block_tokens``, each by its own task, and every block is searched in
    one vectorised pass. A document that began in an earlier block starts after the last end before
    this block: a running maximum over the file's blocks, one row per block. Documents may span any
    number of blocks.

    Defined cases: a file without ids has no documents; two ends in a row enclose a document of no
    tokens; files listed twice are read once; a byte count that isn't a multiple of the id size
    raises ValueError.
    """
    width = np.dtype(dtype).itemsize
    blocks = (
        files.where("path is not null and bytes > 0")
        .select("path", F.col("bytes").cast("long").alias("bytes"))
        .distinct()
        .select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1,
                                                      F.lit(block_tokens * width).cast("long"))).alias("at"))
        .repartition("path", "at")
    )

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, total, at in zip(batch["path"], batch["bytes"], batch["at"]):
                if total % width:
                    raise ValueError(f"{path}: {total} bytes are no whole number of {dtype} ids")
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(min(block_tokens * width, total - at), at), dtype)
                first = at // width
                yield pd.DataFrame(
                    {"path": [path], "first": [first], "past": [first + len(ids)], "tokens": [total // width],
                     "ends": [np.flatnonzero(ids == end_id) + first]}
                )

    found = stored(
        blocks.mapInPandas(scan, "path string, first long, past long, tokens long, ends array<long>"), "token-blocks"
    )
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "path",
        "tokens",
        (F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)) + 1).alias("begun"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents_before"),
        # The last block closes a document that has ids but no end.
        F.when(
            (F.col("past") == F.col("tokens"))
            & (F.coalesce(F.get("ends", F.size("ends") - 1), F.lit(-1)) != F.col("tokens") - 1),
            F.concat("ends", F.array("tokens")),
        ).otherwise(F.col("ends")).alias("ends"),
    )
    starts = F.concat(F.array("begun"), F.transform("ends", lambda e: e + 1))
    return stitched.select(
        "path", "tokens", "documents_before", starts.alias("starts"), F.posexplode("ends").alias("i", "end")
    ).select(
        "path",
        (F.col("documents_before") + F.col("i")).alias("document"),
        F.get("starts", F.col("i")).alias("start"),
        (F.col("end") - F.get("starts", F.col("i"))).alias("n_tokens"),
        (F.col("end") < F.col("tokens")).alias("closed"),
    )
