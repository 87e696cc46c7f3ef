"""Web archives: write captures as WARC files, merge their indexes, and read records through the index."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote, unquote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import in_small_batches, stored

INDEX_SCHEMA = (
    "url_key string, captured_at timestamp, capture_id string, url string, record_type string, "
    "path string, offset long, length long"
)
INDEX_ORDER = ["url_key", "captured_at", "capture_id", "path", "offset"]
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """A sort key that keeps a site's pages together: reversed host name, then path and query."""
    try:
        parts = urlsplit((url or "").strip())
        host = parts.hostname or ""
    except ValueError:
        return (url or "").lower()
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))}){path}"


def with_revisits(captures: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Captures (``capture_id``, ``payload``, ...) with ``digest``, ``n_bytes`` and ``refers_to``.

    Of captures with equal payloads of at least ``min_bytes``, the one with the largest id keeps its
    payload; the others refer to it. Rows that repeat that id keep theirs too, and so do captures of
    which none has an id. Repeats are counted before the join, so a payload that a third of all
    captures share is one row per map task.
    """
    digested = captures.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumns(
        {"digest": F.sha1("payload"), "n_bytes": F.octet_length("payload").cast("long")}
    )
    repeated = (
        digested.where(F.col("n_bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("capture_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return digested.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("original").eqNullSafe(F.col("capture_id")), F.col("original"))
    ).drop("original")


def _record_id(capture_id: str) -> str:
    return f"<urn:capture:{quote(capture_id, safe='')}>"


def _record(row) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, which states the full payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.n_bytes}\r\n\r\n"
    revisit = row.refers_to is not None
    block = http.encode() + (b"" if revisit else row.payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if row.capture_id is None else _record_id(row.capture_id),
        "WARC-Date": row.captured_at.strftime("%Y-%m-%dT%H:%M:%SZ") if pd.notna(row.captured_at) else None,
        "WARC-Target-URI": None if row.url is None else quote(row.url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(row.digest)).decode()}",
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": _record_id(row.refers_to) if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(captures: DataFrame, folder: str, file_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """Write captures as compressed WARC files under ``folder``; returns their index runs.

    ``captures`` has string ``capture_id``, ``url``, ``captured_at`` and what ``with_revisits`` adds.
    ``folder`` is a URI that every executor can open. Each record is a gzip member of its own, so an
    index entry (path, offset, length) suffices to read it. A task starts a new file at ``file_bytes``
    and gives each file's entries sorted by URL key and time: one run. A task that runs again writes
    new files, and only entries of finished tasks are kept.

    A record's id is made from its capture's id, so a revisit names its response's record. Null URLs, times
    and capture ids are left out of a record's header; no captures give no files and no entries.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, run = None, []
        for batch in batches:
            for row in batch.astype({"capture_id": object, "refers_to": object, "url": object}).itertuples():
                row = row._replace(**{k: None for k in ("capture_id", "refers_to", "url") if pd.isna(getattr(row, k))})
                if file is None:
                    path, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    store, name = fs.FileSystem.from_uri(path)
                    store.create_dir(name.rpartition("/")[0])
                    file = store.open_output_stream(name, compression=None)
                packer = zlib.compressobj(5, zlib.DEFLATED, 31)
                data = packer.compress(_record(row)) + packer.flush()
                file.write(data)
                kind = "response" if row.refers_to is None else "revisit"
                run.append((url_key(row.url), row.captured_at, row.capture_id, row.url, kind, path, at, len(data)))
                at += len(data)
                if at >= file_bytes:
                    file.close()
                    yield _run_frame(run)
                    file, run = None, []
        if file is not None:
            file.close()
            yield _run_frame(run)

    slim = captures.select("capture_id", "url", "captured_at", "payload", "digest", "n_bytes", "refers_to")
    return stored(in_small_batches(slim).mapInPandas(write, INDEX_SCHEMA), "capture-runs")


def _run_frame(run: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
    return pd.DataFrame(sorted(run, key=lambda e: _order(dict(zip(names, e)))), columns=names)


def _order(e: dict) -> tuple:
    """The sort key of an index entry; missing times and ids come first, as in Spark."""
    when, key = e["captured_at"], e["capture_id"]
    return (e["url_key"].encode(), pd.notna(when), when if pd.notna(when) else 0, key is not None,
            (key or "").encode(), e["path"], e["offset"])


def merge_runs(runs: list[list]) -> Iterator:
    """Merge sorted lists of (key, value) with a tournament tree of losers.

    Each inner node remembers the loser of its match, so replacing the winner replays only the
    matches on its path to the root: one comparison per level for every entry.
    """
    n = len(runs)
    if not n:
        return
    heads = [0] * n
    ahead = lambda a, b: heads[b] >= len(runs[b]) or (
        heads[a] < len(runs[a]) and (runs[a][heads[a]][0], a) < (runs[b][heads[b]][0], b)
    )
    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if ahead(a, b) else (b, a)
    best = winners[1] if n > 1 else 0
    while heads[best] < len(runs[best]):
        yield runs[best][heads[best]][1]
        heads[best] += 1
        node = (best + n) // 2
        while node:
            if ahead(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def merge_index(runs: DataFrame, task_entries: int = 200_000) -> DataFrame:
    """All index runs as one stored history: ordered by URL key and time over its files in order of name.

    Entries are dealt out by ranges of the full order, about ``task_entries`` to each, so a URL with very many
    captures is split by time and id. What reaches a task are stretches of sorted runs; it finds where each
    begins and merges them. No entries give an empty index; missing times and ids come first.
    """
    names = runs.columns

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stretches: list[list] = []
        for batch in batches:
            batch = batch.astype({"capture_id": object, "url": object})
            for entry in batch.where(batch.notna(), None).to_dict("records"):
                key = _order(entry)
                if not stretches or key < stretches[-1][-1][0]:
                    stretches.append([])
                stretches[-1].append((key, entry))
        merged = merge_runs(stretches)
        while part := list(islice(merged, 10_000)):
            yield pd.DataFrame(part, columns=names)

    ranges = 1 + runs.count() // task_entries
    return stored(runs.repartitionByRange(ranges, *INDEX_ORDER).mapInPandas(merge, runs.schema), "capture-index")


def read_records(index: DataFrame, task_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Read each indexed record: its index columns, ``digest``, ``n_bytes``, ``refers_to`` and ``payload``.

    Entries go to tasks by file and stretch of ``task_bytes`` and are read in file order. ``digest`` and
    ``n_bytes`` describe the full payload: worked out from a response's bytes, taken from the headers
    of a revisit, whose ``payload`` is null.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened, file = None, None
        for batch in batches:
            rows = []
            for path, offset, length in zip(batch["path"], batch["offset"], batch["length"]):
                if path != opened:
                    store, name = fs.FileSystem.from_uri(path)
                    opened, file = path, store.open_input_file(name)
                rows.append(_parse(zlib.decompress(file.read_at(length, offset), 31)))
            found = pd.DataFrame(rows, columns=["digest", "n_bytes", "refers_to", "payload"], index=batch.index)
            yield pd.concat([batch.drop(columns="stretch"), found], axis=1)

    placed = index.withColumn("stretch", F.floor(F.col("offset") / task_bytes))
    return placed.repartition("path", "stretch").sortWithinPartitions("path", "offset").mapInPandas(
        read, INDEX_SCHEMA + ", digest string, n_bytes long, refers_to string, payload binary"
    )


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response":
        return hashlib.sha1(payload).hexdigest(), len(payload), None, payload
    stated = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    original = unquote(fields["WARC-Refers-To"].removeprefix("<urn:capture:").removesuffix(">"))
    return digest, int(stated["Content-Length"]), original, None
