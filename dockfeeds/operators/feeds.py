"""Typed rows from feed lines: one row per accepted entry of each feed, and the steps between.

``availability_rows`` and ``metadata_rows`` are the two parsers every other job builds on. Both
keep the entry's ordered field map ``e`` next to the typed columns, so later steps (merging,
text rendering, schema checks) see every field as written without parsing the line again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..schema import AVAILABILITY, PRUNED_ENTRY_FIELDS, STATIONS
from ..session import checkpointed
from . import parse as P

LINE_COLUMNS = ("file_id", "network", "path", "line_no")
REJECT_COLUMNS = ("reason", "fatal", "raw")


def availability_rows(lines: DataFrame, on_fatal: str = P.QUARANTINE) -> DataFrame:
    """One row per accepted availability entry, with lineage, typed fields and the field map.

    Columns: ``file_id, network, path, line_no, pos, station_key, id_text, availability_bikes,
    availability_locks, availability_overflow_capacity, updated_at_text, updated_at, e, av`` where
    ``e`` is the entry's ordered field map and ``av`` the parsed ``availability`` object.
    """
    docs = P.documents(lines, AVAILABILITY, on_fatal)
    keep = tuple(c for c in LINE_COLUMNS if c in lines.columns) + ("updated_at_text", "updated_at")
    return shape_availability(P.kept_entries(docs, keep))


# An availability document as collectors usually store it.
AVAILABILITY_FIELDS = "bikes: bigint, locks: bigint, overflow_capacity: boolean"
PLAIN_DOCUMENT = f"stations array<struct<id: int, availability: struct<{AVAILABILITY_FIELDS}>>>, updated_at string, _corrupt_record string"
PLAIN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T"


def _occurrences(text: Column, part: str) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part)))) / len(part)


def _plain_documents(lines: DataFrame) -> DataFrame:
    """Add ``_plain``, a line's document read with its types, or NULL where that reading might not be exact.

    It is exact if the line parses without error, every entry has one integer ``id`` and one ``availability``
    object, and ``updated_at`` is a time. Then no entry ends the document. Without backslashes, counting the
    names in the text shows whether an entry repeats one. Lines that have the column already stay as they are.
    """
    if "_plain" in lines.columns:
        return lines
    value, doc = F.col("value"), F.col("_doc")
    plain = value.rlike(J.STARTS_WITH_OBJECT) & value.contains('"stations"') & ~value.contains("\\")
    options = {**J.JSON_OPTIONS, "columnNameOfCorruptRecord": "_corrupt_record"}
    lines = lines.withColumn("_doc", F.when(plain, F.from_json(value, PLAIN_DOCUMENT, options)))
    n = F.size(doc["stations"])
    # An id of 0 may be written -0.
    usable = lambda x: x["id"].isNotNull() & (x["id"] != 0) & x["availability"].isNotNull()
    exact = (
        doc["_corrupt_record"].isNull() & (n > 0) & doc["updated_at"].rlike(PLAIN_TIME)
        & (_occurrences(value, '"id"') == n) & (_occurrences(value, '"availability"') == n)
        & F.forall(doc["stations"], usable)
    )
    return lines.withColumn("_plain", F.when(exact, doc)).drop("_doc")


def stored_availability_lines(lines: DataFrame) -> DataFrame:
    """Availability lines written once with their plain documents, for jobs that read both values and rejects.

    ``availability_values`` and ``reject_report`` take the result as lines and don't parse plain documents again,
    so their text is left out.
    """
    return checkpointed(_plain_documents(lines).withColumn("value", F.when(F.col("_plain").isNull(), F.col("value"))))


def availability_values(lines: DataFrame) -> DataFrame:
    """``availability_rows`` in quarantine mode without the field maps ``e`` and ``av``, several times as fast.

    Plain documents are read in one typed pass; all others go through the rules of ``documents``.
    """
    plain, value = F.col("_plain"), F.col("value")
    # A line without the name of the entries' field, in plain letters or escaped, has no entries.
    listing = value.contains('"stations"') | value.contains("\\")
    rest = _plain_documents(lines).withColumn("value", F.when(plain.isNull() & listing, value))
    docs = P.documents(rest, AVAILABILITY)
    typed = AVAILABILITY_FIELDS.replace(":", "")
    entries = F.transform(
        "kept",
        lambda x: F.struct(
            J.to_int_key(x["e"]["id"]).alias("id"), F.from_json(x["e"]["availability"], typed, J.JSON_OPTIONS).alias("availability")
        ),
    )
    keep = [c for c in LINE_COLUMNS if c in lines.columns]
    docs = docs.select(
        *keep,
        F.when(plain.isNotNull(), plain["updated_at"]).otherwise(F.col("updated_at_text")).alias("updated_at_text"),
        F.when(plain.isNotNull(), plain["stations"]).otherwise(entries).alias("_entries"),
        F.when(plain.isNull(), F.transform("kept", lambda x: x["e"]["id"])).alias("_ids"),
    )
    # Kept entries are a document's first ones, so their places are their positions.
    rows = docs.withColumn("updated_at", J.to_instant(F.col("updated_at_text"))).select(
        *keep, "updated_at_text", "updated_at", "_ids", F.posexplode_outer("_entries").alias("pos", "_e")
    ).where(F.col("pos").isNotNull())
    return rows.select(
        *keep,
        "pos",
        F.col("_e.id").alias("station_key"),
        F.coalesce(F.get("_ids", F.col("pos")), F.col("_e.id").cast("string")).alias("id_text"),
        *[F.col("_e.availability")[c].alias("availability_" + c) for c in ("bikes", "locks", "overflow_capacity")],
        "updated_at_text",
        "updated_at",
    )


def shape_availability(rows: DataFrame) -> DataFrame:
    """Typed availability columns from kept entries (``pos``, ``e`` and document columns)."""
    text = F.col("e")["availability"]
    typed = F.from_json(text, "bikes bigint, locks bigint, overflow_capacity boolean", J.JSON_OPTIONS)
    rows = rows.withColumns({"av": J.text_map(text), "_typed": typed})
    return rows.select(
        *[c for c in LINE_COLUMNS if c in rows.columns],
        "pos",
        J.to_int_key(F.col("e")["id"]).alias("station_key"),
        F.col("e")["id"].alias("id_text"),
        F.col("_typed.bikes").alias("availability_bikes"),
        F.col("_typed.locks").alias("availability_locks"),
        F.col("_typed.overflow_capacity").alias("availability_overflow_capacity"),
        "updated_at_text",
        "updated_at",
        "e",
        "av",
        *[c for c in REJECT_COLUMNS if c in rows.columns],
    )


def metadata_rows(lines: DataFrame, on_fatal: str = P.QUARANTINE) -> DataFrame:
    """One row per accepted stations-feed entry, with lineage, typed fields and the field map.

    Columns: ``file_id, network, path, line_no, pos, station_key, id_text, in_service, title,
    subtitle, number_of_locks, station_center_lat, station_center_lon, e, center``.
    """
    docs = P.documents(lines, STATIONS, on_fatal)
    keep = tuple(c for c in LINE_COLUMNS if c in lines.columns) + ("typed",)
    return shape_metadata(P.kept_entries(docs, keep))


def shape_metadata(rows: DataFrame) -> DataFrame:
    """Typed metadata columns from kept entries (``pos``, ``e`` and document columns)."""
    e = F.col("e")
    rows = rows.withColumns({
        "center": J.text_map(e["center"]),
        "_center": F.from_json(e["center"], "latitude double, longitude double", J.JSON_OPTIONS),
    })
    typed, known = F.get("typed", F.col("pos")), F.col("typed").isNotNull()
    return rows.select(
        *[c for c in LINE_COLUMNS if c in rows.columns],
        "pos",
        J.to_int_key(e["id"]).alias("station_key"),
        e["id"].alias("id_text"),
        F.when(known, typed["in_service"]).otherwise(J.to_bool(e["in_service"])).alias("in_service"),
        e["title"].alias("title"),
        e["subtitle"].alias("subtitle"),
        F.when(known, typed["number_of_locks"]).otherwise(J.to_long(e["number_of_locks"])).alias("number_of_locks"),
        F.col("_center.latitude").alias("station_center_lat"),
        F.col("_center.longitude").alias("station_center_lon"),
        "e",
        "center",
        *[c for c in REJECT_COLUMNS if c in rows.columns],
    )


AVAILABILITY_COLUMNS = (
    "file_id",
    "line_no",
    "pos",
    "station_key",
    "id_text",
    "availability_bikes",
    "availability_locks",
    "availability_overflow_capacity",
    "updated_at_text",
    "updated_at",
)

METADATA_COLUMNS = (
    "file_id",
    "line_no",
    "pos",
    "station_key",
    "id_text",
    "in_service",
    "title",
    "subtitle",
    "number_of_locks",
    "station_center_lat",
    "station_center_lon",
)


def parse_envelope(lines: DataFrame) -> DataFrame:
    """Per line: whether it is a document and the JSON text of ``stations`` and ``updated_at``."""
    return P.envelope(lines).select("file_id", "line_no", "parsed", "stations_json", "updated_at_json")


def wrap_single_value(lines: DataFrame) -> DataFrame:
    """Per document with a stations value: whether it was wrapped into a list, and its length."""
    env = P.keep_where(
        P.envelope(lines),
        F.col("parsed") & F.col("stations_json").isNotNull() & (F.col("stations_json") != "null"),
    )
    wrapped = ~J.is_array_text(F.col("stations_json"))
    n = F.when(wrapped, F.lit(1)).otherwise(F.size(J.text_array(F.col("stations_json"))))
    return env.select("file_id", "line_no", wrapped.alias("wrapped"), n.cast("int").alias("n_entries"))


def explode_stations(lines: DataFrame) -> DataFrame:
    """One row per entry of every document's stations list, before any check on the entries."""
    env = P.keep_where(
        P.envelope(lines),
        F.col("parsed") & F.col("stations_json").isNotNull() & (F.col("stations_json") != "null"),
    )
    exploded = env.select(
        "file_id", "line_no", F.posexplode(P.entry_texts(F.col("stations_json"))).alias("pos", "entry_json")
    )
    text = F.col("entry_json")
    kind = (
        F.when(text == "null", F.lit("null"))
        .when(J.is_object_text(text) & J.text_map(text).isNotNull(), F.lit("object"))
        .otherwise(F.lit("other"))
    )
    return exploded.select("file_id", "line_no", F.col("pos").cast("int").alias("pos"), "entry_json", kind.alias("kind"))


def object_entries(lines: DataFrame) -> DataFrame:
    """Object entries of every document, with their ordered field map ``e``."""
    return P.keep_where(explode_stations(lines), F.col("kind") == "object").withColumn(
        "e", J.text_map(F.col("entry_json"))
    )


def key_by_station(lines: DataFrame) -> DataFrame:
    """Per object entry: id as written, the 32-bit station key and whether the id is usable."""
    ent = object_entries(lines)
    id_text = F.col("e")["id"]
    key = J.to_int_key(id_text)
    state = F.when(id_text.isNull(), F.lit("missing")).when(key.isNotNull(), F.lit("ok")).otherwise(F.lit("invalid"))
    return ent.select("file_id", "line_no", "pos", id_text.alias("id_text"), key.alias("station_key"), state.alias("id_state"))


def _nested_state(e, field: str):
    text = e[field]
    return (
        F.when(~J.has_key(e, field), F.lit("missing"))
        .when(text.isNull(), F.lit("null"))
        .when(J.is_object_text(text), F.lit("object"))
        .otherwise(F.lit("other"))
    )


def flatten_availability(lines: DataFrame) -> DataFrame:
    """Per object entry: availability's shape and its three fields as JSON text and typed."""
    ent = object_entries(lines)
    state = _nested_state(F.col("e"), "availability")
    text = F.when(state == "object", F.col("e")["availability"])
    typed = F.from_json(text, "bikes bigint, locks bigint, overflow_capacity boolean", J.JSON_OPTIONS)
    ent = ent.select(
        "file_id", "line_no", "pos", state.alias("availability_state"), J.text_map(text).alias("av"), typed.alias("typed")
    )
    texts = {name: J.value_text(F.col("av"), field) for name, field in
             (("bikes_text", "bikes"), ("locks_text", "locks"), ("overflow_text", "overflow_capacity"))}
    return ent.select(
        "file_id",
        "line_no",
        "pos",
        "availability_state",
        *[t.alias(n) for n, t in texts.items()],
        F.col("typed.bikes").alias("availability_bikes"),
        F.col("typed.locks").alias("availability_locks"),
        F.col("typed.overflow_capacity").alias("availability_overflow_capacity"),
    )


def flatten_center(lines: DataFrame) -> DataFrame:
    """Per object entry of the stations feed: center's shape and its coordinates as doubles."""
    ent = object_entries(lines)
    state = _nested_state(F.col("e"), "center")
    text = F.when(state == "object", F.col("e")["center"])
    center = F.from_json(text, "latitude double, longitude double", J.JSON_OPTIONS)
    ent = ent.select("file_id", "line_no", "pos", state.alias("center_state"), center.alias("c"))
    return ent.select(
        "file_id",
        "line_no",
        "pos",
        "center_state",
        F.col("c.latitude").alias("station_center_lat"),
        F.col("c.longitude").alias("station_center_lon"),
    )


def stamp_updated_at(lines: DataFrame) -> DataFrame:
    """Per accepted availability document: the ``updated_at`` every one of its entries carries."""
    docs = P.keep_where(P.documents(lines, AVAILABILITY), F.col("verdict") == "keep")
    return docs.select(
        "file_id",
        "line_no",
        F.col("ut_state").alias("state"),
        F.col("ut_n_values").alias("n_values"),
        "updated_at_text",
        "updated_at",
    )


def other_fields(e, feed: str):
    """Entry field names other than id and the nested objects, in entry order."""
    pruned = list(PRUNED_ENTRY_FIELDS[feed])
    return F.filter(F.map_keys(e), lambda k: ~k.isin(*pruned))


def prune_nested(rows: DataFrame, feed: str) -> DataFrame:
    """Per accepted entry: the fields that pass through once the nested objects are dropped."""
    names = other_fields(F.col("e"), feed)
    return rows.select(
        "file_id",
        "line_no",
        "pos",
        F.array_join(names, ",").alias("other_fields"),
        F.size(names).cast("int").alias("n_other"),
    )


def drop_bad_documents(lines: DataFrame, feed: str) -> DataFrame:
    """Per line: ``keep`` or the first reason the line is not a usable document."""
    return P.documents(lines, feed).select("file_id", "line_no", "verdict")


def skip_null_entries(lines: DataFrame) -> DataFrame:
    """Per kept stations-feed document: entries, null entries and what is left after skipping."""
    docs = P.keep_where(P.documents(lines, STATIONS), F.col("verdict") == "keep")
    return docs.select(
        "file_id",
        "line_no",
        "n_entries",
        "n_null",
        (F.col("n_entries") - F.col("n_null")).cast("int").alias("n_after_skip"),
    )


def truncate_at_bad_entry(lines: DataFrame, feed: str) -> DataFrame:
    """Per kept document: where and why it was cut, whether that is fatal, and entries kept."""
    docs = P.keep_where(P.documents(lines, feed), F.col("verdict") == "keep")
    return docs.select(
        "file_id",
        "line_no",
        "n_entries",
        "cut_pos",
        "cut_reason",
        "fatal",
        F.size("kept").cast("int").alias("n_kept"),
    )


def reject_report(lines: DataFrame, feed: str) -> DataFrame:
    """Every dropped line and every cut document, with reason, fatality and the raw text.

    Columns: ``feed, file_id, path, line_no, pos, reason, fatal, raw``. For a dropped line
    ``raw`` is the line; for a cut it is the compact JSON of the entry that ended the document.
    """
    return rejects_from_documents(P.documents(_unclear(lines, feed), feed), feed)


def _unclear(lines: DataFrame, feed: str) -> DataFrame:
    """The lines that may be rejected or hold a rejected entry; plain availability documents never are."""
    if feed != AVAILABILITY:
        return lines
    return P.keep_where(_plain_documents(lines), F.col("_plain").isNull()).drop("_plain")


def _is_rejected() -> Column:
    return (F.col("verdict") != "keep") | F.col("cut_pos").isNotNull()


def _reject_fields() -> dict[str, Column]:
    """``pos``, ``reason``, ``fatal`` and ``raw`` of a dropped line or a cut document."""
    dropped = F.col("verdict") != "keep"
    # Lines read by the fast path keep no stations text; a cut one is read again for its entry.
    stations = F.coalesce(F.col("stations_json"), P.json_field(J.text_map(F.col("value")), "stations"))
    raw = F.when(dropped, F.col("value")).otherwise(F.element_at(P.entry_texts(stations), F.col("cut_pos") + 1))
    return {
        "pos": F.when(~dropped, F.col("cut_pos")),
        "reason": F.when(dropped, F.col("verdict")).otherwise(F.col("cut_reason")),
        "fatal": F.when(dropped, F.lit(False)).otherwise(F.col("fatal")),
        "raw": raw,
    }


def rejects_from_documents(docs: DataFrame, feed: str, with_network: bool = False) -> DataFrame:
    """The reject report of already parsed documents (optionally with the file's network)."""
    return P.keep_where(docs, _is_rejected()).select(
        F.lit(feed).alias("feed"),
        "file_id",
        *(["network"] if with_network else []),
        "path",
        "line_no",
        *[c.alias(name) for name, c in _reject_fields().items()],
    )


def entries_and_rejects(lines: DataFrame, feed: str) -> DataFrame:
    """Accepted entries and rejects of a feed from one parse, in one table.

    Accepted entries are as in ``availability_rows`` or ``metadata_rows`` and have a NULL ``reason``;
    rejects are as in ``reject_report`` and have NULL entry columns.
    """
    docs = P.documents(lines, feed)
    reject = F.struct(F.lit(None).cast("map<string,string>").alias("e"), *[c.alias(name) for name, c in _reject_fields().items()])
    none = {"reason": "string", "fatal": "boolean", "raw": "string"}
    accepted = F.transform(
        "kept",
        lambda x: F.struct(x["e"].alias("e"), x["pos"].alias("pos"), *[F.lit(None).cast(t).alias(n) for n, t in none.items()]),
    )
    found = F.concat(accepted, F.filter(F.array(F.when(_is_rejected(), reject)), lambda x: x.isNotNull()))
    keep = [c for c in LINE_COLUMNS if c in lines.columns] + (["updated_at_text", "updated_at"] if feed == AVAILABILITY else ["typed"])
    rows = docs.select(*keep, F.inline_outer(found)).where(F.col("e").isNotNull() | F.col("reason").isNotNull())
    return shape_availability(rows) if feed == AVAILABILITY else shape_metadata(rows)
