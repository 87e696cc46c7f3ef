"""Plain-Python statement of the feed rules, used to check the Spark parsers row by row.

It walks each document with Python's ``json`` module, independently of Spark's JSON reader.
"""

from __future__ import annotations

import datetime as dt
import json
import re

INT_TEXT = re.compile(r"[+-]?[0-9]+")
WS = " \t\r\n"


def _reject_constant(name):
    raise ValueError(f"non-standard number {name}")


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def lines_of(body: str) -> list[str]:
    pieces = re.split(r"\r?\n", body)
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    return pieces


def parse_document(line: str):
    """The first JSON value of a line if it is an object, else None."""
    text = line.lstrip(WS)
    if not text.startswith("{"):
        return None
    try:
        obj, _ = _DECODER.raw_decode(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def json_text(value) -> str | None:
    """Text of a value as the merged records show it: strings bare, others compact JSON."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def int_key(text):
    if text is None or not INT_TEXT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def typed_int(value):
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    return value


def typed_bool(value):
    return value if isinstance(value, bool) else None


def typed_float(value):
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    return float(value)


def parse_instant(text):
    if not isinstance(text, str):
        return None
    m = re.match(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$", text)
    if not m:
        return None
    base = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
    frac = m.group(2) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    off = m.group(3)
    if off == "Z":
        delta = dt.timedelta(0)
    else:
        sign = 1 if off[0] == "+" else -1
        delta = sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return (base.replace(microsecond=micros) - delta)


def walk(doc: dict, feed: str):
    """(kept entries as (pos, entry), cut_pos, cut_reason) of a kept document."""
    stations = doc["stations"]
    entries = stations if isinstance(stations, list) else [stations]
    nested = "availability" if feed == "availability" else "center"
    ut = doc.get("updated_at")
    kept = []
    for pos, entry in enumerate(entries):
        if entry is None:
            if feed == "availability":
                return kept, pos, "null_entry"
            continue
        if not isinstance(entry, dict):
            return kept, pos, "not_object"
        if entry.get("id") is None:
            return kept, pos, "missing_id"
        if nested in entry:
            if entry[nested] is None:
                return kept, pos, "null_nested"
            if not isinstance(entry[nested], dict):
                return kept, pos, "nested_not_object"
        if feed == "availability" and isinstance(ut, list) and len(ut) == 0:
            return kept, pos, "empty_updated_at"
        if int_key(json_text(entry["id"])) is None:
            return kept, pos, "bad_id"
        kept.append((pos, entry))
    return kept, None, None


def verdict(doc, feed: str) -> str:
    if doc is None:
        return "not_json"
    st = doc.get("stations")
    if st is None or st == []:
        return "no_stations"
    if feed == "availability" and doc.get("updated_at") is None:
        return "no_updated_at"
    return "keep"


def availability_rows(files):
    """files: iterable of (file_id, body). Rows as tuples in the parser's column order."""
    out = []
    for file_id, body in files:
        for line_no, line in enumerate(lines_of(body), start=1):
            doc = parse_document(line)
            if verdict(doc, "availability") != "keep":
                continue
            kept, _, _ = walk(doc, "availability")
            ut = doc["updated_at"]
            ut_text = (ut[0] if ut else None) if isinstance(ut, list) else ut
            ut_text = json_text(ut_text)
            for pos, e in kept:
                av = e.get("availability") or {}
                id_text = json_text(e["id"])
                out.append((
                    file_id, line_no, pos, int_key(id_text), id_text,
                    typed_int(av.get("bikes")), typed_int(av.get("locks")),
                    typed_bool(av.get("overflow_capacity")), ut_text, parse_instant(ut_text),
                ))
    return out


def metadata_rows(files):
    out = []
    for file_id, body in files:
        for line_no, line in enumerate(lines_of(body), start=1):
            doc = parse_document(line)
            if verdict(doc, "stations") != "keep":
                continue
            kept, _, _ = walk(doc, "stations")
            for pos, e in kept:
                c = e.get("center") or {}
                id_text = json_text(e["id"])
                title = e.get("title")
                subtitle = e.get("subtitle")
                out.append((
                    file_id, line_no, pos, int_key(id_text), id_text, typed_bool(e.get("in_service")),
                    json_text(title), json_text(subtitle), typed_int(e.get("number_of_locks")),
                    typed_float(c.get("latitude")), typed_float(c.get("longitude")),
                ))
    return out


def document_cuts(files, feed):
    """(file_id, line_no, verdict, cut_pos, cut_reason, n_kept) per line."""
    out = []
    for file_id, body in files:
        for line_no, line in enumerate(lines_of(body), start=1):
            doc = parse_document(line)
            v = verdict(doc, feed)
            if v != "keep":
                out.append((file_id, line_no, v, None, None, None))
                continue
            kept, cut, reason = walk(doc, feed)
            out.append((file_id, line_no, v, cut, reason, len(kept)))
    return out


FIXED = (
    "id", "in_service", "title", "subtitle", "number_of_locks", "station_center_lat", "station_center_lon",
    "availability_bikes", "availability_locks", "availability_overflow_capacity", "updated_at",
)


def text_value(v) -> str:
    """A merged-record value as text: strings bare, JSON null as null, nested as compact JSON."""
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _records(files, feed):
    """(key, record, order) for every kept entry; record is an insertion-ordered dict."""
    out = []
    for file_id, path, body in files:
        for line_no, line in enumerate(lines_of(body), start=1):
            doc = parse_document(line)
            if verdict(doc, feed) != "keep":
                continue
            kept, _, _ = walk(doc, feed)
            for pos, e in kept:
                rec = dict(e)
                rec["id"] = json_text(e["id"])
                if feed == "availability":
                    av = e.get("availability", {})
                    for k, f in (("availability_bikes", "bikes"), ("availability_locks", "locks"),
                                 ("availability_overflow_capacity", "overflow_capacity")):
                        rec[k] = av[f] if f in av else ""
                    rec.pop("availability", None)
                    ut = doc["updated_at"]
                    rec["updated_at"] = ut[0] if isinstance(ut, list) else ut
                else:
                    c = e.get("center", {})
                    rec["station_center_lat"] = c["latitude"] if "latitude" in c else ""
                    rec["station_center_lon"] = c["longitude"] if "longitude" in c else ""
                    rec.pop("center", None)
                    rec.pop("bounds", None)
                out.append((int_key(rec["id"]), rec, (path, file_id, line_no, pos)))
    return out


def merged_lines(avail_files, station_files):
    """Text lines of the whole job: eleven empty fields, availability on top, metadata on top."""
    first = {}
    for key, rec, order in _records(station_files, "stations"):
        if key not in first or order < first[key][0]:
            first[key] = (order, rec)
    lines = []
    for key, rec, _ in _records(avail_files, "availability"):
        merged = {k: "" for k in FIXED}
        merged.update(rec)
        if key in first:
            merged.update(first[key][1])
        lines.append("{" + ", ".join(f"{k}={text_value(v)}" for k, v in merged.items()) + "}")
    return lines
