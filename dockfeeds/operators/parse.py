"""Feed documents: envelope parse, document verdicts, entry classification and truncation.

One line holds one document. A line is a document when it starts with one strict JSON object;
text after that object is ignored. The envelope is read as an ordered ``map<string,string>``, so
``stations`` and ``updated_at`` keep their JSON text and a missing key stays distinct from JSON
``null``. Entries are then read, classified and cut in order, all inside the row with
higher-order array functions, so a document is never split across tasks and nothing shuffles.

Rules for each entry, checked in this order (the first failing check decides):

==================  =================================  ===========================  =========
check               availability feed                  stations feed                fatal
==================  =================================  ===========================  =========
entry is null       ends the document (null_entry)     skipped, the walk goes on    no
entry not object    ends the document (not_object)     same                         yes
id missing/null     ends the document (missing_id)     same                         no
nested null         ends the document (null_nested)    same (``center``)            no
nested not object   ends (nested_not_object)           same                         yes
updated_at ``[]``   ends (empty_updated_at)            not read                     yes
id not numeric      ends the document (bad_id)         same                         yes
==================  =================================  ===========================  =========

Entries before the cut are kept. A fatal cut fails the job unless quarantine is chosen, in which
case it is treated like any other cut and reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..schema import AVAILABILITY, FATAL_REASONS, NESTED_FIELD, STATIONS

FAIL = "fail"
QUARANTINE = "quarantine"


def check_on_fatal(on_fatal: str) -> str:
    if on_fatal not in (FAIL, QUARANTINE):
        raise ValueError(f"on_fatal must be {FAIL!r} or {QUARANTINE!r}, got {on_fatal!r}")
    return on_fatal


def check_feed(feed: str) -> str:
    if feed not in (AVAILABILITY, STATIONS):
        raise ValueError(f"unknown feed {feed!r}; expected {AVAILABILITY!r} or {STATIONS!r}")
    return feed


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, evaluated on ``df``'s computed columns as they are.

    A plain filter over parsed columns would be pushed below the projection that parses, with
    the parse copied into the filter and run twice per line. Routing the condition through an
    outer generator keeps the filter above the parse.
    """
    flag = F.explode_outer(F.when(condition, F.array(F.lit(True))))
    return df.select("*", flag.alias("_keep_row")).where(F.col("_keep_row")).drop("_keep_row")


def envelope(lines: DataFrame) -> DataFrame:
    """Add ``parsed``, ``stations_json`` and ``updated_at_json`` to a line table.

    ``parsed`` is true when the line starts with one strict JSON object. The two JSON columns hold
    the compact text of the value, ``'null'`` for JSON null and NULL when absent or unparsed.
    The line is parsed once; later columns refer to the parsed map.
    """
    staged = lines.withColumn("_env", J.text_map(F.col("value")))
    env = F.when(F.col("value").rlike(J.STARTS_WITH_OBJECT), F.col("_env"))
    staged = staged.withColumn("_env", env)
    return staged.select(
        *lines.columns,
        F.col("_env").isNotNull().alias("parsed"),
        json_field(F.col("_env"), "stations").alias("stations_json"),
        json_field(F.col("_env"), "updated_at").alias("updated_at_json"),
    )


def json_field(env: Column, key: str) -> Column:
    """Compact JSON text of a field of the line in ``value``, whose map is ``env``; NULL when absent."""
    return F.when(J.has_key(env, key), F.coalesce(J.value_json(F.col("value"), env[key], key), F.lit("null")))


def _with_updated_at(docs: DataFrame) -> DataFrame:
    """Add shape, value count, first value text and parsed instant of ``updated_at``."""
    ut = F.col("updated_at_json")
    docs = docs.withColumn("_ut_items", F.when(J.is_array_text(ut), J.text_array(ut)))
    items = F.col("_ut_items")
    state = (
        F.when(ut.isNull() | (ut == "null"), F.lit(None).cast("string"))
        .when(J.is_array_text(ut), F.when(F.size(items) == 0, F.lit("empty_list")).otherwise(F.lit("list")))
        .otherwise(F.lit("string"))
    )
    docs = docs.withColumn("ut_state", state)
    text = F.when(F.col("ut_state") == "string", J.unquoted(ut)).when(F.col("ut_state") == "list", F.element_at(items, 1))
    n_values = F.when(F.col("ut_state") == "string", F.lit(1)).when(items.isNotNull(), F.size(items))
    docs = docs.withColumn("ut_n_values", n_values.cast("int")).withColumn("updated_at_text", text)
    return docs.withColumn("updated_at", J.to_instant(F.col("updated_at_text"))).drop("_ut_items")


def _with_raw_entries(docs: DataFrame) -> DataFrame:
    """Add ``_raw_entries``: ``array<struct<pos, kind, e>>``; a non-array value is one entry.

    Documents read by the fast path already hold their entries as maps. Others hold only
    objects and nulls, which one ``array<map>`` parse reads, or fall back to reading item texts
    first and each object item second.
    """
    st = F.col("stations_json")
    stations = F.when(F.col("parsed") & (st != "null"), st)
    listed = F.when(J.is_array_text(stations), stations).when(
        J.is_object_text(stations), F.concat(F.lit("["), stations, F.lit("]"))
    )
    docs = docs.withColumn("_listed", listed).withColumn("_maps", J.map_array(F.col("_listed")))
    docs = docs.withColumn("_texts", F.when(F.col("_maps").isNull(), J.item_texts(F.col("_listed"))))

    def from_map(m: Column, i: Column) -> Column:
        kind = F.when(m.isNull(), F.lit("null")).otherwise(F.lit("object"))
        return F.struct(i.cast("int").alias("pos"), kind.alias("kind"), m.alias("e"))

    def from_text(t: Column, i: Column) -> Column:
        m = F.when(J.is_object_text(t), J.text_map(t))
        kind = F.when(t == "null", F.lit("null")).when(m.isNotNull(), F.lit("object")).otherwise(F.lit("other"))
        return F.struct(i.cast("int").alias("pos"), kind.alias("kind"), m.alias("e"))

    scalar = F.array(
        F.struct(
            F.lit(0).alias("pos"),
            F.lit("other").alias("kind"),
            F.lit(None).cast("map<string,string>").alias("e"),
        )
    )
    raw = F.coalesce(
        F.transform(F.col("_fast")["stations"], from_map),
        F.transform("_maps", from_map),
        F.transform("_texts", from_text),
        F.when(stations.isNotNull(), scalar),
    )
    return docs.withColumn("_raw_entries", F.when(F.col("parsed"), raw)).drop("_listed", "_maps", "_texts", "_fast")


def fast_envelope(lines: DataFrame) -> DataFrame:
    """Parse every line once with a typed envelope; fall back to the exact reading only where
    that parse cannot stand for it.

    The typed parse reads ``stations`` straight into entry maps. It is trusted when it succeeds
    on an object line and ``stations`` is a list; then a missing and a JSON-null ``updated_at``
    both read as NULL, which the document rules treat alike. Any other line (a parse error, a
    single-object or null ``stations``) goes through :func:`envelope`'s map reading, so
    ``stations_json`` is set only for those lines.
    """
    schema = "stations array<map<string,string>>, updated_at string, _corrupt_record string"
    opts = {**J.JSON_OPTIONS, "columnNameOfCorruptRecord": "_corrupt_record"}
    staged = lines.withColumn("_is_obj", F.col("value").rlike(J.STARTS_WITH_OBJECT))
    staged = staged.withColumn("_typed", F.when(F.col("_is_obj"), F.from_json(F.col("value"), schema, opts)))
    ok = F.coalesce(
        F.col("_typed").isNotNull() & F.col("_typed")["_corrupt_record"].isNull() & F.col("_typed")["stations"].isNotNull(),
        F.lit(False),
    )
    staged = staged.withColumn("_fast_ok", ok)
    staged = staged.withColumn("_env", F.when(F.col("_is_obj") & ~F.col("_fast_ok"), J.text_map(F.col("value"))))
    return staged.select(
        *lines.columns,
        (F.col("_fast_ok") | F.col("_env").isNotNull()).alias("parsed"),
        json_field(F.col("_env"), "stations").alias("stations_json"),
        F.when(F.col("_fast_ok"), J.value_json(F.col("value"), F.col("_typed")["updated_at"], "updated_at"))
        .otherwise(json_field(F.col("_env"), "updated_at"))
        .alias("updated_at_json"),
        F.when(F.col("_fast_ok"), F.col("_typed")).alias("_fast"),
    )


def entry_texts(stations_json: Column) -> Column:
    """Compact JSON text of every entry, ``'null'`` for null entries; a non-array is one entry."""
    listed = F.when(J.is_array_text(stations_json), stations_json).otherwise(
        F.concat(F.lit("["), stations_json, F.lit("]"))
    )
    return F.coalesce(J.item_texts(listed), F.array(stations_json))


# Fields of stations-feed entries that are not text.
TYPED_FIELDS = "in_service boolean, number_of_locks bigint"


def _typed_entries() -> Column:
    """Every entry's typed fields, read with their types, if any of them might be a string; else NULL."""
    might = F.col("value").rlike(r'"(?:in_service|number_of_locks)"[ \t\r\n]*:[ \t\r\n]*"')
    stations = json_field(J.text_map(F.col("value")), "stations")
    typed = F.transform(entry_texts(stations), lambda t: F.from_json(t, TYPED_FIELDS, J.JSON_OPTIONS))
    return F.when((F.col("verdict") == "keep") & might, typed)


def _entry_checks(x: Column, feed: str) -> tuple[Column, Column]:
    """The shape, id and nested-object checks, and the numeric-id check, of one entry.

    The ``updated_at`` check sits between the two and depends only on the document, so it is
    applied outside the per-entry lambda. Lambdas here read only their own element.
    """
    kind, m = x["kind"], x["e"]
    nested = NESTED_FIELD[feed]
    nested_text = m[nested]
    has_nested = J.has_key(m, nested)
    pre = F.when(kind == "null", F.lit("null_entry") if feed == AVAILABILITY else F.lit(None).cast("string"))
    pre = pre.when(kind == "other", F.lit("not_object"))
    pre = pre.when(~J.has_key(m, "id") | m["id"].isNull(), F.lit("missing_id"))
    pre = pre.when(has_nested & nested_text.isNull(), F.lit("null_nested"))
    pre = pre.when(has_nested & ~J.is_object_text(nested_text), F.lit("nested_not_object"))
    bad_id = F.when((kind == "object") & J.to_int_key(m["id"]).isNull(), F.lit("bad_id"))
    return pre, bad_id


def documents(lines: DataFrame, feed: str, on_fatal: str = QUARANTINE, exact_envelope: bool = False) -> DataFrame:
    """Every line with its verdict and, for kept documents, its classified and cut entries.

    Adds ``parsed, stations_json, updated_at_json, verdict`` and, per document, ``entries``
    (``array<struct<pos, kind, e, pre, bad_id>>``), ``n_entries``, ``n_null``, ``cut_pos``,
    ``cut_reason``, ``fatal``, ``kept`` (entries emitted) and the ``updated_at`` columns.
    In fail mode a fatal cut raises as soon as its document is read. With ``exact_envelope``
    every line takes the map reading, so ``stations_json`` is set for all of them and a missing
    ``updated_at`` reads differently from a JSON-null one.
    """
    check_feed(feed)
    check_on_fatal(on_fatal)
    if exact_envelope:
        env = envelope(lines).withColumn("_fast", F.lit(None).cast("struct<stations:array<map<string,string>>>"))
    else:
        env = fast_envelope(lines)
    docs = _with_raw_entries(_with_updated_at(env))
    ut_missing = F.col("updated_at_json").isNull() | (F.col("updated_at_json") == "null")
    verdict = (
        F.when(~F.col("parsed"), F.lit("not_json"))
        .when(F.coalesce(F.size("_raw_entries"), F.lit(0)) <= 0, F.lit("no_stations"))
    )
    if feed == AVAILABILITY:
        verdict = verdict.when(ut_missing, F.lit("no_updated_at"))
    verdict = verdict.otherwise(F.lit("keep"))
    docs = docs.withColumn("verdict", verdict)
    if feed == STATIONS:
        docs = docs.withColumn("typed", _typed_entries())

    def checked(x: Column) -> Column:
        pre, bad_id = _entry_checks(x, feed)
        return F.struct(
            x["pos"].alias("pos"), x["kind"].alias("kind"), x["e"].alias("e"),
            pre.alias("pre"), bad_id.alias("bad_id"),
        )

    docs = docs.withColumn(
        "entries", F.when(F.col("verdict") == "keep", F.transform("_raw_entries", checked))
    ).drop("_raw_entries")
    docs = docs.withColumn("n_entries", F.size("entries").cast("int"))
    docs = docs.withColumn(
        "_first_bad",
        F.array_position(F.transform("entries", lambda x: x["pre"].isNotNull() | x["bad_id"].isNotNull()), True),
    )
    first_bad = F.col("_first_bad")
    if feed == AVAILABILITY:
        # An empty updated_at list ends the document at its first entry, unless an earlier
        # check already fails there.
        empty_ut = F.coalesce(F.col("ut_state") == "empty_list", F.lit(False)) & (F.col("n_entries") > 0)
        first = F.element_at("entries", 1)
        cut_pos = F.when(empty_ut, F.lit(0)).when(first_bad > 0, (first_bad - 1).cast("int"))
        docs = docs.withColumn("cut_pos", cut_pos.cast("int"))
        at_cut = F.element_at("entries", F.col("cut_pos") + 1)
        reason = F.when(empty_ut, F.coalesce(first["pre"], F.lit("empty_updated_at"))).otherwise(
            F.coalesce(at_cut["pre"], at_cut["bad_id"])
        )
    else:
        docs = docs.withColumn("cut_pos", F.when(first_bad > 0, (first_bad - 1).cast("int")))
        at_cut = F.element_at("entries", F.col("cut_pos") + 1)
        reason = F.coalesce(at_cut["pre"], at_cut["bad_id"])
    docs = docs.withColumn("cut_reason", F.when(F.col("cut_pos").isNotNull(), reason))
    docs = docs.withColumn(
        "fatal", F.when(F.col("cut_reason").isNotNull(), F.col("cut_reason").isin(*FATAL_REASONS))
    )
    n_keep = F.coalesce(F.col("cut_pos"), F.col("n_entries"), F.lit(0))
    if on_fatal == FAIL:
        message = F.concat(
            F.lit(f"fatal {feed} entry: "),
            F.col("cut_reason"),
            F.lit(" in file "),
            F.col("file_id").cast("string"),
            F.lit(" line "),
            F.col("line_no").cast("string"),
            F.lit(" position "),
            F.col("cut_pos").cast("string"),
        )
        n_keep = F.when(F.coalesce(F.col("fatal"), F.lit(False)), F.raise_error(message)).otherwise(n_keep)
    docs = docs.withColumn("_n_keep", n_keep.cast("int"))
    kept = F.filter(
        F.slice(F.coalesce("entries", F.array().cast(docs.schema["entries"].dataType)), 1, F.col("_n_keep")),
        lambda x: x["kind"] != "null",
    )
    return docs.select(
        "*",
        F.size(F.filter("entries", lambda x: x["kind"] == "null")).cast("int").alias("n_null"),
        kept.alias("kept"),
    ).drop("_n_keep", "_first_bad")


def kept_entries(docs: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """One row per kept entry of ``documents``: the kept document columns, ``pos`` and ``e``.

    ``inline_outer`` turns the entry structs straight into columns. The outer form matters: for
    a plain generator the optimizer infers a ``size(kept) > 0`` filter and pushes it below the
    parse, which would evaluate the whole parse a second time per line. Documents without
    kept entries give one all-NULL row, removed right after the generator.
    """
    return (
        docs.select(*keep, F.inline_outer("kept"))
        .where(F.col("pos").isNotNull())
        .select(*keep, "pos", "e")
    )
