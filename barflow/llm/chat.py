"""Format chat records of any common layout as marked-up training text with a loss mask.

Records come as variants. The paths of their fields, hashed, are the record's schema
fingerprint; it selects a declarative mapping from the layout to turns (role, text). Turns are
written as ``<turn role>``, a line break, the text and ``</turn>``. Inside a text every
backslash is doubled and ``<turn`` and ``</turn`` get a backslash after ``<``, so texts can hold
the template's own marks and still be read back unchanged.

Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Layouts by their field paths. Turns are taken either from a list of messages, (list, role
#: field, text field), or from single fields, [(role, fields joined by a line break), ...].
LAYOUTS = {
    ("messages[].role", "messages[].content"): ("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): ("conversations", "from", "value"),
    ("prompt", "response"): [("user", ["prompt"]), ("assistant", ["response"])],
    ("prompt", "completion"): [("user", ["prompt"]), ("assistant", ["completion"])],
    ("question", "answer"): [("user", ["question"]), ("assistant", ["answer"])],
    ("instruction", "output"): [("user", ["instruction"]), ("assistant", ["output"])],
    ("instruction", "input", "output"): [("user", ["instruction", "input"]), ("assistant", ["output"])],
    ("system", "instruction", "output"): [("system", ["system"]), ("user", ["instruction"]), ("assistant", ["output"])],
}

#: Names that some layouts use for the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

PATHS = sorted({path for paths in LAYOUTS for path in paths})


def _has(record: Column, path: str) -> Column:
    outer, _, inner = path.partition("[].")
    if not inner:
        return F.try_variant_get(record, f"$.{outer}", "variant").isNotNull()
    items = F.try_variant_get(record, f"$.{outer}", "array<variant>")
    return (F.size(items) == 0) | F.exists(items, lambda x: F.try_variant_get(x, f"$.{inner}", "variant").isNotNull())


def schema_fingerprint(record: Column) -> Column:
    """Hash of the known field paths that the record has; other fields do not change it."""
    return F.xxhash64(F.concat_ws(",", *(F.when(_has(record, path), path) for path in PATHS)))


def _turns(record: Column, layout) -> Column:
    text = lambda source, field: F.coalesce(F.try_variant_get(source, f"$.{field}", "string"), F.lit(""))
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    turn = lambda role, body: F.struct(role.alias("role"), body.alias("text"))
    if isinstance(layout, tuple):
        items, role, body = layout
        named = lambda x: F.coalesce(F.try_element_at(names, text(x, role)), text(x, role))
        return F.transform(F.try_variant_get(record, f"$.{items}", "array<variant>"), lambda x: turn(named(x), text(x, body)))
    return F.array(
        *(turn(F.lit(role), F.concat_ws("\n", *(F.nullif(text(record, f), F.lit("")) for f in fields))) for role, fields in layout)
    )


def canonical_turns(record: Column) -> Column:
    """Turns (role, text) of a record; null if no layout has its fingerprint."""
    mark, chosen = schema_fingerprint(record), None
    for paths, layout in LAYOUTS.items():
        hit = mark == F.xxhash64(F.lit(",".join(sorted(paths))))
        chosen = F.when(hit, _turns(record, layout)) if chosen is None else chosen.when(hit, _turns(record, layout))
    return chosen


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"<(?=/?turn)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(records: DataFrame) -> DataFrame:
    """``records`` with ``formatted``, the training text, and ``loss_spans``.

    ``record`` is a variant column. ``loss_spans`` lists (start, length) in characters, from 0,
    of each assistant text in ``formatted``. Null roles and texts count as empty, a record
    without turns gives an empty text, and one of unknown layout, or null, gives nulls. Other
    columns are kept, except for ones named like the new ones.
    """
    opening = lambda t: F.concat(F.lit("<turn "), F.url_encode(t["role"]), F.lit(">\n"))
    closing = "</turn>\n"
    piece = lambda t: F.struct(opening(t).alias("opening"), escape(t["text"]).alias("body"), (t["role"] == "assistant").alias("learned"))
    span = lambda at, p: F.array(F.struct((at + F.length(p["opening"])).alias("start"), F.length(p["body"]).alias("length")))
    none = F.array().cast("array<struct<start:int,length:int>>")
    spans = F.aggregate(
        "_pieces",
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["opening"]) + F.length(p["body"]) + len(closing)).alias("at"),
            F.when(p["learned"], F.concat(done["spans"], span(done["at"], p))).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    text = F.array_join(F.transform("_pieces", lambda p: F.concat(p["opening"], p["body"], F.lit(closing))), "")
    return (
        records.drop("formatted", "loss_spans")
        .withColumn("_pieces", F.transform(canonical_turns(F.col("record")), piece))
        .withColumns({"formatted": text, "loss_spans": spans})
        .drop("_pieces")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made from."""
    roles = F.regexp_extract_all(formatted, F.lit(r"<turn ([^>]*)>\n"), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(r"(?s)<turn [^>]*>\n(.*?)</turn>\n"), F.lit(1))
    return F.zip_with(
        roles, texts, lambda role, text: F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))
    )


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, unescaped, without anything between the spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def chat_records(rows: DataFrame) -> DataFrame:
    """(conv_id, record) from a table with one row per turn (conv_id, turn, role, text).

    Turns are ordered by number, then by role and text, so repeated numbers have a fixed order.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    message = lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("content"))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.to_variant_object(F.struct(F.transform("turns", message).alias("messages"))).alias("record")
    )


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format a table of turns and digest what can be read back from the result.

    Returns one row per conversation: ``n_turns``, ``turns_sha256`` (of role, line break, text,
    line break per turn), ``loss_chars`` and ``loss_sha256`` (of the text under the loss mask)
    and ``formatted_chars``.
    """
    formatted = format_chats(chat_records(rows))
    back = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
