"""Chat data of any known layout as canonical turns, and as training text.

Chat data comes in many shapes: prompt and completion, instruction with input
and output, lists of messages. The set of nested field paths tells the shapes
apart. The hash of a layout's paths, its fingerprint, selects a declarative mapping from
those fields to canonical turns ``(role, text)``. A record may have more fields than its layout:
of the layouts whose fields all exist, the one with the most fields counts.

The template writes a turn as ``<|role|>text</s>``. Control strings inside a
text get a caret after their first character, and one more caret if they have
some already, so the original text can always be read back. Everything here
is a DataFrame expression.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

END = "</s>"
_CONTROL_PARTS = r"([<\[])(\^*)(\||/?s>|/?INST\]|</?SYS>>)"
_ESCAPED_PARTS = r"([<\[])\^(\^*)(\||/?s>|/?INST\]|</?SYS>>)"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``turns`` names (role, field) pairs for layouts with one field per turn;
    several fields joined with ``+`` make one turn. ``items`` names a list of
    messages with its ``role`` and ``text`` fields.

    """

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    items: str = ""
    role: str = ""
    text: str = ""

    def paths(self) -> tuple[str, ...]:
        if self.items:
            return tuple(sorted((f"{self.items}[].{self.role}", f"{self.items}[].{self.text}")))
        return tuple(sorted(f for _, fields in self.turns for f in fields.split("+")))


#: Of layouts with equally many fields, the first that matches counts.
LAYOUTS = (
    Layout("one turn per row", turns=(("", "role"), ("", "text"))),
    Layout("messages", items="messages", role="role", text="content"),
    Layout("conversations", items="conversations", role="from", text="value"),
    Layout("prompt and completion", turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout("prompt and response", turns=(("user", "prompt"), ("assistant", "response"))),
    Layout("question and answer", turns=(("user", "question"), ("assistant", "answer"))),
    Layout("instruction", turns=(("user", "instruction"), ("assistant", "output"))),
    Layout("instruction with input", turns=(("user", "instruction+input"), ("assistant", "output"))),
    Layout("system, prompt and response", turns=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
)
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


_LARGEST_FIRST = {fingerprint(layout.paths()): layout for layout in sorted(LAYOUTS, key=lambda layout: -len(layout.paths()))}


def field_paths(kind: T.DataType, at: str = "") -> list[str]:
    """Paths of all leaf fields, such as ``messages[].role``."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    return [at]


def _canonical_role(role: Column) -> Column:
    known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    role = F.lower(F.trim(F.coalesce(role, F.lit(""))))
    return F.coalesce(F.try_element_at(known, role), role)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _mapped(layout: Layout, get, items: Column | None) -> Column:
    """The layout's turns as an array; ``get`` reads a field as text."""
    if layout.items:
        return F.transform(items, lambda m: _turn(_canonical_role(m[layout.role]), m[layout.text]))
    fields = [
        (role, F.concat_ws("\n", *[F.when(get(f) != "", get(f)) for f in names.split("+")]))
        for role, names in layout.turns
    ]
    return F.filter(F.array(*[_turn(F.lit(r), t) for r, t in fields]), lambda t: (t["role"] != "system") | (t["text"] != ""))


def canonical_turns(records: DataFrame, into: str = "turns") -> DataFrame:
    """Add canonical turns to a table whose columns follow one known layout.

    The fingerprints of the table's own schema select the mapping. A layout
    with one turn per row gives one turn in each row. An unknown layout raises
    ``ValueError``. Null texts are empty; null lists give no turns.
    """
    paths = set(field_paths(records.schema))
    layout = next((known for code, known in _LARGEST_FIRST.items() if fingerprint(paths & set(known.paths())) == code), None)
    if layout is None:
        raise ValueError(f"no chat layout has the fields {', '.join(sorted(paths))}")
    if layout.name == "one turn per row":
        return records.withColumn(into, F.array(_turn(_canonical_role(F.col("role")), F.col("text"))))
    items = F.coalesce(F.col(layout.items), F.array()) if layout.items else None
    return records.withColumn(into, _mapped(layout, lambda f: F.coalesce(F.col(f).cast("string"), F.lit("")), items))


def canonical_turns_of_json(records: DataFrame, column: str, into: str = "turns") -> DataFrame:
    """Add canonical turns to rows of JSON text, each row in its own layout.

    Every row's fields are hashed like a table's schema, fields with null included. An empty or
    null list has all fields of its messages. Rows of no known layout, broken JSON and nulls get null turns.
    """
    value = F.try_parse_json(F.col(column))
    exists = lambda record, path: F.try_variant_get(record, f"$.{path}", "variant").isNotNull()

    def has(path: str) -> Column:
        if "[]." not in path:
            return exists(value, path)
        items, field = path.split("[].")
        messages = F.try_variant_get(value, f"$.{items}", "array<variant>")
        none = F.is_variant_null(F.try_variant_get(value, f"$.{items}", "variant")) | (F.size(messages) == 0)
        return none | F.exists(messages, lambda m: exists(m, field))

    get = lambda f: F.coalesce(F.try_variant_get(value, f"$.{f}", "string"), F.lit(""))
    turns = F.lit(None)
    for code, layout in reversed(_LARGEST_FIRST.items()):
        if layout.name == "one turn per row":
            mapped = F.array(_turn(_canonical_role(get("role")), get("text")))
        elif layout.items:
            kind = f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>"
            mapped = _mapped(layout, get, F.coalesce(F.try_variant_get(value, f"$.{layout.items}", kind), F.array().cast(kind)))
        else:
            mapped = _mapped(layout, get, None)
        present = F.array_compact(F.array(*[F.when(has(p), F.lit(p)) for p in layout.paths()]))
        turns = F.when(F.sha2(F.array_join(present, "\n"), 256) == code, mapped).otherwise(turns)
    return records.withColumn(into, turns)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_PARTS, "$1^$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED_PARTS, "$1$2$3")


def format_chats(rows: DataFrame, id_col: str = "conv_id", order_col: str = "turn", trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation from rows of any known layout.

    Returns ``id_col``, ``formatted`` and ``loss_spans``: start (from 1) and
    length, in characters of ``formatted``, of every text to learn from. Turns
    follow ``order_col``, nulls first; equal positions are ordered by role, then
    text, and repeated rows stay. Null texts and roles are empty. An empty table
    gives no rows. A conversation becomes one value, so it must fit into one row.
    """
    turns = canonical_turns(rows, into="_turns").select(
        F.col(id_col), F.col(order_col).alias("_at"), F.posexplode("_turns").alias("_k", "_turn")
    )
    marked = turns.select(
        id_col, "_at", "_k", F.col("_turn.role").alias("_role"), F.col("_turn.text").alias("_raw"),
    ).withColumns({
        "_open": F.concat(F.lit("<|"), escape(F.regexp_replace("_role", r"[|\^]", "")), F.lit("|>")),
        "_text": escape(F.col("_raw")),
    })
    earlier = Window.partitionBy(id_col).orderBy("_at", "_k", "_role", "_raw").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("_open") + F.length("_text") + len(END)
    placed = marked.withColumns({
        "_before": F.coalesce(F.sum(size).over(earlier), F.lit(0)),
        "_n": F.count(F.lit(1)).over(earlier),
    })
    piece = F.struct("_n", F.concat("_open", "_text", F.lit(END)).alias("piece"))
    span = F.when(
        F.col("_role") == trained_role,
        F.struct((F.col("_before") + F.length("_open") + 1).alias("start"), F.length("_text").cast("long").alias("length")),
    )
    return placed.groupBy(id_col).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(piece)), lambda p: p["piece"]), "").alias("formatted"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, texts as they were before escaping."""
    whole = F.regexp_extract_all(formatted, F.lit(r"(?s)<\|([^|]*)\|>(.*?)</s>"), 0)
    return F.transform(
        whole,
        lambda t: F.struct(
            unescape(F.regexp_extract(t, r"^<\|([^|]*)\|>", 1)).alias("role"),
            unescape(F.regexp_replace(t, r"(?s)^<\|[^|]*\|>|</s>$", "")).alias("text"),
        ),
    )


def trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, end to end."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"].cast("int"), s["length"].cast("int")))), "")
