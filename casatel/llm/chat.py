"""Chat formatting of records in several layouts.

A record is a JSON object. The hash of its nested field paths, its schema
fingerprint, selects a declarative mapping that says where the turns are. The turns
are written in one template: `<|im_start|>role`, a line feed, the text,
`<|im_end|>` and a line feed. Inside texts, a backslash is put into every `<|`, so
that no text can open or close a turn; reading the output back takes it out."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

START, END = "<|im_start|>", "<|im_end|>"

# Where each layout keeps its turns. "each" names a list, with the fields of role and text in it;
# "turns" lists (role, field) pairs, of which empty optional fields (with a "?") are left out.
MAPPINGS: dict[str, dict] = {
    "messages": {"each": "messages", "role": "role", "text": "content"},
    "conversations": {"each": "conversations", "role": "from", "text": "value", "roles": {"human": "user", "gpt": "assistant"}},
    "prompt_response": {"turns": [("user", "prompt"), ("assistant", "response")]},
    "prompt_completion": {"turns": [("user", "prompt"), ("assistant", "completion")]},
    "system_prompt_response": {"turns": [("system", "system"), ("user", "prompt"), ("assistant", "response")]},
    "instruction": {"turns": [("user", "instruction"), ("assistant", "output")]},
    "instruction_input": {"turns": [("user", "instruction"), ("user", "input?"), ("assistant", "output")]},
    "question_answer": {"turns": [("user", "question"), ("assistant", "answer")]},
}


def _paths_of(mapping: dict) -> set[str]:
    if "each" in mapping:
        return {f"{mapping['each']}[].{mapping[k]}" for k in ("role", "text")}
    return {field.rstrip("?") for _, field in mapping["turns"]}


_FIELDS = set().union(*map(_paths_of, MAPPINGS.values()))


def field_paths(value: object, at: str = "") -> set[str]:
    """The paths of all leaves, `[]` standing for every position of a list; the parts of a known field's text are no paths."""
    if at in _FIELDS:
        return {at}
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(paths: set[str]) -> str:
    """Hash of the field paths that any mapping knows; other fields (ids, scores, dates) make no difference."""
    return blake2b("\n".join(sorted(paths & _FIELDS)).encode(), digest_size=8).hexdigest()


LAYOUTS = {fingerprint(_paths_of(m)): name for name, m in MAPPINGS.items()}


@cache
def _widest_layout(known: frozenset[str]) -> str:
    """The layout with the most fields of which all that it needs are there; a list of turns goes before single fields."""
    needed = {name: {p for p in _paths_of(m) if p + "?" not in {f for _, f in m.get("turns", [])}} for name, m in MAPPINGS.items()}
    fitting = [name for name, paths in needed.items() if paths <= known]
    return max(fitting, key=lambda name: ("each" in MAPPINGS[name], len(_paths_of(MAPPINGS[name]) & known)), default="")


def text_of(value: object) -> str:
    """A field's text: strings as they are, parts of a message joined, other values as JSON."""
    if value is None:
        return ""
    if isinstance(value, str):
        return value
    if isinstance(value, list) and all(isinstance(part, str) or isinstance(part, dict) and isinstance(part.get("text"), str) for part in value):
        return "".join(part if isinstance(part, str) else part["text"] for part in value)
    return json.dumps(value, ensure_ascii=False)


def turns_of(record: dict) -> tuple[str, list[tuple[str, str]]]:
    """The record's layout and its (role, text) turns; an unknown layout gives "" and no turns.

    A record with fields of several layouts takes the widest that fits. Its system text still opens the conversation, if no turn has one."""
    paths = field_paths(record)
    name = LAYOUTS.get(fingerprint(paths)) or _widest_layout(frozenset(paths & _FIELDS))
    if not name:
        return ("messages", []) if record.get("messages") == [] else ("", [])
    mapping = MAPPINGS[name]
    if "each" in mapping:
        roles, turns = mapping.get("roles", {}), [m if isinstance(m, dict) else {mapping["text"]: m} for m in record[mapping["each"]]]
        turns = [(text_of(m.get(mapping["role"])), text_of(m.get(mapping["text"]))) for m in turns]
        turns = [(roles.get(r, r), t) for r, t in turns]
    else:
        found = [(role, text_of(record.get(field.rstrip("?"))), field[-1] == "?") for role, field in mapping["turns"]]
        turns = [(role, text) for role, text, optional in found if text or not optional]
    opening = text_of(record.get("system"))
    return name, turns if not opening or any(role == "system" for role, _ in turns) else [("system", opening), *turns]


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def format_turns(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the (from, to) character spans of the texts that the loss is computed on."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{_role_line(role)}\n", escape(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}{END}\n")
        at += len(parts[-1])
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns that `format_turns` was given."""
    found = re.findall(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", formatted, re.S)
    return [(_role_of(role), unescape(text)) for role, text in found]


def format_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """`records` with `layout`, `formatted` and `loss_spans` (from, to) in place of the JSON text in `record_col`.

    Null, unreadable and unknown records give an empty layout and text. Null roles and texts are empty; see `text_of` for those that are no strings.
    Extra columns named like an added one are replaced; rows that repeat are each formatted."""

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts, texts, spans = [], [], []
            for raw in batch.column("record").to_pylist():
                try:
                    record = json.loads(raw or "null")
                except ValueError:
                    record = None
                layout, turns = turns_of(record) if isinstance(record, dict) else ("", [])
                text, loss = format_turns(turns)
                layouts.append(layout), texts.append(text), spans.append([{"from": a, "to": b} for a, b in loss])
            kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(layouts, pa.string()), pa.array(texts, pa.string()), pa.array(spans, kind)], ["row", "layout", "formatted", "loss_spans"])

    rest = [c for c in records.columns if c not in (record_col, "layout", "formatted", "loss_spans")]
    rows = records.select(F.struct(*rest).alias("row"), F.col(record_col).alias("record"))
    added = StructType.fromDDL("layout string, formatted string, loss_spans array<struct<from: long, to: long>>")
    return rows.mapInArrow(formatted, StructType([rows.schema["row"], *added.fields])).select("row.*", *added.names)


def records_of_turns(rows: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One record in the `messages` layout per key, its turns in order (nulls first; ties by role and text)."""
    turn = F.struct(F.col(order).alias("at"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("content"))
    messages = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return rows.groupBy(key).agg(messages.alias("messages")).select(key, F.to_json(F.struct("messages")).alias("record"))
