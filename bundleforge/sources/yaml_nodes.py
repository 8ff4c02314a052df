"""YAML documents as node tables.

``shred`` turns a column of YAML texts into one row per node, containers
included, so that empty maps and lists survive and every edit becomes a
projection, filter or join.  ``pos`` holds the sibling index at each depth
(sorting by it restores document order), ``keys`` the map keys from the root
with '[]' for a list step, ``kind`` one of map, list, str, int, float, bool,
date, timestamp, null.  A text that does not parse gives one row of kind
``error`` whose value is the parser's message; so does one that contains
itself through an alias.

Parsing runs inside tasks through Arrow batches; each document is parsed
where its row lives, and nothing is shuffled.  A document of megabytes, such as the
manifest of a large workspace, is read in parts, so a task never holds all its nodes.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame
from yaml import (MappingEndEvent, MappingNode, MappingStartEvent, Node, ScalarNode, SequenceEndEvent, SequenceNode,
                  SequenceStartEvent, StreamEndEvent)
from yaml.composer import Composer, ComposerError

from bundleforge.schemas import NODE_COLUMNS
from bundleforge.session import ship_package

try:
    from yaml import CSafeLoader as _Loader
except ImportError:
    from yaml import SafeLoader as _Loader

NODES_AT_ONCE = 20_000  # that a task holds as Python objects, unless one document has more
TEXT_AT_ONCE = 500_000  # characters of a document that is parsed as a whole, which takes about 60 bytes for each

_SPECIAL_KEYS = ("tag:yaml.org,2002:merge", "tag:yaml.org,2002:value")

_NODE_ARROW = [
    ("pos", pa.list_(pa.int32())),
    ("keys", pa.list_(pa.string())),
    ("kind", pa.string()),
    ("value", pa.string()),
]


def _key_text(k) -> str:
    if isinstance(k, bool):
        return "true" if k else "false"
    if k is None:
        return "null"
    return str(k)


def scalar_kind(v):
    """(kind, text) of a parsed scalar."""
    if type(v) is str:
        return "str", v
    if v is None:
        return "null", None
    if isinstance(v, bool):
        return "bool", "true" if v else "false"
    if isinstance(v, int):
        return "int", getattr(v, "text", None) or str(v)
    if isinstance(v, float):
        return "float", getattr(v, "text", None) or repr(v)
    if isinstance(v, _dt.datetime):
        return "timestamp", v.isoformat()
    if isinstance(v, _dt.date):
        return "date", v.isoformat()
    if isinstance(v, bytes):
        return "str", v.decode("utf-8", "replace")
    return "str", str(v)


class WrittenInt(int):
    """An integer that knows how the document spells it."""


class WrittenFloat(float):
    """A number that knows how the document spells it."""


class _WrittenLoader(_Loader):
    """Reads numbers together with their spelling."""


def _as_written(kind, construct):
    def build(loader, node):
        number = kind(construct(loader, node))
        number.text = node.value
        return number

    return build


_WrittenLoader.add_constructor("tag:yaml.org,2002:int", _as_written(WrittenInt, _Loader.construct_yaml_int))
_WrittenLoader.add_constructor("tag:yaml.org,2002:float", _as_written(WrittenFloat, _Loader.construct_yaml_float))


class _Direct:
    """Builds plain maps, lists and strings of a document without aliases straight from its syntax tree,
    which takes a fraction of the loader's own time.  The loader builds all else."""

    def construct_document(self, node: Node):
        if node.tag == "tag:yaml.org,2002:str" and isinstance(node, ScalarNode):
            return node.value
        if node.tag == "tag:yaml.org,2002:seq" and isinstance(node, SequenceNode):
            return [self.construct_document(item) for item in node.value]
        if node.tag == "tag:yaml.org,2002:map" and isinstance(node, MappingNode) and not any(key.tag in _SPECIAL_KEYS for key, _ in node.value):
            return {self.construct_document(key): self.construct_document(value) for key, value in node.value}
        return self.construct_object(node, deep=True)


class _DirectLoader(_Direct, _Loader):
    pass


class _DirectWrittenLoader(_Direct, _WrittenLoader):
    pass


def contains_itself(doc) -> bool:
    """True if a container of ``doc`` lies, at any depth, inside itself."""
    path, done = set(), set()
    stack = [(doc, False)]
    while stack:
        node, leaving = stack.pop()
        if leaving:
            path.discard(id(node))
            done.add(id(node))
        elif isinstance(node, (dict, list)) and id(node) not in done:
            if id(node) in path:
                return True
            path.add(id(node))
            stack.append((node, True))
            stack.extend((child, False) for child in (node.values() if isinstance(node, dict) else node))
    return False


class _PartLoader(_Loader, Composer):
    """Composes one node after the other instead of the whole document."""


class _WrittenPartLoader(_WrittenLoader, Composer):
    """Does so, and reads numbers together with their spelling."""


class _NotInParts(Exception):
    """The keys of a large map depend on each other, so it has to be read as a whole."""


def _parts_below(loader: Composer, at: tuple, levels: int) -> Iterator[tuple]:
    """The next node of ``loader``, which lies ``at`` (pos, keys, key_kind): containers of the
    first ``levels`` levels as empty ones, followed by what they hold, and all else as it is."""
    event, (pos, keys, _) = loader.peek_event(), at
    plain = levels and event.anchor is None and event.tag is None
    if plain and isinstance(event, SequenceStartEvent):
        yield *at, []
        loader.get_event()
        i = 0
        while not loader.check_event(SequenceEndEvent):
            yield from _parts_below(loader, ((*pos, i), (*keys, "[]"), None), levels - 1)
            i += 1
        loader.get_event()
    elif plain and isinstance(event, MappingStartEvent):
        yield *at, {}
        loader.get_event()
        seen = set()
        while not loader.check_event(MappingEndEvent):
            node = loader.compose_node(None, None)
            if not isinstance(node, ScalarNode) or node.tag in _SPECIAL_KEYS:
                raise _NotInParts
            key = loader.construct_document(node)
            if key in seen:
                raise _NotInParts
            yield from _parts_below(loader, ((*pos, len(seen)), (*keys, _key_text(key)), scalar_kind(key)[0]), levels - 1)
            seen.add(key)
        loader.get_event()
    else:
        part = loader.construct_document(loader.compose_node(None, None))
        if loader.anchors and contains_itself(part):
            raise ValueError("a node contains itself")
        yield *at, part


def _parts(text: str, as_written: bool) -> Iterator[tuple]:
    """A document as (pos, keys, key_kind, part), where the items of its top-level lists are parts of their own."""
    loader = (_WrittenPartLoader if as_written else _PartLoader)(text)
    try:
        loader.anchors = {}
        loader.get_event()
        if loader.check_event(StreamEndEvent):
            yield (), (), None, None
            return
        loader.get_event()
        start = loader.peek_event().start_mark
        yield from _parts_below(loader, ((), (), None), 2)
        loader.get_event()
        if not loader.check_event(StreamEndEvent):
            raise ComposerError("expected a single document in the stream", start, "but found another document", loader.peek_event().start_mark)
    finally:
        loader.dispose()


def _in_parts(text: str, as_written: bool) -> bool:
    """Whether a document can be read in parts.  Raises its errors, so that one at the end leaves no nodes of the start."""
    try:
        for _ in _parts(text, as_written):
            pass
    except _NotInParts:
        return False
    return True


def _whole(text: str, as_written: bool) -> list[tuple]:
    """A document as its only part."""
    aliases = "&" in text and "*" in text  # else none that names an anchor
    if not aliases:
        with suppress(Exception):  # the loader's own way then gives the message
            return [((), (), None, yaml.load(text, Loader=_DirectWrittenLoader if as_written else _DirectLoader))]
    doc = yaml.load(text, Loader=_WrittenLoader if as_written else _Loader)
    if aliases and contains_itself(doc):
        raise ValueError("a node contains itself")
    return [((), (), None, doc)]


def nodes_of(text: str, as_written: bool = False):
    """Yield (pos, keys, kind, value, key_kind) for every node of one document,
    where ``key_kind`` is the kind of its own key, None outside maps; with
    ``as_written``, numbers as the document spells them."""
    try:
        parts = _parts(text, as_written) if len(text) > TEXT_AT_ONCE and _in_parts(text, as_written) else _whole(text, as_written)
    except Exception as exc:  # any parser failure is an error row
        yield None, None, "error", str(exc), None
        return
    for part in parts:
        yield from tree_nodes(part[3], part[:3])


def tree_nodes(doc, at: tuple = ((), (), None)):
    """Yield the nodes of a parsed document, or of its part that lies ``at`` (pos, keys, key_kind), as ``nodes_of`` does."""
    stack = [(*at, doc)]
    while stack:
        pos, keys, key_kind, node = stack.pop()
        if isinstance(node, dict):
            yield list(pos), list(keys), "map", None, key_kind
            items = list(node.items())
            for i in range(len(items) - 1, -1, -1):
                k, v = items[i]
                stack.append((pos + (i,), keys + (_key_text(k),), scalar_kind(k)[0], v))
        elif isinstance(node, list):
            yield list(pos), list(keys), "list", None, key_kind
            for i in range(len(node) - 1, -1, -1):
                stack.append((pos + (i,), keys + ("[]",), None, node[i]))
        else:
            kind, value = scalar_kind(node)
            yield list(pos), list(keys), kind, value, key_kind


def shred(df: DataFrame, carry: list[str], text_col: str = "text", as_written: bool = False) -> DataFrame:
    """One row per node of each row's YAML text, with the ``carry`` columns;
    with ``as_written``, numbers keep the document's spelling."""
    carry_fields = [df.schema[c] for c in carry]
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carry_fields)
    out_schema = f"{out_schema}, {NODE_COLUMNS}" if out_schema else NODE_COLUMNS

    def run(batches):
        for batch in batches:
            rows, nodes = [], []
            for row, text in enumerate(batch.column(text_col)):
                for node in nodes_of(text.as_py() or "", as_written):
                    rows.append(row)
                    nodes.append(node)
                    if len(nodes) >= NODES_AT_ONCE:
                        yield _batch(batch.select(carry), rows, nodes)
                        rows, nodes = [], []
            if nodes:
                yield _batch(batch.select(carry), rows, nodes)

    ship_package(df.sparkSession)
    return df.select(*carry, text_col).mapInArrow(run, out_schema)


def _batch(carried: pa.RecordBatch, rows: list[int], nodes: list[tuple]) -> pa.RecordBatch:
    """The ``nodes`` as columns, each beside the row of ``carried`` that it comes from."""
    beside = carried.take(pa.array(rows, pa.int64()))
    columns = [pa.array(values, kind) for values, (_, kind) in zip(zip(*nodes), _NODE_ARROW)]
    return pa.RecordBatch.from_arrays([*beside.columns, *columns], [*carried.schema.names, *(name for name, _ in _NODE_ARROW)])
