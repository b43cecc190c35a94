"""Extract paths and value types from JSON documents.

A path starts with ``$`` and appends ``.key`` for an object member or ``[]`` for an array element. Most documents are
flattened in the JVM, one level at a time. The rare document that is nested too deeply for that, or exceeds a limit of
Spark's parser, falls back to an iterative Python parser with no such limits.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# RFC 8259 tokens. Groups that match the start of a value are named after its JSON type.
_TOKEN_PATTERN = re.compile(
    r"""[ \t\n\r]*+(?: (?P<object>\{) | (?P<array>\[) | (?P<mark>[]}:,]) | (?P<boolean>true|false) | (?P<null>null)
    | (?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)
    | (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+") | (?P<end>\Z) | (?P<junk>.))""",
    re.VERBOSE | re.DOTALL,
)
_VALUE_TOKEN_TYPES = {"object", "array", "boolean", "null", "number", "string"}
_BATCH_BYTES = 4 << 20


def child_nodes_sql(nodes: str) -> str:
    """Build SQL that expands an array of ``path, value`` nodes with variant values into their child nodes."""
    members = """transform(map_entries(try_cast(node.value AS map<string, variant>)),
        member -> struct(node.path || '.' || member.key AS path, member.value AS value))"""
    elements = """transform(try_cast(node.value AS array<variant>),
        item -> struct(node.path || '[]' AS path, item AS value))"""
    return (
        f"flatten(transform({nodes}, node -> coalesce({members}, {elements}, array())))"
    )


def json_type_sql(variant: str) -> str:
    """Build SQL that returns the JSON type of a variant."""
    return f"""decode(left(schema_of_variant({variant}), 2),
        'OB', 'object', 'AR', 'array', 'ST', 'string', 'BO', 'boolean', 'VO', 'null', 'number')"""


def walk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each ``payload`` into rows of ``json_path, json_kind, occurrences``.

    A payload produces no rows unless it is exactly one strictly valid JSON object without duplicate keys.
    """
    for batch in batches:
        for row_idx, payload in enumerate(batch["payload"].to_pylist()):
            for path_rows in _batch_rows(_flatten_path_tree(_build_path_tree(payload))):
                passthrough = batch.drop_columns("payload").take(
                    [row_idx] * len(path_rows)
                )
                columns = [
                    *map(pa.array, zip(*path_rows, strict=True)),
                    *passthrough.columns,
                ]
                yield pa.record_batch(
                    columns,
                    [
                        "json_path",
                        "json_kind",
                        "occurrences",
                        *passthrough.column_names,
                    ],
                )


def _build_path_tree(text: str) -> list[tuple[dict[str, int], Counter]]:
    """Build a path trie whose nodes hold child indices and JSON type counts. Node 0 is the parent of ``$``."""
    tree = [({}, Counter())]
    # One entry per open container: its node index and, for an object, the keys seen so far.
    stack: list[tuple[int, set[str] | None]] = []
    segment, expected = "$", {"object"}
    for match in _TOKEN_PATTERN.finditer(text):
        token = match["mark"] or (
            "key" if match["string"] and "key" in expected else match.lastgroup
        )
        if token not in expected:
            break
        if token == "end":
            return tree
        if token == "key":
            segment = "." + json.loads(match["string"])
            expected = {":"}
            if segment in stack[-1][1]:
                break
            stack[-1][1].add(segment)
        elif token in (":", ","):
            expected = (
                {"key"}
                if token == "," and stack[-1][1] is not None
                else _VALUE_TOKEN_TYPES
            )
        elif token in _VALUE_TOKEN_TYPES:
            parent, seen_keys = stack[-1] if stack else (0, set())
            node = tree[parent][0].setdefault(
                "[]" if seen_keys is None else segment, len(tree)
            )
            if node == len(tree):
                tree.append(({}, Counter()))
            tree[node][1][token] += 1
            if token in ("object", "array"):
                stack.append((node, set() if token == "object" else None))
            expected = {
                "object": {"key", "}"},
                "array": _VALUE_TOKEN_TYPES | {"]"},
            }.get(token) or _expected_tokens_after_value(stack)
        else:
            stack.pop()
            expected = _expected_tokens_after_value(stack)
    return [({}, Counter())]


def _expected_tokens_after_value(stack: list[tuple[int, set[str] | None]]) -> set[str]:
    return {",", "]" if stack[-1][1] is None else "}"} if stack else {"end"}


def _flatten_path_tree(
    tree: list[tuple[dict[str, int], Counter]],
) -> Iterator[tuple[str, str, int]]:
    path, stack = "", [(0, "", 0)]
    while stack:
        node, segment, prefix_length = stack.pop()
        # An escaped key may contain a lone surrogate, which cannot be encoded as UTF-8.
        path = path[:prefix_length] + segment.encode(errors="replace").decode()
        children, type_counts = tree[node]
        yield from (
            (path, json_type, count) for json_type, count in type_counts.items()
        )
        stack += [(child, segment, len(path)) for segment, child in children.items()]


def _batch_rows(
    rows: Iterator[tuple[str, str, int]],
) -> Iterator[list[tuple[str, str, int]]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        if (size := size + len(row[0])) > _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
