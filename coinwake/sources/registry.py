"""Schema registry client that resolves the schema IDs of topic values."""

import json
from dataclasses import dataclass, replace
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from coinwake.functions.avro import AvroCodec


@dataclass(frozen=True)
class SchemaRegistry:
    """Client for the registry at ``url``. Called on the driver when a job is built, never from a task."""

    url: str
    timeout: float = 10.0

    def resolve(self, topic: str, codec: AvroCodec) -> AvroCodec:
        """Return the codec with the topic's latest schema ID, registering the codec's schema if the topic has none.

        Raises ``ValueError`` if the registered schema has a different binary layout. Names may differ.
        """
        versions_path = f"subjects/{quote(topic, safe='')}-value/versions"
        try:
            latest = self._call(f"{versions_path}/latest")
        except HTTPError as error:
            if error.code != HTTPStatus.NOT_FOUND:
                raise
            return replace(
                codec,
                schema_id=self._call(
                    versions_path, {"schema": json.dumps(codec.schema())}
                )["id"],
            )
        if _canonicalize_schema(
            json.loads(latest["schema"]), {}
        ) != _canonicalize_schema(codec.schema(), {}):
            raise ValueError(
                f"schema {latest['id']} of topic {topic} does not have the layout of a {codec.name}"
            )
        return replace(codec, schema_id=latest["id"])

    def _call(self, path: str, body: dict | None = None) -> dict:
        data = None if body is None else json.dumps(body).encode()
        request = Request(
            f"{self.url.rstrip('/')}/{path}", data, {"Content-Type": "application/json"}
        )
        with urlopen(request, timeout=self.timeout) as response:
            return json.load(response)


def _canonicalize_schema(
    schema: dict | list | str, records: dict[str, tuple]
) -> tuple | str:
    """Reduce an Avro schema to its binary layout. ``records`` collects named types to resolve later references."""
    if isinstance(schema, str):
        return records.get(schema.rpartition(".")[2], schema)
    if isinstance(schema, list):
        return "union", *(_canonicalize_schema(branch, records) for branch in schema)
    if schema["type"] == "array":
        return "array", _canonicalize_schema(schema["items"], records)
    if schema["type"] == "record":
        layout = "record", *(
            _canonicalize_schema(field["type"], records) for field in schema["fields"]
        )
        return records.setdefault(schema["name"].rpartition(".")[2], layout)
    return _canonicalize_schema(schema["type"], records)
