"""Self-describing schema-and-payload envelopes, built without Python UDFs.

An envelope is ``{"schema": <struct schema>, "payload": <object>}`` where the
schema lists each payload field with its type and whether it is optional.
The schema text is built once on the driver and spliced in as a literal; the
payload is serialised by ``to_json`` on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lotwise.functions.codecs import decode_json


def envelope_schema(name: str, fields: Sequence[tuple[str, str, bool]]) -> str:
    """Schema JSON of a struct: ``fields`` are (field, type, optional)."""
    return json.dumps({
        "type": "struct",
        "fields": [{"type": t, "optional": opt, "field": f} for f, t, opt in fields],
        "optional": False,
        "name": name,
    }, separators=(",", ":"))


# Key and value schemas of the parking-space state records, as the
# table sink expects them: (field, type, optional) in schema order.
SPACE_KEY_FIELDS = [("id", "int64", False)]
SPACE_KEY_SCHEMA_NAME = "parking_space_id_schema"
SPACE_VALUE_FIELDS = [
    ("state", "string", False),
    ("vehicle_id", "int64", True),
    ("updated_at", "string", False),
]
SPACE_VALUE_SCHEMA_NAME = "parking_state_schema"

SPACE_KEY_SCHEMA = envelope_schema(SPACE_KEY_SCHEMA_NAME, SPACE_KEY_FIELDS)
SPACE_VALUE_SCHEMA = envelope_schema(SPACE_VALUE_SCHEMA_NAME, SPACE_VALUE_FIELDS)

_SPARK_TYPES = {"int64": LongType(), "string": StringType()}


def wrap(payload_json: Column, schema_json: str) -> Column:
    """Envelope text around a payload that is already JSON object text."""
    return F.concat(F.lit('{"schema":' + schema_json + ',"payload":'), payload_json, F.lit("}"))


def payload_struct(fields: Sequence[tuple[str, str, bool]]) -> StructType:
    return StructType([StructField(f, _SPARK_TYPES[t]) for f, t, _ in fields])


def envelope_type(fields: Sequence[tuple[str, str, bool]]) -> StructType:
    return StructType([StructField("payload", payload_struct(fields))])


def unwrap(envelope: Column | str, fields: Sequence[tuple[str, str, bool]]) -> Column:
    """The payload of an envelope as a typed struct (null for invalid JSON)."""
    return decode_json(envelope, envelope_type(fields)).getField("payload")


def payload_complete(payload: Column, fields: Sequence[tuple[str, str, bool]]) -> Column:
    """True when the payload exists and every required field is present."""
    ok = payload.isNotNull()
    for f, _, optional in fields:
        if not optional:
            ok = ok & payload.getField(f).isNotNull()
    return F.coalesce(ok, F.lit(False))
