"""Column functions over event records: audit JSON, run id lists and object paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The part of an audit record's JSON that a notification carries.
AUDIT_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "requestParameters",
            T.StructType(
                [
                    T.StructField(
                        "eventPayload",
                        T.StructType(
                            [
                                T.StructField("eventId", T.StringType()),
                                T.StructField("eventBody", T.StringType()),
                            ]
                        ),
                    )
                ]
            ),
        )
    ]
)

# The part of a storage notification's JSON that locates the object.
NOTIFICATION_BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "detail",
            T.StructType(
                [
                    T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
                    T.StructField("object", T.StructType([T.StructField("key", T.StringType())])),
                ]
            ),
        )
    ]
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _document(text: Column, schema: T.StructType) -> Column:
    """One JSON document as a struct; null when the text is not valid JSON or holds anything more.

    The parser stops at the end of a document, so the text is read as the first
    element of an array that a mark closes. Whatever follows the document then
    breaks the array, adds to it or keeps the mark out.
    """
    marked = T.StructType([*schema.fields, T.StructField("_mark", T.BooleanType())])
    found = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_mark":true}]')), T.ArrayType(marked), {"mode": "PERMISSIVE"})
    return F.when((F.size(found) == 2) & found[1]["_mark"], found[0])


def extract_event_payload(c: Column | str = "CloudTrailEvent") -> Column:
    """Audit JSON text -> struct<eventId, eventBody>; bad JSON gives null fields, never an error."""
    return _document(_c(c), AUDIT_PAYLOAD_SCHEMA)["requestParameters"]["eventPayload"]


def extract_object_location(body: Column | str) -> Column:
    """Notification JSON text -> struct<bucket_name, object_key>; bad JSON gives nulls."""
    detail = _document(_c(body), NOTIFICATION_BODY_SCHEMA)["detail"]
    return F.struct(detail["bucket"]["name"].alias("bucket_name"), detail["object"]["key"].alias("object_key"))


def run_event_ids(c: Column | str = "event_ids") -> Column:
    """Bracketed id list text -> array of ids.

    The first and last characters are cut off, the rest is split on commas,
    each id is trimmed and empty ids are removed; null text gives an empty array.
    """
    text = _c(c)
    inner = text.substr(F.lit(2), F.greatest(F.length(text) - 2, F.lit(0)))
    ids = F.transform(F.split(inner, ","), lambda x: F.trim(x))
    return F.coalesce(F.filter(ids, lambda x: x != F.lit("")), F.array().cast("array<string>"))


def object_path(root: Column | str, bucket: Column | str, key: Column | str) -> Column:
    """root/bucket/key; a null part gives a null path."""
    return F.concat(_c(root), F.lit("/"), _c(bucket), F.lit("/"), _c(key))
