"""Formatting-independent digests of JSON documents.

This module contains the library's only Python UDF: Spark's JSON writer does not support the ASCII
escaping or spaced separators that published digests depend on. The UDF is a closure over the
standard library, so this package does not need to be installed on executors.
"""

import hashlib
import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, substring

FINGERPRINT_LENGTH = 16


def object_digest(text: Column) -> Column:
    """Return the hex SHA-256 of a JSON object with sorted keys, or null if `text` is not one."""

    def reject_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    def compute_digest(document):
        try:
            value = json.loads(document, parse_constant=reject_constant)
            canonical = json.dumps(value, sort_keys=True)
        except (ValueError, RecursionError):
            return None
        return (
            hashlib.sha256(canonical.encode()).hexdigest()
            if isinstance(value, dict)
            else None
        )

    @arrow_udf("string")
    def json_digest(documents: pa.Array) -> pa.Array:
        encoded = documents.dictionary_encode()
        digests = [
            compute_digest(document) for document in encoded.dictionary.to_pylist()
        ]
        return pa.array(digests, pa.string()).take(encoded.indices)

    return json_digest(text)


def config_fingerprint(config: Column) -> Column:
    """Return a short digest for identifying runs with the same config."""
    return substring(object_digest(config), 1, FINGERPRINT_LENGTH)
