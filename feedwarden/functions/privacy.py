"""PII redaction and pseudonymization for text and names."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
# Anchor matches to the start of a run of local-part characters or the end of the previous match. This finds
# the same addresses as an unanchored search, but takes linear time on long runs with no "@".
EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}"

# Block size and padding bytes of HMAC-SHA256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def redact_emails(text: Column) -> Column:
    """Replace every email address in the text with ``[EMAIL]``."""
    return F.when(
        text.contains("@"), F.regexp_replace(text, EMAIL_PATTERN, "[EMAIL]")
    ).otherwise(text)


def pseudonymize(name: Column, secret: str) -> Column:
    """Return the name's HMAC-SHA256 hex digest, which is deterministic per secret and unpredictable without it.

    The key is embedded in the query plan, so plans and event logs are as sensitive as the secret itself.
    """
    if not secret:
        raise ValueError("Pseudonyms need a non-empty secret")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )

    def keyed_hash(pad: int, message: Column) -> Column:
        return F.sha2(F.concat(F.lit(bytes(byte ^ pad for byte in key)), message), 256)

    return keyed_hash(_OUTER_PAD, F.unhex(keyed_hash(_INNER_PAD, name.cast("binary"))))
