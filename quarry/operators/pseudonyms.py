"""Copies of the logs in which phones, devices and IPs are replaced by pseudonyms.

A pseudonym is the HMAC-SHA-256 of the exact text under a secret key, so equal values get equal pseudonyms in every log,
and copies can still be joined. Everything else of a line stays as it is.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import ingest

#: Fields of a usage line that name someone: phone, device and network, IP.
PERSONAL_FIELDS = (1, 2, 3)

#: Block length of SHA-256, and the bytes that HMAC mixes into the key for its inner and outer hash.
_BLOCK, _INNER, _OUTER = 64, 0x36, 0x5C


def pseudonym(value: Column, key: str) -> Column:
    """The HMAC-SHA-256 of ``value`` in lower-case hexadecimal digits; empty text stays empty."""
    secret = key.encode()
    if len(secret) > _BLOCK:
        secret = hashlib.sha256(secret).digest()
    inner, outer = (F.lit(bytes(b ^ mixed for b in secret.ljust(_BLOCK, b"\0"))) for mixed in (_INNER, _OUTER))
    hashed = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
    return F.when(value == "", value).otherwise(F.sha2(F.concat(outer, hashed), 256))


def usage_lines(lines: DataFrame, key: str) -> DataFrame:
    """``(path, line)`` of the accepted usage lines."""
    fields = F.split("line", "\t")
    replaced = F.transform(fields, lambda f, i: F.when(i.isin(*PERSONAL_FIELDS), pseudonym(f, key)).otherwise(f))
    return ingest.accepted(ingest.parse_traffic(lines), "path", "line").select("path", F.array_join(replaced, "\t").alias("line"))


def access_lines(lines: DataFrame, key: str) -> DataFrame:
    """``(path, line)`` of the accepted web-log lines, which start with the IP."""
    rest = F.substr("line", F.length("ip") + 1)
    return ingest.accepted(ingest.parse_access_log(lines), "path", "ip", "line").select(
        "path", F.concat(pseudonym(F.col("ip"), key), rest).alias("line")
    )


def track_lines(lines: DataFrame, key: str) -> DataFrame:
    """``(path, line)`` of the accepted position lines; blanks may stand before the phone."""
    blanks = F.regexp_extract("line", "^[ \\t\\r]*", 0)
    rest = F.substr("line", F.length(blanks) + F.length("phone") + 1)
    return ingest.accepted(ingest.parse_tracks(lines), "path", "phone", "line").select(
        "path", F.concat(blanks, pseudonym(F.col("phone"), key), rest).alias("line")
    )
