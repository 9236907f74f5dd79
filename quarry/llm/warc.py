"""Derivatives of web archives: from each archived response, a metadata record and a plain-text conversion record.

Records are whole WARC/1.0 records: named headers, an empty line, and a block. Both derivatives name the response
they come from (``WARC-Refers-To``) and keep its address and date. The metadata record also keeps the server's
headers and the response's digests; the conversion record holds the page's text.
"""

from __future__ import annotations

import re
import uuid
from base64 import b32encode
from hashlib import sha1
from html import unescape
from zlib import decompressobj
from zlib import error as ZlibError

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
VERSION = "WARC/1.0\r\n"
UNSEEN = re.compile(r"<!--.*?-->|<(script|style|title|template|noscript)\b.*?(?:</\1[^>]*>|\Z)", re.I | re.S)
INLINE_TAG = re.compile(r"</?(?:a|abbr|b|code|em|font|i|mark|small|span|strong|sub|sup|u)\b[^>]*>", re.I)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
#: Content types that hold text; an empty one may.
TEXT_TYPE = re.compile(r"\s*(?:$|;|text/|application/(?:[\w.-]+\+)?(?:xml|json)\b)", re.I)
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)
FIELDS = "warc_type string, record_id string, refers_to string, target_uri string, date string, digest string, record string"


def header_fields(head: str) -> list[tuple[str, str]]:
    """Names, in lower case, and values of a header's fields in their order, repeated names included."""
    pairs = (line.partition(":") for line in head.split("\r\n"))
    return [(name.strip().lower(), value.strip()) for name, colon, value in pairs if colon]


def headers_of(head: str) -> dict[str, str]:
    """Named fields of a header, names in lower case; of repeated names the last one counts."""
    return dict(header_fields(head))


def digest(block: bytes) -> str:
    return "sha1:" + b32encode(sha1(block).digest()).decode()


def unchunked(body: bytes) -> bytes:
    """A body sent in chunks, each after its size in hexadecimal; a body cut short gives what it has."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + size + 4
    return b"".join(parts)


def inflated(body: bytes, coding: str) -> bytes | None:
    """A compressed body as it was; null for codings that can't be undone here. What is readable of a broken body counts."""
    if coding in ("", "identity"):
        return body
    if coding not in ("gzip", "x-gzip", "deflate"):
        return None
    # "deflate" comes with and without a header.
    for window in (31,) if "gzip" in coding else (15, -15):
        reader, parts = decompressobj(window), []
        try:
            for at in range(0, len(body), 4096):
                parts.append(reader.decompress(body[at : at + 4096]))
        except ZlibError:
            pass
        if any(parts):
            return b"".join(parts)
    return b""


def decoded(payload: bytes, server: dict[str, str]) -> bytes | None:
    """The content of a response's body, as its server had it before sending."""
    if "chunked" in server.get("transfer-encoding", "").lower():
        payload = unchunked(payload)
    for coding in reversed(server.get("content-encoding", "").lower().split(",")):
        payload = None if payload is None else inflated(payload, coding.strip())
    return payload


def plain_text(payload: bytes, content_type: str) -> str:
    """The text of a page without markup, scripts and styles, white space collapsed."""
    charset = CHARSET.search(content_type)
    try:
        text = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = payload.decode("utf-8", "replace")
    if "html" in content_type.lower() or not content_type:
        text = unescape(TAG.sub(" ", INLINE_TAG.sub("", UNSEEN.sub(" ", text))))
    return " ".join(text.split())


def build_record(kind: str, source: dict[str, str], content_type: str, text: str) -> dict[str, str]:
    """One derivative of a response. Its id follows from the response's, so a rerun gives the same records."""
    block = text.encode("utf-8", "replace")
    origin = source.get("warc-record-id", "")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin} {kind}').urn}>",
        "WARC-Refers-To": origin,
        "WARC-Target-URI": source.get("warc-target-uri", ""),
        "WARC-Date": source.get("warc-date", ""),
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    return {
        "warc_type": kind,
        "record_id": fields["WARC-Record-ID"],
        "refers_to": origin,
        "target_uri": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "digest": fields["WARC-Block-Digest"],
        "record": VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + block.decode("utf-8"),
    }


def derivatives(record: bytes | None) -> list[dict[str, str]]:
    """Metadata and, for text, conversion of one response; nothing for null and for records of other types."""
    head, _, block = (record or b"").partition(END.encode())
    source = headers_of(head.decode("utf-8", "replace"))
    if source.get("warc-type") != "response":
        return []
    if source.get("content-length", "").isdigit():
        block = block[: int(source["content-length"])]
    http_head, _, payload = block.partition(END.encode())
    status, _, fields = http_head.decode("latin-1").partition("\r\n")
    server = header_fields(fields)
    kept = [
        ("sourceStatus", status),
        *((f"sourceHeader-{name}", value) for name, value in server),
        ("sourceBlockDigest", source.get("warc-block-digest") or digest(block)),
        ("sourcePayloadDigest", source.get("warc-payload-digest") or digest(payload)),
    ]
    named = dict(server)
    content_type = named.get("content-type", "")
    found = [build_record("metadata", source, "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in kept))]
    content = decoded(payload, named) if TEXT_TYPE.match(content_type) else None
    if content is not None:
        found.append(build_record("conversion", source, "text/plain; charset=utf-8", plain_text(content, content_type)))
    return found


def derive_records(records: DataFrame, record_column: str = "record") -> DataFrame:
    """A row for the metadata of each archived response, and one for its plain text if it is of a type that holds text.

    Bodies sent in chunks or compressed (gzip, deflate) are read as they were before. Those in another coding, and images
    and other types, have no plain text. Records may have any length; an empty table gives no rows.

    Args:
        records: whole WARC records as binary; of other types than ``response`` none gives a row. All columns but
            ``record_column`` and those added here are kept.

    Returns:
        The kept columns with ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, ``date``, ``digest`` and
        ``record``, the derivative itself. Missing headers become empty strings.
    """

    @F.arrow_udf(f"array<struct<{FIELDS.replace(' string', ':string')}>>")
    def derived(values: pa.Array) -> pa.Array:
        fields = pa.struct([(f.split()[0], pa.string()) for f in FIELDS.split(", ")])
        return pa.array([derivatives(v.as_py()) for v in values], pa.list_(fields))

    added = {f.split()[0] for f in FIELDS.split(", ")} | {record_column}
    kept = [F.col(f"`{c}`") for c in records.columns if c not in added]
    return records.select(*kept, F.explode(derived(F.col(record_column))).alias("_derived")).select(*kept, "_derived.*")


def read_warc(spark: SparkSession, path: str, version: str = "1.0") -> DataFrame:
    """The records of uncompressed or gzipped WARC files, as the column ``record``.

    Spark splits files where an empty line and a version line meet, so a large uncompressed file is read by many
    tasks. A record that holds another archive inside would be cut there. All files are of one ``version``, such as
    1.0 or 1.1; a file that starts with another one is an error.
    """
    first = f"WARC/{version}\r\n"
    lines = spark.read.option("lineSep", END + first).text(path)
    value = F.col("value")
    other = F.raise_error(F.concat(F.lit(f"Expected WARC/{version}, found "), F.substring(value, 1, 8)))
    record = F.when(value.startswith(first), F.substr(value, F.lit(len(first) + 1))).when(value.startswith("WARC/"), other).otherwise(value)
    return lines.where(F.length("value") > 0).select(record.cast("binary").alias("record"))


def write_warc(derived: DataFrame, path: str) -> None:
    """Write derivatives as WARC files, one for each partition; an existing folder is an error."""
    derived.select("record").write.option("lineSep", END).text(path)
