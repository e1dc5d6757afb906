"""Find credentials in texts: by their written form, and by decoding what they encode.

Assignments, access ids and long hex runs are found by pattern. Base64 and hex
runs are also decoded, and reported when their content has the structure of a
key (DER values whose nested lengths fit exactly, or an OpenSSH key's string
lengths) or of a signed token's header. Keys are read on over line breaks, also
where these are escaped or part string literals, as in JSON and source code.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: A signed token has three parts with dots between them. Each part is read from its beginning only, so long runs are read once.
TOKEN_PART = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]++)\.")
TOKEN_REST = re.compile(r"[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+")
TOKEN_HEADER = "eyJ"
TOKEN_HEADER_SIGNS = 11
ARMOUR = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:(?!-----).)*+)-----END \1-----", re.S)
ARMOUR_HEADER = re.compile(r"""(?<![A-Za-z-])[A-Za-z-]++:\x20*[^\r\n\\"']*""")
PUBLIC_LABEL = re.compile(r"-----BEGIN (?![A-Z ]*PRIVATE KEY)[A-Z0-9 ]+-----[^A-Za-z0-9]*[nr]?\Z")
#: What may part the lines of a key: white space, escapes, and the end and start of string literals.
BREAK = r"""(?:\\[nr]?|["']\s*+(?:[+,.]\s*+)?["']|\s)"""
BREAKS = re.compile(BREAK)
CODED_LINE = re.compile(BREAK + r"*+([A-Za-z0-9+/_-]++)")
#: Where a DER sequence or an OpenSSH key may begin: not within a run, but after an escaped line break.
KEY_START = re.compile(r"[Mb](?:(?<![A-Za-z0-9+/_-].)|(?<=\\[nr].))[A-P3][A-Za-z0-9+/_-]{14}")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
ALL_HEX = re.compile(r"(?:[0-9a-f]{2}){20,}|(?:[0-9A-F]{2}){20,}")
BASE_KINDS = ("assign", "access", "hex")
KINDS = BASE_KINDS + ("signed_token", "private_key", "key")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_OPENSSH = b"openssh-key-v1\0"


def _der_length(data: bytes, at: int) -> tuple[int, int] | None:
    """(content start, content end) of the DER value at ``at``, or None if its length can't be read."""
    if at + 2 > len(data):
        return None
    first = data[at + 1]
    if first < 0x80:
        return at + 2, at + 2 + first
    width = first & 0x7F
    if not 1 <= width <= 4 or at + 2 + width > len(data):
        return None
    return at + 2 + width, at + 2 + width + int.from_bytes(data[at + 2:at + 2 + width], "big")


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are one DER sequence holding numbers or nested values that fill it exactly."""
    todo, numbers, first = [(0, len(data))], 0, True
    while todo:
        at, end = todo.pop()
        while at < end:
            tag, span = data[at], _der_length(data, at)
            if span is None or span[1] > end or (first and (tag != 0x30 or span[1] != end)):
                return False
            numbers += tag in (0x02, 0x03, 0x04, 0x06)
            if tag & 0x20:
                todo.append(span)
            first, at = False, span[1]
    return numbers >= 2 and len(data) >= 24


def is_openssh_key(data: bytes) -> bool:
    """Whether the bytes are an OpenSSH private key: its marker, then strings whose lengths fit."""
    if not data.startswith(_OPENSSH):
        return False
    at = len(_OPENSSH)
    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at + 4 <= len(data) and int.from_bytes(data[at:at + 4], "big") >= 1


def _key_size(data: bytes) -> int | None:
    """How many bytes the key that begins with ``data`` has, or must have for its size to be read; None if it is no key."""
    if data[:1] == b"\x30":
        span = _der_length(data, 0)
        return span and span[1]
    if not data.startswith(_OPENSSH[:len(data)]):
        return None
    at, left = len(_OPENSSH), 3
    while left:
        if at + 4 > len(data):
            return at + 4
        at, left = at + 4 + int.from_bytes(data[at:at + 4], "big"), left - 1
    if at + 4 > len(data):
        return at + 4
    left, at = int.from_bytes(data[at:at + 4], "big") + 1, at + 4  # public keys, then the private part
    while left:
        if at + 4 > len(data):
            return at + 4
        at, left = at + 4 + int.from_bytes(data[at:at + 4], "big"), left - 1
    return at


def _decoded(run: str) -> bytes | None:
    """The bytes of a base64 run in either alphabet, or None if it isn't one."""
    body = re.sub(r"[\s=]", "", run).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _is_key(data: bytes | None) -> bool:
    return data is not None and (is_der_key(data) or is_openssh_key(data))


def _is_armoured_key(body: str) -> bool:
    """Whether the text between the marks of a private key holds one, in the clear or encrypted as its headers say."""
    headers = " ".join(ARMOUR_HEADER.findall(body))
    data = _decoded(BREAKS.sub("", ARMOUR_HEADER.sub("", body)).strip("\"'+,."))
    if "ENCRYPTED" in headers and "DEK-Info" in headers:
        return data is not None and len(data) >= 24 and len(data) % 8 == 0
    return _is_key(data)


def _key_end(text: str, start: int) -> int | None:
    """Where the key ends whose base64 form begins at ``start`` and may go on over lines, or None if there is none."""
    lines, held, at, size = [], 0, start, 6
    while True:
        signs = -(-size * 4 // 3)
        if signs > len(text) - start:
            return None
        while held < signs:
            line = CODED_LINE.match(text, at)
            if not line:
                return None
            lines.append(line[1])
            held, at = held + len(line[1]), line.end()
        lines = ["".join(lines)]
        data = _decoded(lines[0][:signs])
        needed = _key_size(data) if data else None
        if needed is None:
            return None
        if needed <= size:
            break
        size = needed
    if held != signs or not _is_key(data):
        return None
    while at < len(text) and text[at] == "=":
        at += 1
    return at


def _is_token_header(part: str) -> bool:
    data = _decoded(part)
    try:
        header = json.loads(data) if data else None
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _base(text: str) -> Iterator[tuple[str, int, int]]:
    for m in ASSIGNED.finditer(text):
        if len(m[2]) >= 12:
            yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if len(m[0]) >= 18:
                yield "access", m.start(), m.end()
    for m in HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _token_forms(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, first dot, end) of everything written like a signed token."""
    done = 0
    for m in TOKEN_PART.finditer(text):
        if m.start() >= done:
            last = m.end(1) - TOKEN_HEADER_SIGNS  # where a header can begin at the latest
            start = text.find(TOKEN_HEADER, m.start(), last + len(TOKEN_HEADER)) if last >= m.start() else -1
            rest = TOKEN_REST.match(text, m.end()) if start >= 0 else None
            if rest:
                done = rest.end()
                yield start, m.end(1), done


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    if TOKEN_HEADER in text:
        for start, dot, end in _token_forms(text):
            if _is_token_header(text[start:dot]):
                yield "signed_token", start, end
    found = []
    if "PRIVATE KEY-----" in text:
        for m in ARMOUR.finditer(text):
            if _is_armoured_key(m[2]):
                found.append(m.span())
                yield "private_key", m.start(), m.end()
    for m in KEY_START.finditer(text):
        if any(a <= m.start() < b for a, b in found) or PUBLIC_LABEL.search(text[max(0, m.start() - 80):m.start()]):
            continue
        end = _key_end(text, m.start())
        if end:
            found.append((m.start(), end))
            yield "key", m.start(), end
    for m in ENCODED.finditer(text):
        if any(a <= m.start() < b for a, b in found):
            continue
        if ALL_HEX.fullmatch(m[0]):
            data = bytes.fromhex(m[0])
        else:
            data = _decoded(m[0])
        if _is_key(data):
            yield "key", m.start(), m.end()


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every credential in the text, by start and then kind; code points, end exclusive."""
    text = text or ""
    return sorted([*_base(text), *_confirmed(text)], key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redacted(text: str | None) -> str | None:
    """The text with each credential, or run of overlapping ones, replaced by its kind in angle brackets."""
    if text is None:
        return None
    out, done = [], 0
    for kind, start, end in find_secrets(text):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def _spans(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in texts],
                     dtype=object)


def _redacted(texts: pd.Series) -> pd.Series:
    return pd.Series([redacted(t) for t in texts], dtype=object)


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``: where credentials of which kind stand in its text.

    NULL and empty texts have no spans; repeated rows and rows without a doc_id
    are scanned like others; other columns are not read.
    """
    return docs.select("doc_id", F.pandas_udf(_spans, SPANS)("text").alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with the credentials in ``text`` replaced; rows and columns stay as they are.

    A column ``n_chars``, where there is one, is set to the length of the text.
    """
    out = docs.withColumn("text", F.pandas_udf(_redacted, "string")("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest of the pattern matches and all credential spans for every document."""
    found = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(_of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))
