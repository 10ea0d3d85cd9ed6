"""Find credentials in texts and confirm encoded ones by their structure.

Patterns find assigned passwords, access keys and long hex strings.  Long base64
and hex strings are also decoded and parsed: a private key is reported only if
its nested lengths fit exactly, a signed token only if its header names an
algorithm.
"""

from __future__ import annotations

import base64
import binascii
import itertools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from likeness.llm.frames import append_columns, with_arrays
from likeness.llm.words import slices, text_bytes

#: Kinds of findings, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_ANY_HEX = re.compile(r"(?:[0-9a-f]{2}){32,}|(?:[0-9A-F]{2}){32,}")
_BASE64_CHARACTER = "[A-Za-z0-9+/_-]"
#: A line break, real or written as backslash and n, with the white space around it.
_BREAK = re.compile(r"[ \t]*+(?:(?:\\*\r?\n|\\+[nr])(?:[ \t]|\\+t)*+)++")
#: Base64 on one line or on several; neither the letter of an escape before it nor the
#: dashes of a header or footer are part of it.
_IN_LINE = f"(?:(?!-----){_BASE64_CHARACTER})"
_BASE64 = re.compile(rf"(?:(?<!\\)|(?![nrt]))(?!-){_IN_LINE}{{44,}}+(?:{_BREAK.pattern}{_IN_LINE}+)*={{0,2}}")
#: A token begins a run of its characters, so each run is read once.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

_OTHER = np.array([not re.match(_BASE64_CHARACTER, chr(b), re.A) for b in range(256)])
_OPENSSH = b"openssh-key-v1\0"


def _decode(text: str) -> bytes | None:
    text = re.sub(r"\s", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def _children(data: bytes, begin: int, end: int) -> list[tuple[int, int, int]] | None:
    """(tag, begin, end) of the values that fill a range of DER bytes exactly, or None."""
    found = []
    while begin < end:
        if end - begin < 2:
            return None
        tag, size, at = data[begin], data[begin + 1], begin + 2
        if size >= 0x80:  # the length itself takes the next bytes
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > end:
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > end:
            return None
        found.append((tag, at, at + size))
        begin = at + size
    return found


def _after_fields(data: bytes, at: int, fields: int) -> int | None:
    """Where so many fields end, each after its length in four bytes; None if a length is missing."""
    for _ in range(fields):
        if at + 4 > len(data):
            return None
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key in DER or in OpenSSH's format."""
    if data.startswith(_OPENSSH):
        at = _after_fields(data, len(_OPENSSH), 3)  # cipher, key derivation and its options
        return at is not None and at < len(data)
    if data[:1] != b"\x30":
        return False
    outer = _children(data, 0, len(data))
    if not outer or len(outer) != 1:
        return False
    inner = _children(data, *outer[0][1:])
    if not inner or len(inner) < 3 or inner[0][0] != 0x02 or inner[0][2] - inner[0][1] != 1 or data[inner[0][1]] > 1:
        return False  # a key begins with its version, the number 0 or 1
    for tag, begin, end in inner:
        if tag & 0x20 and _children(data, begin, end) is None:
            return False
    tags = [tag for tag, _, _ in inner[1:]]
    return tags[:2] == [0x30, 0x04] or tags[0] == 0x04 or (len(tags) >= 5 and set(tags) <= {0x02, 0x30})


def _key_size(data: bytes) -> int | None:
    """How many bytes the key at the beginning of the data takes by its own lengths, if they can be read."""
    if data[:1] == b"\x30" and len(data) > 5:
        width = data[1] & 0x7F if data[1] >= 0x80 else 0
        return 2 + width + (int.from_bytes(data[2 : 2 + width], "big") if width else data[1]) if width <= 4 else None
    at = _after_fields(data, len(_OPENSSH), 3) if data.startswith(_OPENSSH) else None
    if at is None or at + 4 > len(data):
        return None
    at = _after_fields(data, at + 4, int.from_bytes(data[at : at + 4], "big") + 1)  # public keys, then the private part
    cipher = data[len(_OPENSSH) + 4 :][:40]
    return at and at + 16 * cipher.startswith((b"aes128-gcm@", b"aes256-gcm@", b"chacha20-poly1305@"))  # a seal follows


def is_signed_token(text: str) -> bool:
    """Whether header and claims are JSON objects and the header names an algorithm."""
    parts = []
    for part in text.split(".")[:2]:
        try:
            parts.append(json.loads((_decode(part) or b"").decode("utf-8")))
        except (ValueError, RecursionError):
            return False
    return all(isinstance(part, dict) for part in parts) and isinstance(parts[0].get("alg"), str)


def find_spans(text: str, long_runs: bool = True) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding, in code points, by start, then kind.

    ``long_runs`` may be False if no 32 characters of hex or base64 follow each other.
    """
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    if "eyJ" in text:
        found += [("signed_token", *m.span()) for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
    if long_runs:
        found += _encoded_spans(text)
    return sorted(set(found), key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _keys_in_lines(text: str, begin: int, end: int) -> list[tuple[int, int]]:
    """(start, end) of the private keys in lines of base64.

    A key begins with a line and ends where its own lengths say, if a line ends
    there too: other lines, of prose or of the next key, may stand around it.
    """
    breaks = [m.span() for m in _BREAK.finditer(text, begin, end)]
    starts, ends = [begin, *(b for _, b in breaks)], [*(a for a, _ in breaks), end]
    lines = [text[a:b].rstrip("=") for a, b in zip(starts, ends)]
    joined = "".join(lines)
    place = [0, *itertools.accumulate(map(len, lines))]
    line_at = {at: i for i, at in enumerate(place)}
    found, i = [], 0
    while i < len(lines):
        first, at, last = i, place[i], None
        i += 1
        if lines[first].startswith("M"):  # so begins every key in DER
            size = _key_size(_decode(joined[at : at + 8]) or b"")
        elif lines[first].startswith("b3BlbnNzaC1rZXktdj"):
            size = _key_size(_decode(joined[at : at + (len(joined) - at) // 4 * 4]) or b"")
            # One that was cut off reaches to the footer, or as far as the lines do.
            last = next((k for k in range(i, len(lines)) if lines[k].startswith("-")), len(lines))
        else:
            continue
        last = line_at.get(at + (4 * size + 2) // 3, last) if size else last
        if last and is_private_key(_decode(joined[at : place[last]]) or b""):
            found.append((starts[first], ends[last - 1]))
            i = last
    return found


def _encoded_spans(text: str) -> list[tuple[str, int, int]]:
    """Long hex strings, and private keys encoded in hex or base64."""
    found = [("hex", *m.span()) for m in _HEX.finditer(text)]
    for m in _BASE64.finditer(text):
        found += [("private_key", *span) for span in _keys_in_lines(text, *m.span())]
    for m in _ANY_HEX.finditer(text):
        if is_private_key(bytes.fromhex(m[0])):
            found.append(("private_key", *m.span()))
    return found


def has_long_run(column: pa.Array, least: int = 32) -> np.ndarray:
    """False for texts without ``least`` characters of hex or base64 in a row.

    Few texts have any, so the slower patterns for encoded strings can skip the rest.
    """
    data, offsets = text_bytes(column)
    breaks = np.append(np.flatnonzero(_OTHER[data]), len(data))
    begin = np.append(0, breaks[:-1] + 1)
    long = breaks - begin >= least
    # A run may reach over several texts; all of them count.
    edges = np.zeros(len(column) + 1, np.int64)
    np.add.at(edges, np.searchsorted(offsets, begin[long], "right") - 1, 1)
    np.add.at(edges, np.searchsorted(offsets, breaks[long], "left"), -1)
    return np.cumsum(edges[:-1]) > 0


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append ``findings``, an array of (kind, start, end) for each whole text.

    Offsets count code points and ends are exclusive.  Findings of one kind do
    not overlap, those of different kinds may.  A null or empty text has none.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches, text):
            found = [[dict(zip(("kind", "start", "end"), span)) for span in find_spans(t or "", bool(long))]
                     for t, long in zip(batch.column(text).to_pylist(), has_long_run(batch.column(text)))]
            yield with_arrays(batch, findings=pa.array(found, kind))

    return append_columns(docs, "findings array<struct<kind:string,start:int,end:int>>", compute)
