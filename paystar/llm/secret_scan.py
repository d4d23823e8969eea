"""Secret scan that confirms encoded keys and tokens by their structure.

Patterns find what is written like a secret: assignments to names such as ``password``, access key ids and long
hexadecimal strings.  Private keys and signed tokens have no telling name but a strict inner form.  So base64 and
hexadecimal text that begins like one is decoded and parsed: the nested lengths of a key's encoding must fill one another
exactly, with the fields of a known key type, and a token's header must name a signature algorithm whose signature length
fits.  Only what passes is reported, with kind ``private_key`` or ``signed_token``.
"""

from __future__ import annotations

import binascii
import json
import re
from base64 import urlsafe_b64decode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.llm.text_arrays import map_batches

# In spans that start together, kinds come in this order.
WRITTEN_KINDS = ("assign", "access", "hex")
KINDS = (*WRITTEN_KINDS, "private_key", "signed_token")
LEAST_VALUE = 6

_NAMES = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Base64 of a DER sequence, of the header of an OpenSSH key, and of a PEM file that is encoded once more.
# Line breaks may be written out, as in JSON strings.
_BREAK = r"(?:\r?\n|\\r\\n|\\n)[ \t]*"
_BREAKS = re.compile(_BREAK)
_BASE64_KEY = re.compile(
    rf"(?:(?<![A-Za-z0-9+/_-])|(?<=\\n))(?:M[A-I]|b3BlbnNzaC1rZXktdjE|LS0tLS1CRUdJTi)[A-Za-z0-9+/_-]{{14,}}"
)
_BASE64_BODY = re.compile(rf"[A-Za-z0-9+/_-]+(?:{_BREAK}[A-Za-z0-9+/_-]+){{0,2000}}={{0,2}}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee]7373682[Dd])[0-9A-Fa-f]{40,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
_URL_SAFE = str.maketrans("+/", "-_")

_INTEGER, _OCTETS, _OID, _SEQUENCE, _PARAMETERS, _PUBLIC = 0x02, 0x04, 0x06, 0x30, 0xA0, 0xA1
# Tags of the fields of each kind of private key: RSA, DSA, with its algorithm, elliptic curve, and encrypted.
_KEY_FIELDS = {
    (_INTEGER,) * 9,
    (_INTEGER,) * 6,
    (_INTEGER, _SEQUENCE, _OCTETS),
    (_INTEGER, _SEQUENCE, _OCTETS, _PARAMETERS),
    (_INTEGER, _OCTETS),
    (_INTEGER, _OCTETS, _PARAMETERS),
    (_INTEGER, _OCTETS, _PUBLIC),
    (_INTEGER, _OCTETS, _PARAMETERS, _PUBLIC),
    (_SEQUENCE, _OCTETS),
}
_LEAST_KEY = 24
# Object identifiers of password-based encryption begin like this (PKCS #5 and #12); others are no encrypted keys.
_ENCRYPTIONS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))
_OPENSSH, _PEM = b"openssh-key-v1\0", b"-----BEGIN"
_FIRST_FIELDS = (b"\x02\1\0", b"\x02\1\1", b"\x30")
# Bytes of the signatures of each algorithm; those with RSA have at least 1024 bits.
_SIGNATURES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES384": 96, "ES512": 132, "EdDSA": 64}
_RSA_SIGNATURES, _LEAST_RSA = {"RS256", "RS384", "RS512", "PS256", "PS384", "PS512"}, 128


def _decoded(text: str) -> bytes:
    """The bytes of base64 text of either alphabet, without a last incomplete group."""
    text = text[: len(text) - (len(text) % 4 == 1)]
    return urlsafe_b64decode(text.translate(_URL_SAFE) + "=" * (-len(text) % 4))


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the contents of the DER element at ``at``."""
    if at + 2 > len(data):
        return None
    tag, size = data[at], data[at + 1]
    at += 2
    if size >= 0x80:
        more = size - 0x80
        size = int.from_bytes(data[at : at + more])
        at += more
        if not 1 <= more <= 4 or size < 0x80:
            return None
    return tag, at, at + size


def _elements(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """The elements between two places, if they fill the space exactly."""
    found = []
    while at < end and len(found) < 16:
        element = _element(data, at)
        if element is None or element[2] > end:
            return None
        found.append(element)
        at = element[2]
    return found if at == end else None


def _der_key(data: bytes) -> int:
    """The size of the private key in DER form that ``data`` begins with, or 0."""
    whole = _element(data, 0)
    if whole is None or whole[0] != _SEQUENCE or not _LEAST_KEY <= whole[2] <= len(data):
        return 0
    fields = _elements(data, *whole[1:])
    if not fields or tuple(tag for tag, _, _ in fields) not in _KEY_FIELDS:
        return 0
    for tag, start, end in fields:
        if tag == _SEQUENCE:  # the algorithm and its parameters
            inner = _elements(data, start, end)
            if not inner or inner[0][0] != _OID:
                return 0
            if start == fields[0][1] and not data[inner[0][1] :].startswith(_ENCRYPTIONS):
                return 0
    tag, start, end = fields[0]
    return whole[2] if tag == _SEQUENCE or data[start:end] in (b"\0", b"\1") else 0


def _openssh_key(data: bytes) -> int:
    """The size of the OpenSSH private key that ``data`` begins with, or 0."""
    at = len(_OPENSSH)

    def skip() -> bytes:
        nonlocal at
        start = at + 4
        at = start + int.from_bytes(data[at:start])
        return data[start:at]

    cipher, _, _ = skip(), skip(), skip()
    keys = int.from_bytes(data[at : at + 4])
    at += 4
    if not cipher.isascii() or not 1 <= keys <= 16:
        return 0
    for _ in range(keys):
        public = skip()
        if not public[4 : 4 + int.from_bytes(public[:4])].startswith((b"ssh-", b"ecdsa-", b"sk-")):
            return 0
    private = skip()
    return at if private and at <= len(data) else 0


def _key_size(data: bytes) -> int:
    """The size of the private key that ``data`` begins with, or 0."""
    if data.startswith(_OPENSSH):
        return _openssh_key(data)
    if data.startswith(_PEM):
        return len(data) if next(_encoded_keys(data.decode("latin-1")), None) else 0
    return _der_key(data)


def _may_be_key(data: bytes) -> bool:
    """Whether the first few bytes suit a private key: a version of 0 or 1, or a description of its encryption."""
    whole = _element(data, 0)
    return data.startswith((_OPENSSH[:12], _PEM)) or (whole is not None and data[whole[1] :].startswith(_FIRST_FIELDS))


def _encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """Starts and ends of the private keys in base64 or hexadecimal form."""
    found = _BASE64_KEY.search(text)
    while found:
        end = found.end()
        if _may_be_key(_decoded(found[0][:16])):
            body = _BASE64_BODY.match(text, found.start())[0]
            lines = list(_LINE.finditer(_BREAKS.sub(lambda cut: " " * len(cut[0]), body)))
            size = _key_size(_decoded("".join(line[0] for line in lines)))
            if size:
                left = -(-size * 4 // 3)
                while left > len(lines[0][0]):
                    left -= len(lines.pop(0)[0])
                end = found.start() + lines[0].start() + left
                while text[end : end + 1] == "=":
                    end += 1
                yield found.start(), end
        found = _BASE64_KEY.search(text, end)
    for found in _HEX_KEY.finditer(text):
        size = _key_size(binascii.unhexlify(found[0][: len(found[0]) // 2 * 2]))
        if size:
            yield found.start(), found.start() + 2 * size


def _is_signed(header: str, payload: str, signature: str) -> bool:
    """Whether the three parts of a token fit: its header names an algorithm with signatures of this length."""
    try:
        fields = json.loads(_decoded(header))
        if not isinstance(fields, dict) or len(payload) % 4 == 1 or len(signature) % 4 == 1:
            return False
        size, algorithm = len(_decoded(signature)), fields.get("alg")
    except (ValueError, RecursionError):
        return False
    if not isinstance(algorithm, str):
        return False
    return size >= _LEAST_RSA if algorithm in _RSA_SIGNATURES else size == _SIGNATURES.get(algorithm)


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, place of the kind in ``KINDS``, and end of each secret, in order."""
    spans = []
    small = text.encode().lower()
    if any(name in small for name in _NAMES):
        spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    spans += [(start, 3, end) for start, end in _encoded_keys(text)]
    spans += [(m.start(), 4, m.end()) for m in _TOKEN.finditer(text) if _is_signed(*m.groups())]
    return sorted(spans)


def find_secrets(rows: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and the ``secrets`` of each text: an array of (``kind``, ``start``, ``end``).

    Places count characters from 0, and ``end`` is exclusive.  Spans of one kind do not overlap, those of different kinds
    may.  They are ordered by start, then as in ``KINDS``.  Null and empty texts have none.  Every row is treated by
    itself, repeated ones too; an empty table gives an empty one, and other columns are ignored.
    """
    places = [T.StructField(name, T.LongType()) for name in ("start", "end")]
    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), *places]))
    schema = T.StructType([*(rows.schema[name] for name in keep), T.StructField("secrets", spans)])
    arrow_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in secret_spans(text.as_py() or "")]
                for text in batch.column(len(keep))
            ]
            columns = [*batch.columns[: len(keep)], pa.array(found, arrow_type)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return map_batches(rows.select(*(rows[name] for name in keep), rows[text].alias("_text")), run, schema)


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document: counts and a checksum of those found by pattern, and a list of all."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"])
    written = F.filter("secrets", lambda x: x["kind"].isin(*WRITTEN_KINDS))
    return found.select(
        "doc_id",
        *map(_count, WRITTEN_KINDS),
        F.sha2(_listed(written), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
