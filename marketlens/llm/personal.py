"""Personal data in texts: patterns propose spans, checksums confirm them, and words nearby adjust their score.

E-mail addresses, IP addresses, payment cards and telephone numbers need no context. Bank accounts (IBAN) are confirmed
by their mod-97 checksum. Passwords and tokens have no checksum and no form of their own, so a word that names them must
stand close by.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.common import DOCUMENT, DOCUMENT_COLUMNS, map_rows, parts, read_table, share_package


class Span(NamedTuple):
    """A find: its kind, first and last position (exclusive) in characters, and score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "iban", "secret", "access_key", "private_key")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")
# Parts joined by dots, at least one of them 16 characters long.
SECRET = re.compile(r"[=:] ?[\"']?(?=[A-Za-z0-9_/+.-]*?[A-Za-z0-9_/+-]{16})([A-Za-z0-9_/+-]++(?:\.[A-Za-z0-9_/+-]++)*+)")
# A password that its name stands right before can be short; one digit or sign tells it from an ordinary word.
PASSWORD = re.compile(r"(?:password|passwd|pwd|passphrase) ?[=:] ?[\"']?(?=[^\s\"']*[0-9!@#$%^&*])([^\s\"',;]{6,})", re.I)
BEARER = re.compile(r"\bBearer ([A-Za-z0-9_/+=.~-]{8,})")
PRIVATE_KEY = re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----[A-Za-z0-9+/=\s:,-]*?-----END \1PRIVATE KEY-----")
CONTEXT = {
    "email": re.compile(r"mail|contact|write|reply", re.I),
    "ip": re.compile(r"\bip\b|address|server|host|login", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|call|mobile|tel\b|fax", re.I),
    "iban": re.compile(r"iban|account|bank|konto", re.I),
    "secret": re.compile(r"passw|passphrase|\bpwd|token|secret|api.?key|credential|bearer", re.I),
    "access_key": re.compile(r"aws|access|secret", re.I),
    "private_key": re.compile(r"ssh|rsa|pem|certificate", re.I),
}
# Score of a confirmed find without and with a context word. Below LEAST it is left out.
SCORES = {"email": (0.9, 1.0), "ip": (0.6, 0.9), "card": (0.8, 1.0), "phone": (0.7, 0.95), "iban": (0.9, 1.0),
          "secret": (0.2, 0.9), "access_key": (0.9, 1.0), "private_key": (0.95, 1.0)}
LEAST = 0.5
NEARBY = 40


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether the last digit is the right check digit by the Luhn rule."""
    doubled = (int(c) * (1 + i % 2) for i, c in enumerate(reversed(number)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an IBAN without spaces has the remainder 1 that its check digits give it."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for found in DOMAIN.finditer(text):
        start = found.start()
        while start > last and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if start < found.start():
            last = found.end()
            yield start, last


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans, before their context is looked at."""
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for m in ADDRESS.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        number = digits(m[0]) if len(m[0]) >= 12 else ""
        if 12 <= len(number) <= 19 and luhn(number):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= len(digits(m[0])) <= 15:
            yield "phone", *m.span()
    for m in IBAN.finditer(text):
        # Capitals that follow look like more of the number, so it ends at the last place where its checksum holds.
        for end in (m.end(), *(m.start() + i for i in range(len(m[0]) - 1, 14, -1) if m[0][i] == " ")):
            account = text[m.start():end].replace(" ", "")
            if len(account) >= 15 and mod_97(account):
                yield "iban", m.start(), end
                break
    secrets = {m.span(1) for m in SECRET.finditer(text) if digits(m[1])}
    # The names before these two are context enough, and near enough to be found as such.
    secrets |= {m.span(1) for pattern in (PASSWORD, BEARER) for m in pattern.finditer(text)}
    yield from (("secret", *span) for span in secrets)
    for m in ACCESS_KEY.finditer(text):
        yield "access_key", *m.span()
    for m in PRIVATE_KEY.finditer(text):
        yield "private_key", *m.span()


def find_personal(text: str | None) -> list[Span]:
    """All finds in the whole text by position, then kind. Null and empty texts have none."""
    text = text or ""
    found = []
    for kind, start, end in _proposed(text):
        near = text[max(0, start - NEARBY):start] + " " + text[end:end + NEARBY // 2]
        score = SCORES[kind][CONTEXT[kind].search(near) is not None]
        if score >= LEAST:
            found.append(Span(kind, start, end, score))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def mask_personal(text: str | None) -> str | None:
    """The text with every find replaced by its kind in angle brackets; overlapping finds become one."""
    if text is None:
        return None
    parts, last = [], 0
    for span in find_personal(text):
        if span.start >= last:
            parts += [text[last:span.start], f"<{span.kind}>"]
        last = max(last, span.end)
    return "".join([*parts, text[last:]])


def written(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Finds in every document: counts and a digest of the four common kinds, and all spans as text."""
    def rows(keys, texts):
        for key, text in zip(keys, texts):
            spans = find_personal(text)
            common = [s for s in spans if s.kind in BASE]
            yield (key, *(sum(s.kind == kind for s in common) for kind in BASE),
                   hashlib.sha256(written(common).encode()).hexdigest(), written(spans))

    return map_rows(read_table(spark, root, "documents").select("doc_id", "text"), rows,
                    "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
                    "base_sha256 string, spans string")


def mask_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with personal data masked in ``text``, and ``n_chars`` counted anew. Null texts stay null."""
    def mask(batches):
        for part in parts(batches, 200):
            texts = pa.array([mask_personal(text) for text in part.column("text").to_pylist()], pa.string())
            columns = {**dict(zip(part.schema.names, part.columns)), "text": texts, "n_chars": pc.utf8_length(texts).cast(pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    share_package(spark)
    return docs.select(*DOCUMENT_COLUMNS).mapInArrow(mask, DOCUMENT)
