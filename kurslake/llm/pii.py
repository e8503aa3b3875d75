"""Personal data found by anchor expansion.

An Aho-Corasick automaton reads each text once and reports short anchors: at-signs,
URL schemes, cues such as ``IBAN`` or ``token``, and the digit pairs that every
address or number must hold. From an anchor, a small deterministic parser finds the
boundaries of the candidate and validates it. Text without anchors costs nothing more.

Kinds and their rules, leftmost and non-overlapping per kind:

* ``email``: local part, at-sign, at least two dot-separated labels;
* ``ip``: four dot-separated numbers of at most 255;
* ``card``: 13 to 19 digits with single blanks or hyphens, passing the Luhn check;
* ``phone``: a plus sign and 9 to 15 digits with the usual separators;
* ``url``: a scheme and everything up to white space, a quote or an angle bracket;
* ``account``: the identifier that follows a cue in any case, and words such as ``number``
  behind it: 6 characters or more with a digit, an IBAN in groups whose check digits are
  right, or groups of digits, 8 in all or more.

A candidate that fails its check is dropped whole and not searched again. Null texts
are empty. Positions count code points, the end is exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from kurslake.llm.texts import text_blocks

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")
DIGITS = frozenset("0123456789")
LABEL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789-")
LOCAL = LABEL | frozenset("._%+")
PHONE = DIGITS | frozenset(" ().-")
URL_END = frozenset(" \t\n\r\v\f\"'<>")
CUES = ("iban", "account", "passport", "ssn", "token", "secret", "password", "api_key", "apikey", "user id", "user_id", "customer id", "customer_id")
# What may stand between a cue and its identifier.
AFTER_CUE = re.compile(r"""(?:[ :=#"'_-]*(?:number|num|no|nr|id|code|is)(?:\.|(?![a-z0-9])))*(?:[ :=#"']+|(?<=\.))""", re.IGNORECASE)
IBAN = re.compile("[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}")
DIGIT_GROUPS = re.compile("[0-9]{2,}(?: [0-9]{2,})+")


@lru_cache(maxsize=1)
def anchors():
    """The automaton for texts in lower case; each anchor carries its kind and its length."""
    import ahocorasick

    found = ahocorasick.Automaton()
    words = {"@": "email", "://": "url"}
    for d in "0123456789":
        words |= {f".{d}": "ip", f"+{d}": "phone"}
        words |= {f"{d}{gap}{e}": "card" for gap in ("", " ", "-") for e in "0123456789"}
    words |= dict.fromkeys(CUES, "account")
    for word, kind in words.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _run(text: str, at: int, allowed: frozenset) -> int:
    """First position from ``at`` on whose character is not allowed."""
    size = len(text)
    while at < size and text[at] in allowed:
        at += 1
    return at


def email_at(text: str, sign: int, floor: int) -> tuple[int, int, bool] | None:
    start = sign
    while start > floor and text[start - 1] in LOCAL:
        start -= 1
    end = _run(text, sign + 1, LABEL)
    if start == sign or end == sign + 1:
        return None
    labels = 1
    while end < len(text) and text[end] == "." and (after := _run(text, end + 1, LABEL)) > end + 1:
        end, labels = after, labels + 1
    return (start, end, True) if labels > 1 else None


def ip_at(text: str, dot: int, floor: int) -> tuple[int, int, bool] | None:
    start = dot
    while start > floor and text[start - 1] in DIGITS:
        start -= 1
    if start == dot:
        return None
    parts, end = [text[start:dot]], dot
    while len(parts) < 4 and end < len(text) and text[end] == "." and (after := _run(text, end + 1, DIGITS)) > end + 1:
        parts.append(text[end + 1 : after])
        end = after
    if len(parts) < 4:
        return None
    return start, end, all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in parts)


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def card_at(text: str, at: int, floor: int) -> tuple[int, int, bool]:
    start = at
    while start > floor and (text[start - 1] in DIGITS or (text[start - 1] in " -" and start - 1 > floor and text[start - 2] in DIGITS)):
        start -= 1
    end, size = at + 1, len(text)
    while end < size and (text[end] in DIGITS or (text[end] in " -" and end + 1 < size and text[end + 1] in DIGITS)):
        end += 1
    digits = text[start:end].replace(" ", "").replace("-", "")
    return start, end, 13 <= len(digits) <= 19 and passes_luhn(digits)


def phone_at(text: str, plus: int, floor: int) -> tuple[int, int, bool] | None:
    end = _run(text, plus + 2, PHONE)
    while end > plus + 2 and text[end - 1] not in DIGITS:
        end -= 1
    if end < plus + 4:
        return None
    return plus, end, 9 <= sum(c in DIGITS for c in text[plus:end]) <= 15


def url_at(text: str, colon: int, floor: int) -> tuple[int, int, bool] | None:
    start, end = colon, colon + 3
    while start > floor and text[start - 1] in LABEL:
        start -= 1
    while end < len(text) and text[end] not in URL_END:
        end += 1
    return (start, end, True) if start < colon and end > colon + 3 else None


def iban_end(text: str, start: int) -> int | None:
    """End of the longest IBAN from ``start`` on, with or without blanks, whose check digits are right."""
    found = IBAN.match(text, start)
    for end in range(found.end() if found else start, start, -1):
        if text[end : end + 1].isalnum():
            continue
        code = text[start:end].replace(" ", "")
        if len(code) < 15:
            break
        if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
            return end
    return None


def account_at(text: str, cue_end: int, floor: int) -> tuple[int, int, bool] | None:
    if not (between := AFTER_CUE.match(text, cue_end)):
        return None
    start = between.end()
    if end := iban_end(text, start):
        return start, end, True
    end = _run(text, start, LABEL)
    if end - start >= 6:
        return start, end, any(c in DIGITS for c in text[start:end])
    groups = DIGIT_GROUPS.match(text, start)
    return (start, groups.end(), True) if groups and sum(c in DIGITS for c in groups[0]) >= 8 else None


PARSERS = {"email": email_at, "ip": ip_at, "card": card_at, "phone": phone_at, "url": url_at, "account": account_at}


def find_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of every kind, each list in order."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    passed = dict.fromkeys(KINDS, 0)  # text up to here belongs to an earlier candidate
    # Lower case keeps every position, but for the one letter that would become two.
    for last, (kind, size) in anchors().iter(text.replace("İ", "I").lower()):
        at = last + 1 if kind == "account" else last - size + 1
        if at < passed[kind]:
            continue
        if candidate := PARSERS[kind](text, at, passed[kind]):
            start, end, valid = candidate
            passed[kind] = end
            if valid:
                spans[kind].append((start, end))
    return spans


def span_list(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def report_personal_data(documents: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = [find_spans(text or "") for text in block.column("text").to_pylist()]
            columns = {"doc_id": block.column("doc_id").cast(pa.int64())}
            columns |= {f"n_{kind}": pa.array([len(x[kind]) for x in found], pa.int64()) for kind in BASE_KINDS}
            digests = [hashlib.sha256(span_list(x, BASE_KINDS).encode()).hexdigest() for x in found]
            columns |= {"base_sha256": pa.array(digests), "spans": pa.array([span_list(x, KINDS) for x in found])}
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return documents.select("doc_id", "text").mapInArrow(report, schema)


def mask(text: str) -> str:
    """The text with every span replaced by its kind in angle brackets; overlaps become one."""
    spans = sorted((start, end, kind) for kind, found in find_spans(text).items() for start, end in found)
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(documents: DataFrame, column: str = "text") -> DataFrame:
    """The same rows and columns with personal data masked in ``column``; nulls stay null."""

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, column):
            at = block.schema.get_field_index(column)
            texts = [None if text is None else mask(text) for text in block.column(at).to_pylist()]
            yield block.set_column(at, block.schema.field(at), pa.array(texts, block.schema.field(at).type))

    return documents.mapInArrow(masked, documents.schema)
