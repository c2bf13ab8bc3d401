"""Detection and redaction of personally identifiable information (PII).

A pattern finds candidate spans, a validator filters them, and nearby context words raise or lower their scores.
Well-formed emails, IPv4 addresses, card numbers, international phone numbers and IBANs meet the default threshold
in any context. Ambiguous formats, such as a bare ten-digit number, require a supporting context word.

Rows are processed independently, in time linear in the text length. Null text is scanned as empty, null and
duplicate ids pass through, and empty input produces an empty result. Only `redact_pii` preserves other columns.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.names import quoted
from tillworks.llm.batches import text_or_empty, with_computed_columns

MIN_SCORE = 0.5
CONTEXT_CHARS = 48
SUPPORT, OPPOSITION = 0.3, 0.2

SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, score: double>>"
)
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)

EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IBAN_PATTERN = re.compile(
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
WORD_PATTERN = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    """A PII match covering the half-open range [`start`, `end`), measured in code points."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type. Texts containing none of the characters in `clues` are skipped."""

    kind: str
    clues: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    supporting: Sequence[str] = ()
    opposing: Sequence[str] = ()

    def spans(self, text: str) -> Iterator[Span]:
        if any(trigger_char in text for trigger_char in self.clues):
            for start, end in self.propose(text):
                if self.confirm(text[start:end]):
                    yield Span(
                        self.kind, start, end, self._score_in_context(text, start, end)
                    )

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(WORD_PATTERN.findall(context.lower()))
        is_boosted = not words.isdisjoint(self.supporting)
        is_penalized = not words.isdisjoint(self.opposing)
        return round(
            min(1.0, self.score + SUPPORT * is_boosted) - OPPOSITION * is_penalized, 2
        )


def _match_spans(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    return (match.span() for match in pattern.finditer(text))


def make_regex_matcher(pattern: str) -> Callable[[str], Iterable[tuple[int, int]]]:
    """Return a function that yields the spans of the leftmost non-overlapping matches of `pattern`."""
    return partial(_match_spans, re.compile(pattern))


def _email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by expanding outwards from each `@`.

    Matching from the left would take quadratic time on a long word with no `@`.
    """
    search_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        search_start = domain.start()
        if start < domain.start():
            search_start = domain.end()
            yield start, search_start


def _iban_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans, dropping trailing groups until the checksum passes or only one group remains.

    The pattern can mistake an uppercase word after an IBAN for its final group.
    """
    for match in IBAN_PATTERN.finditer(text):
        candidate = match.group()
        while " " in candidate and not passes_mod97(candidate):
            candidate = candidate.rpartition(" ")[0]
        yield match.start(), match.start() + len(candidate)


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char in string.digits]


def passes_luhn(found: str) -> bool:
    digits = _extract_digits(found)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod97(found: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN (ISO 13616)."""
    compact = found.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_card(found: str) -> bool:
    return 14 <= len(_extract_digits(found)) <= 19 and passes_luhn(found)


def _is_phone(found: str) -> bool:
    return 10 <= len(_extract_digits(found)) <= 15


def _is_ipv4(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(found: str) -> bool:
    try:
        address = ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return not address.is_reserved


def _is_social_security_number(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Context words that raise a nearby span's score for each PII type, and negative words that suggest a false positive.
EMAIL_CONTEXT_WORDS = ("email", "mail", "contact", "courriel", "correo")
IP_CONTEXT_WORDS = ("ip", "address", "host", "client", "login", "server")
CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
BANK_CONTEXT_WORDS = (
    "iban",
    "account",
    "bank",
    "transfer",
    "konto",
    "compte",
    "cuenta",
)
SSN_CONTEXT_WORDS = ("ssn", "social", "taxpayer")
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "section",
    "order",
    "invoice",
    "serial",
    "isbn",
    "tracking",
)

STANDARD_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        _email_spans,
        bool,
        0.8,
        EMAIL_CONTEXT_WORDS,
        ("noreply", "placeholder"),
    ),
    Recognizer(
        "ip",
        string.digits,
        make_regex_matcher(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.7,
        IP_CONTEXT_WORDS,
        NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        string.digits,
        make_regex_matcher(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.8,
        CARD_CONTEXT_WORDS,
        NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        "+",
        make_regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.7,
        PHONE_CONTEXT_WORDS,
        NEGATIVE_CONTEXT_WORDS,
    ),
)
RECOGNIZERS = (
    *STANDARD_RECOGNIZERS,
    Recognizer(
        "iban",
        string.digits,
        _iban_spans,
        passes_mod97,
        0.8,
        BANK_CONTEXT_WORDS,
        NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        ":",
        make_regex_matcher(
            r"(?<![\w:])[0-9A-Fa-f]{4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
        IP_CONTEXT_WORDS,
        NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        "-",
        make_regex_matcher(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.35,
        SSN_CONTEXT_WORDS,
        NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        string.digits,
        make_regex_matcher(
            r"(?<![\w+(.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?![ .-]?[0-9])"
        ),
        _is_phone,
        0.3,
        PHONE_CONTEXT_WORDS,
        NEGATIVE_CONTEXT_WORDS,
    ),
)


def scan(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the PII spans in `text`, sorted by start offset, then recognizer order. Different types may overlap."""
    spans = (
        span
        for recognizer in recognizers
        for span in recognizer.spans(text)
        if span.score >= min_score
    )
    return sorted(spans, key=lambda span: span.start)


def mask(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as `<EMAIL>`. Overlapping spans merge and use the first span's type."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def find_pii(
    docs_df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's `doc_id` and detected `spans` (kind, start, end, score), with spans in `scan` order."""

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [scan(text, recognizers, min_score) for text in texts.to_pylist()],
                SPANS_TYPE,
            )
        ]

    return with_computed_columns(
        docs_df, ["doc_id"], [text_or_empty()], scan_batch, SPANS_SCHEMA
    )


def redact_pii(
    docs_df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask PII in the `text` column, preserving all rows and columns. Null text stays null."""

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        masked = [
            text and mask(text, scan(text, recognizers, min_score))
            for text in texts.to_pylist()
        ]
        return [pa.array(masked, pa.string())]

    redacted_df = with_computed_columns(
        docs_df,
        docs_df.columns,
        [F.col("text").cast("string")],
        redact_batch,
        "text string",
    )
    return redacted_df.select(*map(quoted, docs_df.columns))
