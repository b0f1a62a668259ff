"""PII detection using regex matching, checksum validation and context-based scoring.

Every pattern runs in linear time, so long or adversarial input cannot stall a task.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from ledgerspark.llm.documents import select_id_and_text
from ledgerspark.llm.tasks import Columns, map_slices

THRESHOLD = 0.5

# Context window size in characters, and the score boost and penalty for keywords inside it.
_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.3, 0.2

_NON_DIGITS = regex.compile(r"[^0-9]+")
_CONTEXT_WORD = regex.compile(r"\p{L}+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    if not 15 <= len(compact) <= 34:
        return False
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_digit_validator(
    min_digits: int, max_digits: int, check: Callable[[str], bool] = bool
) -> Callable:
    def is_valid(text: str) -> bool:
        digits = _NON_DIGITS.sub("", text)
        return min_digits <= len(digits) <= max_digits and check(digits)

    return is_valid


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        IPv6Address(text)
    except AddressValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def _is_issued_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of PII.

    ``pattern`` finds non-overlapping candidate spans from left to right, and ``confirms`` validates
    each one. A valid span starts at ``score``, which is raised by a nearby ``supporting`` keyword
    and lowered by a nearby ``doubting`` keyword. ``trigger`` is a cheap prefilter regex that must
    match for ``pattern`` to match.

    If ``yields`` is set, spans that overlap those of an earlier recogniser are dropped. Set
    ``shrinks`` if the pattern may capture trailing words: invalid matches are then retried without
    them. This requires a validator with a low false positive rate.
    """

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    supporting: str
    doubting: str = ""
    trigger: str = "[0-9]"
    yields: bool = False
    shrinks: bool = False

    def find(self, text: str) -> Iterator[Span]:
        end = 0
        for match in regex.finditer(self.pattern, text, overlapped=self.shrinks):
            if match.start() >= end and (valid_match := self._confirmed(match[0])):
                start = match.start()
                end = match.start() + len(valid_match)
                yield Span(self.kind, start, end, self._adjusted(text, start, end))

    def _confirmed(self, candidate: str) -> str:
        while candidate and not self.confirms(candidate):
            candidate = candidate.rpartition(" ")[0] if self.shrinks else ""
        return candidate

    def _adjusted(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - _CHARS_BEFORE, 0) : start]} {text[end : end + _CHARS_AFTER]}"
        context_words = set(_CONTEXT_WORD.findall(context.lower()))
        boost = _SUPPORT * (not context_words.isdisjoint(self.supporting.split()))
        penalty = _DOUBT * (not context_words.isdisjoint(self.doubting.split()))
        return round(min(self.score + boost - penalty, 1.0), 2)


# Context keywords in English, German, French and Spanish.
_CARD_KEYWORDS = (
    "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
)
_PHONE_KEYWORDS = (
    "phone tel telephone mobile cell call fax telefon handy téléphone teléfono móvil"
)
_IP_ADDRESS_KEYWORDS = (
    "ip address host server client adresse serveur dirección servidor"
)
_SERIAL_KEYWORDS = (
    "order invoice serial isbn sku part tracking bestellung commande pedido"
)

# Formats that need no context: the keyword penalty cannot take them below the default threshold.
HIGH_CONFIDENCE_RECOGNISERS = (
    Recogniser(
        "email",
        # Anchor at the start of a run of local-part characters, or at the end of the last match.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        "email mail mailto contact kontakt courriel correo",
        trigger="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        0.7,
        _IP_ADDRESS_KEYWORDS,
        "version release build section versión",
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_digit_validator(16, 19, passes_luhn),
        0.8,
        _CARD_KEYWORDS,
        _SERIAL_KEYWORDS,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_validator(8, 15),
        0.7,
        _PHONE_KEYWORDS,
        _SERIAL_KEYWORDS,
    ),
)

# Additional formats. Those that score below the default threshold need a supporting keyword nearby.
ADDITIONAL_RECOGNISERS = (
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        passes_mod_97,
        0.8,
        "iban account bank konto compte cuenta",
        trigger="[A-Z]{2}[0-9]{2}",
        shrinks=True,
    ),
    Recogniser(
        "grouped_card",
        # A card number preceded or followed by other digits, such as its expiry date.
        r"(?<![0-9A-Za-z])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9A-Za-z])",
        _make_digit_validator(16, 16, passes_luhn),
        0.6,
        _CARD_KEYWORDS,
        _SERIAL_KEYWORDS,
        yields=True,
    ),
    Recogniser(
        "short_card",
        r"(?<![0-9A-Za-z])[34](?:[ -]?[0-9]){12,14}(?![0-9A-Za-z])",
        _make_digit_validator(13, 15, passes_luhn),
        0.4,
        _CARD_KEYWORDS,
        _SERIAL_KEYWORDS,
        yields=True,
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_issued_ssn,
        0.4,
        "ssn social security taxpayer",
        _SERIAL_KEYWORDS,
        yields=True,
    ),
    Recogniser(
        "national_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-][0-9]{2,8}){1,4}(?![\w-])",
        _make_digit_validator(7, 12),
        0.3,
        _PHONE_KEYWORDS,
        _SERIAL_KEYWORDS,
        yields=True,
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])",
        _is_ipv6,
        0.6,
        _IP_ADDRESS_KEYWORDS,
        trigger=":[0-9A-Fa-f]{0,4}:",
        yields=True,
    ),
)

RECOGNISERS = HIGH_CONFIDENCE_RECOGNISERS + ADDITIONAL_RECOGNISERS

_RESULT_DDL = """doc_id bigint, spans array<struct<kind: string, start: int, end: int, score: double>>,
    redacted string"""


def _find_pii_spans(
    text: str, recognisers: Sequence[Recogniser], threshold: float
) -> list[Span]:
    spans = []
    matched_mask = np.zeros(len(text), bool)
    for recogniser in recognisers:
        for span in recogniser.find(text):
            span_mask = matched_mask[span.start : span.end]
            if span.score >= threshold and not (recogniser.yields and span_mask.any()):
                spans.append(span)
                span_mask[:] = True
    return spans


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def detect_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find validated PII spans that score at least ``threshold``, in one pass without a shuffle.

    Returns ``doc_id``, ``spans`` and ``redacted`` for each row. Spans have a kind, start, end and
    score, and are ordered by recogniser, then by start. Offsets are in code points, with an
    exclusive end. ``redacted`` is the text with each span replaced by its kind, or null if there is
    nothing to redact. Spans of different kinds may overlap and are merged for redaction.

    Null or empty text has no spans, and long text is never truncated. Rows are processed
    independently: null ids and duplicate rows are preserved, other columns are ignored, and empty
    input produces empty output.
    """

    def detect_in_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].fill_null("")
        trigger_masks = {
            trigger: pc.match_substring_regex(texts, trigger).to_numpy(
                zero_copy_only=False
            )
            for trigger in {recogniser.trigger for recogniser in recognisers}
        }
        spans = [[] for _ in texts]
        redacted = [None] * len(texts)
        for row in np.flatnonzero(np.any(list(trigger_masks.values()), axis=0)):
            text = texts[row].as_py()
            active_recognisers = [
                r for r in recognisers if trigger_masks[r.trigger][row]
            ]
            if row_spans := _find_pii_spans(text, active_recognisers, threshold):
                spans[row], redacted[row] = row_spans, _redact(text, row_spans)
        return {"doc_id": batch["doc_id"], "spans": spans, "redacted": redacted}

    return map_slices(
        select_id_and_text(docs, id_col, text_col), detect_in_batch, _RESULT_DDL
    )
