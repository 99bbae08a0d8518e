"""PII detection and redaction using only built-in Spark functions.

For each PII type, a regex finds candidate spans, a validator checks them, and context keywords raise or lower
their score. Span offsets are zero-based code point positions with an exclusive end.

The patterns use possessive quantifiers and match only at the start of a run of their characters. This does not
change the matches, but prevents quadratic backtracking and stack overflows on long runs.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from claimgauge.llm.expressions import array_sum, let, prefix_scan, text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CUE_BONUS = 0.3
NEGATIVE_CUE_PENALTY = 0.2
# Context keywords suggesting that a number or address is not personal data.
NEGATIVE_CUES = (
    "version|build|serial|isbn|sku|order|invoice|tracking|example|sample|dummy"
)
CARD_CUES = "card|visa|mastercard|amex|credit|debit|cvv"
CHUNK_CHARS = 256
# Countries whose IBANs end in a full group of four, keyed by length. Only the length shows where these IBANs end.
FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        array_sum(
            transform(split(reverse(digits), "").cast("array<int>"), weight_digit)
        )
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Validate the ISO 13616 checksum. The IBAN must contain only digits and uppercase letters, with no spaces."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_ipv6(match: Column) -> Column:
    """Check for eight groups, or fewer with exactly one ``::`` in place of the omitted groups."""
    num_groups = size(split(match, ":+"))
    num_double_colons = regexp_count(match, lit("::"))
    return num_double_colons == (num_groups < 8).cast("int")


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: when(F.length(digits) <= 19, passes_luhn(digits)).otherwise(
            False
        ),
    )


def _is_iban(match: Column) -> Column:
    return let(
        replace(match, lit(" ")),
        lambda iban: F.length(iban).between(15, 34) & passes_mod_97(iban),
    )


def _build_iban_pattern() -> str:
    group = r"(?:\x20?[A-Z0-9]{4})"
    fixed_patterns = [
        f"(?<=(?:{countries})..){group}{{{length // 4 - 1}}}"
        for length, countries in FULL_GROUP_IBANS.items()
    ]
    bban_pattern = "|".join([*fixed_patterns, group + r"{2,7}(?:\x20?[A-Z0-9]{1,3})?"])
    return rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{bban_pattern})(?!\w)"


@dataclass(frozen=True)
class PiiType:
    """Detection rule for one PII type. Matches must contain a digit or ``@``, and ``cues`` must be lowercase."""

    name: str
    pattern: str
    score: float
    cues: str
    is_valid: Callable[[Column], Column]


# High-confidence types, which reach the default minimum score regardless of context.
BASE_PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|mailto|contact|write",
        isnotnull,
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        "ip|host|server|client|address",
        _is_ip,
    ),
    PiiType("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", 0.8, CARD_CUES, _is_card),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        "phone|tel|telephone|mobile|fax|call",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
    ),
)
PII_TYPES = (
    *BASE_PII_TYPES,
    PiiType("iban", _build_iban_pattern(), 0.8, "iban|account|bank|transfer", _is_iban),
    # Only global unicast addresses, which start with 2 or 3, can identify a person.
    PiiType(
        "ipv6",
        r"[23](?<![\w:].)[0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){2,7}+(?!:?\w)",
        0.6,
        "ip|ipv6|host|server|client|address",
        _is_ipv6,
    ),
    # The remaining types are prone to false positives, so they need a context keyword to reach the minimum score.
    # The first is a card number followed by its expiry date or CVV, where the full digit run fails validation.
    PiiType(
        "embedded_card",
        r"[2-6](?<![0-9].)[0-9]{3}(?:(?:[\x20-]?[0-9]{4}){3}|[\x20-]?[0-9]{6}[\x20-]?[0-9]{5})(?=[\x20-][0-9])",
        0.3,
        CARD_CUES,
        _is_card,
    ),
    PiiType(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        "ssn|social security",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    PiiType(
        "local_phone",
        r"[(2-9](?<![\w+.(-].)(?<![0-9]\x20.)(?:(?<=\()[2-9][0-9]{2}\)\x20?|(?<!\()[0-9]{2}[\x20.-])"
        r"[0-9]{3}[\x20.-][0-9]{4}(?![\w-])",
        0.3,
        "phone|tel|telephone|mobile|fax|call",
        isnotnull,
    ),
)


def detect_pii(
    docs: DataFrame,
    text_col: str = "text",
    pii_types: Sequence[PiiType] = PII_TYPES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each match, sorted by start, then type order.

    Matches of one type are leftmost and non-overlapping, and a match that fails validation is not retried in
    a shorter form. Spans of different types may overlap. Null or empty text has no spans. No rows are dropped.
    """
    return docs.withColumn(
        "spans", _find_spans(text_or_empty(text_col), pii_types, min_score)
    )


def redact_pii(
    docs: DataFrame,
    text_col: str = "text",
    pii_types: Sequence[PiiType] = PII_TYPES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans merge and use the first one's type.

    Text without spans, including null and empty text, is left unchanged. No rows are dropped.
    """

    def redact(spans: Column) -> Column:
        return when(
            size(spans) > 0, _without(text_or_empty(text_col), spans)
        ).otherwise(col(text_col))

    return docs.withColumn(
        text_col,
        let(_find_spans(text_or_empty(text_col), pii_types, min_score), redact),
    )


def _find_spans(text: Column, pii_types: Sequence[PiiType], min_score: float) -> Column:
    def search(full_text: Column) -> Column:
        spans = concat(
            *(
                _find_valid_matches(full_text, pii_type, type_idx)
                for type_idx, pii_type in enumerate(pii_types)
            )
        )
        return when(full_text.rlike("[0-9@]"), spans).otherwise(array())

    accepted_spans = F.filter(
        let(text, search), lambda span: span["score"] >= min_score
    )
    return transform(sort_array(accepted_spans), lambda span: span.dropFields("place"))


def _find_valid_matches(text: Column, pii_type: PiiType, type_idx: int) -> Column:
    """Return the valid spans of one PII type. Offsets are derived from cumulative match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(end: Column, i: Column) -> Column:
            context_chars = lit(CONTEXT_CHARS)
            context = concat_ws(
                " ", right(gaps[i], context_chars), left(gaps[i + 1], context_chars)
            )
            span = struct(
                (end - F.length(matches[i])).alias("start"),
                lit(type_idx).alias("place"),
                end.alias("end"),
                lit(pii_type.name).alias("kind"),
                let(
                    lower(context),
                    lambda lower_context: _score_match(lower_context, pii_type),
                ).alias("score"),
            )
            return when(pii_type.is_valid(matches[i]), span)

        strides = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.filter(
            transform(prefix_scan(strides, operator.add), to_span),
            lambda span: span.isNotNull(),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            split(text, pii_type.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(
        regexp_extract_all(text, lit(pii_type.pattern), 0), build_spans_if_matched
    )


def _score_match(context: Column, pii_type: PiiType) -> Column:
    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"\b(?:{keywords})\b").cast("int")

    score = (
        pii_type.score
        + CUE_BONUS * has_keyword(pii_type.cues)
        - NEGATIVE_CUE_PENALTY * has_keyword(NEGATIVE_CUES)
    )
    return F.round(least(score, lit(1.0)), 2)


def _without(text: Column, spans: Column) -> Column:
    """Replace the spans in the text with placeholders, using one per group of overlapping spans."""

    def assemble(chunks: Column, max_ends: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            prefix = _substring_from_chunks(chunks, max_ends[i], span["start"])
            return when(span["start"] >= max_ends[i], concat(prefix, placeholder))

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    max_ends_expr = concat(array(lit(0)), prefix_scan(spans["end"], greatest))
    chunks_expr = regexp_extract_all(text, lit(f"(?s).{{1,{CHUNK_CHARS}}}+"), 0)
    return let(
        chunks_expr,
        lambda chunks: let(max_ends_expr, lambda max_ends: assemble(chunks, max_ends)),
    )


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from chunked text; plain ``substring`` would rescan from the start for every span."""
    first, last = ((position / CHUNK_CHARS).cast("int") for position in (start, end))
    joined_chunks = array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return substr(joined_chunks, start % CHUNK_CHARS + 1, end - start)
