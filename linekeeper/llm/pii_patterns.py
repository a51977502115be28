"""PII regex patterns, used for high-confidence detection and to label tagger training data."""

import re
from collections.abc import Callable
from typing import NamedTuple

Span = tuple[str, int, int]


class PiiPattern(NamedTuple):
    """A PII regex and its checks: ``plausible`` selects candidates and ``valid`` confirms them."""

    kind: str
    telltale: str
    pattern: re.Pattern
    plausible: Callable[[str], bool]
    valid: Callable[[str], bool]


def _extract_digits(text: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", text)))


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    ) % 10 == 0


# As a prefilter, a regex only runs on texts containing one of its ``telltale`` characters. The first
# two patterns have optional suffixes, so a long run without the suffix is consumed in a single pass.
PII_PATTERNS = (
    PiiPattern(
        "email",
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        plausible=lambda match: "@" in match,
        valid=lambda match: True,
    ),
    PiiPattern(
        "ip",
        "0123456789",
        re.compile(r"[0-9][0-9]*+(?:(?:\.[0-9]++){3})?"),
        plausible=lambda match: "." in match,
        valid=lambda match: all(float(octet) <= 255 for octet in match.split(".")),
    ),
    PiiPattern(
        "card",
        "0123456789",
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        plausible=lambda match: len(_extract_digits(match)) >= 16,
        valid=lambda match: len(_extract_digits(match)) <= 19
        and _passes_luhn(_extract_digits(match)),
    ),
    PiiPattern(
        "phone",
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        plausible=lambda match: len(_extract_digits(match)) >= 8,
        valid=lambda match: len(_extract_digits(match)) <= 15,
    ),
)
PII_KINDS = tuple(rule.kind for rule in PII_PATTERNS)

# Regex substitutions that generate alternative formats, so the tagger learns what the patterns miss.
AUGMENTATION_RULES = {
    "email": [
        (r"^[^@]+", "J_Doe"),
        (r"\.[0-9]+@", ".smith@"),
        (r"\.?[0-9]+", ""),
        (r"@.+", "@host.org"),
        (r"@[^.]+\.(?=.*\.)", "@"),
        (r"\.com$", ".co.uk"),
        ("@", "[at]"),
    ],
    "ip": [(r"\.", "[.]")],
    "card": [(r"([0-9]{4})\B", r"\1 "), (r"([0-9]{4})\B", r"\1-")],
    "phone": [
        (r"^\+[0-9]+ ", ""),
        (r"^\+", "+4"),
        (r"\(([0-9]+)\) ", r"\1-"),
        (r"[ )-]\W?", " "),
    ],
}

# Non-PII tokens: counts, years, dates, times, amounts, versions, URLs and markup.
HARD_NEGATIVES = (
    "7 42 365 1999 25000 2020-01-31 31/01/2020 12:30 3.14 1,250.00 1.2.3 +5 50% (2020) "
    "@ @name at [1] example.org www.example.com https://example.com/a notes_2.txt <b> x-ray"
).split()


def validate_predicted_span(text: str, span: Span) -> list[Span]:
    """Return the span if it is plausible for its kind, otherwise the spans of its plausible words."""
    kind, start, end = span
    if _is_plausible(kind, text[start:end]):
        return [span]
    words = re.compile(r"\S+").finditer(text, start, end)
    return [(kind, *word.span()) for word in words if _is_plausible(kind, word[0])]


def sure_spans(text: str) -> list[Span]:
    """Return the validated leftmost non-overlapping matches per kind, sorted by kind and start."""
    return [span for span, is_valid in _find_matches(text) if is_valid]


def find_candidate_spans(text: str) -> list[Span]:
    """Return matches without range or checksum validation, which cannot be learned from format."""
    return [span for span, _ in _find_matches(text)]


def _is_plausible(kind: str, text: str) -> bool:
    """Apply the format-independent checks for a PII kind. Kinds without a pattern always pass."""
    digits = _extract_digits(text)
    if kind == "email":
        return bool(re.search(r"\w ?(@|[\[(]at[\])]) ?\w", text))
    if kind == "ip":
        octets = re.findall("[0-9]+", text)
        return len(octets) == 4 and max(map(float, octets)) <= 255
    if kind == "card":
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind != "phone" or (len(digits) >= 7 and not text.isalnum())


def _find_matches(text: str) -> list[tuple[Span, bool]]:
    return [
        ((rule.kind, *match.span()), rule.valid(match[0]))
        for rule in PII_PATTERNS
        if any(character in text for character in rule.telltale)
        for match in rule.pattern.finditer(text)
        if rule.plausible(match[0])
    ]
