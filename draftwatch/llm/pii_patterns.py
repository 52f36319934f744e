"""Detect high-confidence PII in linear time with regular expressions and checksums."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")

# Characters allowed in an email's local part, followed by patterns for its domain and other kinds.
EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT_PATTERN = re.compile(r"[0-9]")
# A long value assigned to a name that suggests a credential.
SECRET_PATTERN = re.compile(
    r"""(?:token|secret|password|key)["']? ?[=:] ?["']?([A-Za-z0-9_/+-]{16,})""",
    re.IGNORECASE,
)


class Span(NamedTuple):
    """A text span with zero-based code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def base_spans(text: str) -> list[Span]:
    """Return each base kind's leftmost non-overlapping matches, dropping any that fail validation."""
    spans = list(_find_email_spans(text))
    if first_digit := DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in _NUMERIC_DETECTORS:
            matches = pattern.finditer(text, max(0, first_digit.start() - 1))
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans


def find_secret_spans(text: str) -> list[Span]:
    return [Span("secret", *match.span(1)) for match in SECRET_PATTERN.finditer(text)]


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans, scanning back from each @ to avoid trying a local part at every position."""
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = DIGIT_PATTERN.findall(match)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(DIGIT_PATTERN.findall(match)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", IP_PATTERN, _is_ip),
    ("card", CARD_PATTERN, _is_card),
    ("phone", PHONE_PATTERN, _is_phone),
)
