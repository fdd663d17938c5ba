"""Rule-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Regex matches are leftmost and do not overlap within a kind. A match that fails validation is dropped,
and its substrings are not retried. All patterns run in linear time on any input.
"""

import re
import string
from collections.abc import Iterator

RULE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_rule_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the kind, start and exclusive end of every match, ordered by kind and then by start."""
    yield from (("email", *span) for span in _find_email_spans(text))
    rules = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in rules:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan backwards for the local part to avoid rescanning characters."""
    scan_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        scan_start = domain.start()
        if start < domain.start():
            scan_start = domain.end()
            yield start, domain.end()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Check whether the match has 13 to 19 digits and a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
