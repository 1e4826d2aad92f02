"""Pattern-based PII detection: high-confidence matches, ambiguous candidates and the features to classify them."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A range of text, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")
AMBIGUOUS_KINDS = (
    "spelled_email",
    "ipv6",
    "account",
    "local_phone",
    "national_id",
    "secret",
)
KINDS = HIGH_CONFIDENCE_KINDS + AMBIGUOUS_KINDS

# Access key prefixes of widely used services.
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk-|sk_live_|xox[abp]-"
# Any line that can match a PII pattern below also matches this one. It is valid in both Python and RE2.
PREFILTER_PATTERN = rf"[0-9@=:]|[\[({{](?:at|AT)| dot | DOT |{KEY_PREFIXES}"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_PATTERN = re.compile(r"[0-9]+(?:[\x20-][0-9]+)*")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_AT = r" ?[\[({](?:at|AT)[\])}] ?"
_DOT = r"(?: ?[\[({](?:dot|DOT)[\])}] ?| dot | DOT )"
_NAME = r"(?<![\w.+-])[\w.+-]{1,64}"
_LABEL = r"[\w-]{1,63}"
# These patterns favour recall. The first capture group is the candidate, and candidates may overlap.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in [
        ("spelled_email", rf"({_NAME}{_AT}{_LABEL}(?:(?:{_DOT}|\.){_LABEL}){{1,5}})"),
        (
            "spelled_email",
            rf"({_NAME}(?: at | AT | ?@ ?){_LABEL}(?:(?: dot | DOT ){_LABEL}){{1,5}})",
        ),
        ("ipv6", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
        ("account", r"\b(\d(?:[ -]?\d){11,18})\b"),
        ("account", r"\b(\d{12,19})\b"),
        ("account", r"\b([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?)\b"),
        (
            "local_phone",
            r"(?<![\w(])((?:\(\d{2,4}\) ?|\d{2,4}[ ./-])\d{2,8}(?:[ .-]\d{2,4}){0,3})\b",
        ),
        ("local_phone", r"\b(\d{7,11})\b"),
        (
            "national_id",
            r"\b(\d{3}[ -]?\d\d[ -]?\d{4}|[A-Z]{1,2}\d{6,8}[A-Z]?|\d{8}[A-Z])\b",
        ),
        ("secret", r"""[\w"'] ?[=:] ?["']?([^\s"',;]{6,})"""),
        ("secret", r"(?<![\w+/-])((?=[A-Za-z_+/-]*\d)[\w+/-]{16,})"),
        ("secret", rf"\b((?:{KEY_PREFIXES})[\w-]{{12,}})"),
    ]
]

# Context keywords that indicate the kind of value that follows.
_CONTEXT_PATTERNS = [
    re.compile(rf"(?<![a-z])(?:{words})(?![a-z])")
    for words in [
        "call|fax|mobile|phone|tel|telefon|téléphone|teléfono|whatsapp",
        "dni|id|insurance|passport|security|ssn|tax",
        "account|card|carte|iban|karte|konto|pay|tarjeta|visa",
        "apikey|auth|bearer|contraseña|key|passe|passwd|password|passwort|pwd|secret|token",
        "build|checksum|commit|invoice|isbn|item|md5|order|serial|sha1|sha256|sku|ticket|timestamp|tracking|version",
    ]
]
CONTEXT_CHARACTERS = 32
_DATE_PATTERN = re.compile(
    r"(?:19|20)\d\d[ ./-][01]\d[ ./-][0-3]\d|[0-3]\d[ ./-][0-3]\d[ ./-](?:19|20)\d\d"
)
_TRIGGER = re.compile(PREFILTER_PATTERN)
_KEY_PREFIX = re.compile(KEY_PREFIXES)


def scan_for_pii(text: str) -> tuple[list[Span], list[Span]]:
    """Return a text's high-confidence spans and the ambiguous candidates that they don't fully cover."""
    confirmed, candidates, offset = [], [], 0
    for line in text.split("\n"):
        if _TRIGGER.search(line):
            covered = bytearray(len(line))
            for kind, start, end in _find_high_confidence_spans(line):
                covered[start:end] = b"\1" * (end - start)
                confirmed.append(Span(kind, offset + start, offset + end))
            matches = {
                (kind, *match.span(1))
                for kind, pattern in _CANDIDATE_PATTERNS
                for match in pattern.finditer(line)
            }
            for kind, start, end in sorted(matches):
                if not all(covered[start:end]):
                    candidates.append(Span(kind, offset + start, offset + end))
        offset += len(line) + 1
    return confirmed, candidates


def extract_features(text: str, candidate: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format and surrounding context."""
    value = text[candidate.start : candidate.end]
    left_context = text[
        max(candidate.start - CONTEXT_CHARACTERS, 0) : candidate.start
    ].lower()
    right_context = text[candidate.end : candidate.end + 2]
    digits = _extract_digits(value)
    group_lengths = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    char_classes = [
        str.isdigit,
        str.isupper,
        str.islower,
        string.hexdigits.__contains__,
        "aeiouAEIOU".__contains__,
    ]
    return [
        *(candidate.kind == kind for kind in AMBIGUOUS_KINDS),
        *(
            len(value),
            len(digits),
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            max(group_lengths),
        ),
        *(sum(map(is_in_class, value)) / len(value) for is_in_class in char_classes),
        *(value.count(separator) for separator in " -./:("),
        -sum(
            count / len(value) * math.log2(count / len(value))
            for count in Counter(value).values()
        ),
        *(
            passes_luhn(digits),
            bool(_DATE_PATTERN.match(value)),
            bool(_KEY_PREFIX.match(value)),
            value[0] == "0",
        ),
        *(_distance_to_cue(cue, left_context) for cue in _CONTEXT_PATTERNS),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        *(
            any(map(str.isdigit, adjacent_chars))
            for adjacent_chars in (left_context[-2:], right_context)
        ),
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_high_confidence_spans(line: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping those that fail validation."""
    # Matching the domain first and then scanning backwards takes linear time, even in a very long word.
    cursor = 0
    for match in _DOMAIN_PATTERN.finditer(line):
        start = cursor + len(line[cursor : match.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = match.start()
        if start < match.start():
            yield Span("email", start, match.end())
            cursor = match.end()
    for match in _IP_PATTERN.finditer(line):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD_PATTERN.finditer(line):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE_PATTERN.finditer(line):
        if 8 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _distance_to_cue(cue: re.Pattern, left_context: str) -> int:
    return min(
        (len(left_context) - match.end() for match in cue.finditer(left_context)),
        default=CONTEXT_CHARACTERS,
    )
