"""Generate training examples for an unlabelled corpus by inserting random PII and hard negatives into its text.

Every value is generated from a template, so no real personal data ends up in a model.
"""

import random
import string
from collections.abc import Iterator, Sequence

from hoptrail.llm.pii_patterns import Span

# In a template, each placeholder is replaced with a random character from its charset.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_PASSWORD_CUES = [
    "password=",
    "Password: ",
    'token = "',
    "api_key=",
    '"secret": "',
    "pwd = '",
    "auth_token: ",
]
_DIGEST_TEMPLATES = ["%" * length for length in (16, 20, 32, 40, 64)]
_LONG_NUMBER_TEMPLATES = [
    "#" * 15,
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
]

# Each entry is (PII kind or None for a negative example, context cues that may precede the value, value templates).
EXAMPLE_TEMPLATES: Sequence[tuple[str | None, Sequence[str], Sequence[str]]] = [
    (
        "spelled_email",
        ["", "write to ", "Mail: "],
        [
            "~~~~~ [at] ~~~~~~ [dot] ~~~",
            "~~~.~~~~##(at)~~~~~.~~",
            "~~~~ at ~~~~~~~ dot ~~~",
            "~~~ AT ~~~~ DOT ~~ DOT ~~",
        ],
    ),
    (
        "ipv6",
        ["", "from ", "host "],
        [":".join(["%%%%"] * 8), "2%%%:%%%::%%%%:%%%", "fe80::%%%%:%%%%:%%%%:%%%%"],
    ),
    ("account", ["", "", "card ", "Visa: ", "pay with "], _LONG_NUMBER_TEMPLATES),
    (
        "account",
        ["account ", "Konto: ", "card no. "],
        ["#" * 12, "#" * 13, "#" * 14, "#" * 18, "#" * 19],
    ),
    (
        "account",
        ["", "IBAN ", "IBAN: "],
        ["^^" + "#" * 20, "^^## #### #### #### #### ##", "^^##^^^^" + "#" * 14],
    ),
    (
        "local_phone",
        ["", "", "call ", "Tel. ", "phone: "],
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0## #### ####",
            "0###/#######",
        ],
    ),
    (
        "local_phone",
        ["call ", "Tel: ", "mobile ", "phone number is "],
        ["###-####", "#" * 10, "#" * 11, "### ### ###"],
    ),
    ("national_id", ["", "SSN ", "ssn: "], ["###-##-####"]),
    (
        "national_id",
        ["SSN ", "passport ", "tax id: ", "DNI ", "social security number "],
        ["#" * 9, "### ## ####", "^########", "^^######^", "########^"],
    ),
    (
        "secret",
        _PASSWORD_CUES,
        [*_DIGEST_TEMPLATES, "*" * 12, "*" * 24, "*" * 40, "~~~~~~##", "^~~~~~#!"],
    ),
    ("secret", _PASSWORD_CUES, ["%" * length for length in range(8, 48)]),
    (
        "secret",
        ["", "", "key "],
        ["AKIA" + "&" * 16, "AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32],
    ),
    ("secret", ["Bearer ", "token ", "secret key is "], [*_DIGEST_TEMPLATES, "*" * 32]),
    (
        None,
        ["order ", "tracking number ", "serial: ", "invoice "],
        [*_LONG_NUMBER_TEMPLATES, "###-###-####", "###-##-####"],
    ),
    (
        None,
        ["", "item ", "SKU: "],
        [
            "#" * 7,
            "#" * 8,
            "#" * 9,
            "#" * 10,
            "#" * 12,
            "#" * 13,
            "^^######",
            "###-####",
        ],
    ),
    (None, ["", "ISBN ", "ISBN: "], ["978-#-##-######-#", "978##########"]),
    (
        None,
        ["", "on ", "Date: "],
        [
            "20##-0#-1#",
            "19##-1#-2#",
            "2#.0#.20##",
            "1#/0#/19##",
            "19##-20##",
            "20## 20##",
        ],
    ),
    (
        None,
        ["", "at ", "time="],
        ["1#:##:##", "0#:##:##.###", "20##-0#-2#T1#:##:##Z", "20##-0#-1# 1#:##"],
    ),
    (
        None,
        ["", "about ", "total: "],
        ["## ###", "##.##", "###.###.###", "## ### ###", "###-###", "0." + "#" * 15],
    ),
    (
        None,
        ["", "commit ", "sha256: ", "checksum="],
        [*_DIGEST_TEMPLATES, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"],
    ),
    (
        None,
        ["Note: ", "name=", 'class="', "mode = "],
        ["~" * 6, "^" + "~" * 9, "~~~~_~~~~~", "~~~~~#", "~" * 14 + "."],
    ),
    (
        None,
        ["", "see "],
        ["https://~~~~~~.~~~/~~~~/####", "~~~~~-~~~~~~-~~~-20##", "~~~/~~~~/~~~~~_v#"],
    ),
    (None, [""], ["ASIA" + "^" * 12]),
]


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` (text, expected spans) pairs, each with one value inserted into a passage at a word boundary."""
    rng = random.Random(seed)
    for _ in range(count):
        kind, cues, templates = rng.choice(EXAMPLE_TEMPLATES)
        value = "".join(
            rng.choice(_PLACEHOLDER_CHARSETS.get(char, char))
            for char in rng.choice(templates)
        )
        cue = rng.choice(cues)
        if rng.random() < 0.1 and value.isalnum():
            cue, value = cue.upper(), value.upper()
        words = rng.choice(passages or [""]).split(" ")
        insert_index = rng.randint(0, len(words))
        prefix = " ".join([*words[:insert_index], cue])
        suffix = cue[-1] if cue.endswith(("'", '"')) else rng.choice(["", "", ",", ";"])
        text = " ".join([prefix + value + suffix, *words[insert_index:]])
        yield text, [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
