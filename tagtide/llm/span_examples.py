"""Synthetic labelled sentences for training the span classifier when a corpus has no labels.

Values are generated randomly from templates. In a template, `#` is a digit, `%` a digit from 2 to
9, `^` an uppercase letter, `~` a lowercase letter, `&` a hexadecimal digit, `!` an uppercase letter
or digit, and `?` any letter or digit.
"""

from __future__ import annotations

import random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

_ALPHABETS = {
    "#": digits,
    "%": digits[2:],
    "^": ascii_uppercase,
    "~": ascii_lowercase,
    "&": digits + "abcdef",
    "!": digits + ascii_uppercase,
    "?": digits + ascii_letters,
}

_CARD_TEMPLATES = [
    "37## ###### #####",
    "34#############",
    "36##-######-####",
    "4###.####.####.####",
    "4###############",
    "5### #### #### ####",
]

# PII examples as (kind, templates, prefixes). An empty prefix means the format needs no context.
_POSITIVE_TEMPLATES = (
    (
        "spelled_email",
        [
            "~~~~~ [at] ~~~~~ [dot] org",
            "~~~.~~~~(at)~~~~~~.com",
            "~~~~## at ~~~~~ dot net",
        ],
        ["", "write to ", "e-mail: ", "contact "],
    ),
    (
        "ipv6",
        [
            "2&&&:&&&:&&&&:&&:&&&&:&&&:&&&&:&&&&",
            "2&&&:&&&&::&&&:&&&&",
            "fe80::&&&&:&&&:&&&&:&&&&",
        ],
        ["", "login from ", "client address ", "ip="],
    ),
    ("other_card", _CARD_TEMPLATES, ["", "card number ", "paid by Amex ", "card: "]),
    (
        "local_phone",
        [
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "0% ## ## ## ##",
            "(0%#) #### ####",
        ],
        ["", "call ", "phone: ", "Tel. ", "my mobile is "],
    ),
    (
        "local_phone",
        ["%##-####", "0%## #######", "%## ### ###"],
        ["call ", "phone: ", "fax "],
    ),
    ("national_id", ["###-##-####"], ["", "SSN ", "social security number: "]),
    (
        "national_id",
        ["#########", "### ## ####"],
        ["SSN: ", "tax number ", "passport "],
    ),
    (
        "iban",
        [
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "NL## ^^^^ #### #### ##",
        ]
        + ["FR#########################"],
        ["", "IBAN ", "transfer to ", "account: "],
    ),
    (
        "secret",
        ["AKIA" + "!" * 16, "ghp_#" + "?" * 35, "sk-#" + "?" * 31, "AIza#" + "?" * 34],
        ["", "key: ", "use "],
    ),
    (
        "secret",
        [
            *("#" + "&" * n for n in (17, 31, 39)),
            "?" * 23 + "#",
            "^~~~~~####",
            "????#?????",
        ],
        [
            "password=",
            "password: ",
            'token = "',
            "api_key=",
            "Bearer ",
            "secret: ",
            "pwd is ",
        ],
    ),
)

# Hard negatives as (templates, prefixes): non-PII values that the candidate generators also match.
_NEGATIVE_TEMPLATES = (
    (
        ["20##-0%-1#", "1#.0%.19##", "19##-20##", "1#:%#:##", "0#:##:##:##"],
        ["", "on ", "from "],
    ),
    (
        ["%## ### ###", "%#.###.###", "###.##", "%#.####", "%# ###"],
        ["", "$", "a total of ", "€ "],
    ),
    (_CARD_TEMPLATES, ["", "tracking number ", "serial: "]),
    (
        ["%#-##", "%##-####", "%##-###", "## ## ##", "#### ####"],
        ["", "pages ", "scores: "],
    ),
    (
        ["%##.###.##.###", "%#.##.###.##", "978-#-##-######-#"],
        ["", "version ", "ISBN "],
    ),
    (
        [
            "#########",
            "################",
            "##############",
            "####-####-####-####",
            "^^##########",
        ]
        + ["^^## #### #### ####", "^^^-#####"],
        ["", "order ", "invoice no. ", "serial: ", "part ", "ticket #"],
    ),
    (
        [
            "#" + "&" * 39,
            "#" + "&" * 31,
            "#" + "&" * 11,
            "#&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
        ],
        ["", "commit ", "checksum: ", "sha=", 'id = "', "build "],
    ),
    (
        ["~~~~~~_v#", "^~~~~~20##", "~~~~#_~~~~_~~", "IMG_####", "~~~~~-##"],
        ["", "name=", "see "],
    ),
    (["~~~~~ at ~~~~~~.com or the dot "], ["", "more ", "it is "]),
)

# Filler words that surround the generated values.
_FILLER_WORDS = "the of and to in a is that it for was with as on be by this from are de la der und el"


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate `(text, spans)` examples, half containing PII and half hard negatives."""
    postprocessors = {
        "other_card": _with_luhn_digit,
        "iban": _with_check_digits,
        None: _invalidate_luhn,
    }
    rng, rows = random.Random(seed), []
    for i in range(n_examples):
        kind, templates, prefixes = (
            rng.choice(_POSITIVE_TEMPLATES)
            if i % 2
            else (None, *rng.choice(_NEGATIVE_TEMPLATES))
        )
        value = "".join(
            rng.choice(_ALPHABETS.get(char, char)) for char in rng.choice(templates)
        )
        value = postprocessors.get(kind, str)(value)
        left_filler, right_filler = (
            " ".join(rng.sample(_FILLER_WORDS.split(), 5)) for _ in range(2)
        )
        before = f"{left_filler} {rng.choice(prefixes)}"
        spans = [(kind, len(before), len(before) + len(value))] if kind else []
        rows.append(
            (f"{before}{value}{rng.choice(['', '.', ','])} {right_filler}", spans)
        )
    return spark.createDataFrame(rows, EXAMPLES_SCHEMA)


def _with_luhn_digit(number: str) -> str:
    """Replace the last digit with a valid Luhn check digit."""
    payload = [int(char) for char in reversed(number[:-1]) if char.isdigit()]
    total = sum(sum(divmod(2 * digit, 10)) for digit in payload[::2]) + sum(
        payload[1::2]
    )
    return f"{number[:-1]}{-total % 10}"


def _invalidate_luhn(value: str) -> str:
    """Break an accidentally valid Luhn checksum, so no valid card number is labelled negative."""
    return (
        f"{value[:-1]}{(int(value[-1]) + 1) % 10}"
        if value == _with_luhn_digit(value)
        else value
    )


def _with_check_digits(iban: str) -> str:
    rearranged = f"{iban[4:]}{iban[:2]}00".replace(" ", "")
    remainder = int("".join(str(int(char, 36)) for char in rearranged)) % 97
    return f"{iban[:2]}{98 - remainder:02}{iban[4:]}"
