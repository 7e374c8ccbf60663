"""Spark SQL expressions that generate candidate PII spans and extract their features.

All expressions operate on arrays within a single row, so there is no shuffle. Regex backtracking is
limited and offsets come from prefix sums, so runtime is roughly linear in the text length.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost matches of `pattern`, with `hint` as a cheap prefilter.

    If set, `check` is a SQL predicate on the matched `value` that alone accepts or rejects a span.
    """

    kind: str
    pattern: str
    hint: str = "[0-9]"
    check: str | None = None


def sql_let(name: str, value: str, body: str) -> str:
    """Build SQL that binds `value` to `name` within `body`, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, op_template: str) -> str:
    """Build SQL for an array prefix scan in log n steps, using an operator such as `{} + {}`."""
    steps = ", ".join(str(1 << bit) for bit in range(31))
    combined = f"if(k < step, own, {op_template.format('own', 'so_far[k - step]')})"
    return (
        f"aggregate(filter(array({steps}), step -> step < size({values})), {values}, "
        f"(so_far, step) -> transform(so_far, (own, k) -> {combined}))"
    )


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def _passes_luhn(value: str, min_digits: int) -> str:
    terms = (
        "transform(split(reverse(digits), ''), "
        "(digit, k) -> int(if(k % 2 = 0, digit, translate(digit, '0123456789', '0246813579'))))"
    )
    total = f"aggregate({terms}, 0, (total, term) -> total + term)"
    body = f"if(length(digits) BETWEEN {min_digits} AND 19, {total} % 10 = 0, false)"
    return sql_let("digits", _digits(value), body)


def _passes_mod_97(value: str) -> str:
    rearranged = f"split(replace(substr({value}, 5), ' ') || left({value}, 4), '')"
    step = "(rest, symbol) -> (rest * if(symbol < 'A', 10, 100) + int(conv(symbol, 36, 10))) % 97"
    has_iban_format = f"{value} RLIKE '^[A-Z][A-Z][0-9A-Z ]{{13,42}}$'"
    return f"if({has_iban_format}, aggregate({rearranged}, 0, {step}) = 1, false)"


_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"

GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        check="true",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        check=rf"value RLIKE r'^({_OCTET}\.){{3}}{_OCTET}$'",
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[ -]?[0-9])++", check=_passes_luhn("value", 16)
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=f"length({_digits('value')}) BETWEEN 8 AND 15",
    ),
    CandidateGenerator(
        "spelled_email",
        rf"(?<![\w.])[\w.]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++",
        hint=r"at[\])]|dot[\]) ]",
    ),
    CandidateGenerator(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        hint=":",
    ),
    CandidateGenerator(
        "other_card",
        r"(?<![0-9])[0-9]{4}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{4,5})(?![0-9])",
    ),
    CandidateGenerator(
        "local_phone", r"(?<![\w+(])(?:\(\d{2,5}\)|\d{2,5})(?:[ .-]\d{2,8}){1,4}(?!\w)"
    ),
    CandidateGenerator(
        "national_id", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|AKIA)[\w-]{8,}+", hint="[0-9]|AKIA"
    ),
)

# Keywords that tend to precede each type of span. The last group signals non-PII numbers and codes.
_CONTEXT_KEYWORDS = {
    "mail": "e-?mail|write|contact|reach|message",
    "network": "ip|address|host|client|from|login",
    "payment": "card|visa|amex|iban|account|bank|pay|transfer",
    "phone": "phone|tel|call|mobile|cell|fax|text|ring",
    "identity": "ssn|social|security|tax|passport|insurance",
    "secret": "password|passwd|pwd|token|secret|key|bearer|auth",
    "harmless": "order|invoice|isbn|commit|sha|checksum|version|serial|part|ticket|ref|build|id",
}

# Feature expressions for a candidate `span`: format features first, then context features.
FEATURES = {
    **{f"is_{g.kind}": f"span.kind = '{g.kind}'" for g in GENERATORS if not g.check},
    "length": "length(span.value)",
    "digits": "regexp_count(span.value, '[0-9]')",
    "capitals": "regexp_count(span.value, '[A-Z]')",
    "small_letters": "regexp_count(span.value, '[a-z]')",
    "groups": "regexp_count(span.value, '[0-9A-Za-z]+')",
    "class_changes": "regexp_count(span.value, '[0-9]+|[A-Z]+|[a-z]+') / length(span.value)",
    "first_group": "length(regexp_substr(span.value, '[0-9A-Za-z]+'))",
    "last_group": "length(regexp_substr(reverse(span.value), '[0-9A-Za-z]+'))",
    "first_character": "ascii(span.value)",
    "separator": "ascii(regexp_substr(span.value, '[^0-9A-Za-z]'))",
    "has_brackets": r"span.value RLIKE r'[\[(]'",
    "spells_dot": r"span.value RLIKE r'\bdot\b'",
    "is_hexadecimal": "span.value RLIKE '^[0-9a-f:-]++$'",
    "is_date": r"span.value RLIKE r'^(19|20)\d\d\D\d\d(\D\d\d|\d\d)$|^\d\d\D\d\d\D(19|20)\d\d$'",
    "has_key_prefix": "span.value RLIKE '^(AKIA|AIza|gh[pos]_|[sp]k[-_]|xox[bp]-)'",
    "passes_luhn": _passes_luhn("span.value", 13),
    "passes_mod_97": _passes_mod_97("span.value"),
    **{
        name: f"span.before RLIKE '(?<![a-z])({keywords})(?![a-z])'"
        for name, keywords in _CONTEXT_KEYWORDS.items()
    },
    "is_assigned": r"span.before RLIKE r'[=:] ?[\x22\x27]?$'",
    "is_amount": "span.before RLIKE '[$€£] ?$' OR span.after RLIKE '^ ?([$€£%]|eur|usd)'",
}


def candidates(text_col: str) -> str:
    """Build SQL for the array of all generators' spans in `text_col`. Spans may overlap.

    Each span has a `kind`, `start`, `end` and `value`, plus the context `before` and `after` it.
    Spans that pass a validation check are marked `certain`; those that fail one are dropped.
    """
    return f"concat({', '.join(_candidate_spans_sql(generator, text_col) for generator in GENERATORS)})"


def features_sql() -> str:
    """Build SQL for the `FEATURES` vector of a candidate named `span`."""
    return f"array({', '.join(f'coalesce(double({sql}), 0)' for sql in FEATURES.values())})"


def _candidate_spans_sql(generator: CandidateGenerator, text_col: str) -> str:
    pattern = f"r'{generator.pattern}'"
    span = f"""if({generator.check or "true"}, named_struct(
        'kind', '{generator.kind}', 'start', ends[i] - length(value), 'end', ends[i],
        'value', value, 'before', lower(right(gaps[i], 32)), 'after', lower(left(gaps[i + 1], 8)),
        'certain', {generator.check is not None}), NULL)"""
    spans = f"filter(transform(found, (value, i) -> {span}), span -> span IS NOT NULL)"
    widths = "transform(found, (value, i) -> length(gaps[i]) + length(value))"
    with_offsets = sql_let(
        "widths", widths, sql_let("ends", prefix_scan("widths", "{} + {}"), spans)
    )
    with_offsets = sql_let("gaps", f"split({text_col}, {pattern})", with_offsets)
    matches = f"regexp_extract_all({text_col}, {pattern}, 0)"
    prefiltered_matches = (
        f"if({text_col} RLIKE r'{generator.hint}', {matches}, array())"
    )
    return sql_let(
        "found", prefiltered_matches, f"if(size(found) = 0, array(), {with_offsets})"
    )
