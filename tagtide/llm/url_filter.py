"""Filter URLs with allowlists and blocklists, at a cost nearly independent of the number of rules.

An inverted index stores each rule under its rarest literal token: the one found in the fewest input
URLs. A URL's tokens are used to look up candidate rules, and only those rules' regular expressions
are evaluated.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.blocks import map_texts
from tagtide.llm.rows import or_empty

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 1_000_000

_TOKEN = "[A-Za-z0-9]+"
_ADDRESS = "([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A regex rule matched against the part of a URL after `://`, with the host lowercased.

    Every matching URL contains all of the rule's `tokens`. If several rules match, the highest
    `priority` applies: site rules over patterns, then the longest name, then allow over block.
    """

    name: str
    verdict: str
    expression: str
    tokens: tuple[str, ...]
    is_site: bool

    @property
    def priority(self) -> tuple:
        return self.is_site, len(self.name), self.verdict == ALLOW, self.name


def site_rule(verdict: str, host: str, path_prefix: str = "/") -> UrlRule:
    """Build a rule for URLs on a host or its subdomains whose path starts with `path_prefix`."""
    host = host.lower()
    regex = rf"\A(?:[^/?#]*\.)?{re.escape(host)}(?![^/?#]){re.escape(path_prefix)}"
    return UrlRule(
        host + path_prefix,
        verdict,
        regex,
        _required_tokens(f"^{host}^{path_prefix}*"),
        True,
    )


def pattern_rule(verdict: str, pattern: str, host_only: bool = False) -> UrlRule:
    """Build a case-insensitive rule that matches anywhere after `://`, or only in the host.

    In the pattern, `*` matches any sequence of characters, and `^` matches the start, the end, or
    one character that is not an ASCII letter or digit.
    """
    any_chars = "[^/?#]*?" if host_only else ".*?"
    wildcards = {"*": any_chars, "^": r"(?:\A|\Z|[^A-Za-z0-9])"}
    regex = "".join(wildcards.get(char) or re.escape(char) for char in pattern)
    if host_only:
        regex = rf"\A{any_chars}" + regex.replace(
            r"\Z|[^A-Za-z0-9]", "(?![^/?#])|[^A-Za-z0-9/?#]"
        )
    return UrlRule(
        pattern, verdict, f"(?ais){regex}", _required_tokens(f"*{pattern}*"), False
    )


def _required_tokens(pattern: str) -> tuple[str, ...]:
    """Return the whole tokens a matching URL must contain: those that no wildcard can extend."""
    whole_token_regex = rf"(?<![A-Za-z0-9*]){_TOKEN}(?![A-Za-z0-9*])"
    return tuple(token.lower() for token in re.findall(whole_token_regex, pattern))


# Hostname keywords that indicate gambling, adult content, online pharmacies, spam and advertising.
_BLOCKED_HOST_KEYWORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "escort",
    "pills",
    "viagra",
    "spam",
    "warez",
    "ads",
    "adserver",
)
# Pages without useful text: logins, shopping carts, session links and redirects.
_BLOCKED_URL_PATTERNS = (
    "/wp-admin/",
    "/wp-login.php",
    "^add-to-cart=",
    "^phpsessid=",
    "/redirect?*url=",
)

BLOCKLIST_RULES = (
    *(
        pattern_rule(BLOCK, f"^{keyword}^", host_only=True)
        for keyword in _BLOCKED_HOST_KEYWORDS
    ),
    *(pattern_rule(BLOCK, pattern) for pattern in _BLOCKED_URL_PATTERNS),
    pattern_rule(ALLOW, "^adult-education^", host_only=True),
)


class RuleIndex:
    """Indexes rules by their rarest token. Rules with no whole token are candidates for all URLs."""

    def __init__(self, rules: Sequence[UrlRule], url_counts: Mapping[str, int]) -> None:
        self.rules = sorted(rules, key=lambda rule: rule.priority, reverse=True)
        self.by_token: dict[str, list[int]] = defaultdict(list)
        self.compiled: dict[int, re.Pattern] = {}
        for rule_id, rule in enumerate(self.rules):
            rarest_token = min(
                rule.tokens, key=lambda token: url_counts.get(token, 0), default=""
            )
            self.by_token[rarest_token].append(rule_id)

    def candidates(self, url: str) -> list[int]:
        tokens = {"", *map(str.lower, re.findall(_TOKEN, url))}
        return sorted(
            rule_id for token in tokens for rule_id in self.by_token.get(token, ())
        )

    def match(self, url: str) -> UrlRule | None:
        for rule_id in self.candidates(url):
            if rule_id not in self.compiled:
                self.compiled[rule_id] = re.compile(self.rules[rule_id].expression)
            if self.compiled[rule_id].search(url):
                return self.rules[rule_id]
        return None


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = BLOCKLIST_RULES,
    default: str = ALLOW,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return the `host`, `path`, `verdict` and deciding site `rule` or `pattern` for each `url`.

    The host runs from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased, and the
    path from there to `?` or `#`. Both are empty if the URL is null or has no `://`. Unmatched URLs
    get the `default` verdict. Each row is evaluated independently and without truncation. Only
    counts of the rules' tokens are shuffled, so frequent hosts do not cause skew.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"there are more than {MAX_RULES} rules")
    normalised_url = _normalise_url(or_empty("url"))
    index = RuleIndex(rules, _count_urls_per_token(pages, normalised_url, rules))

    def apply_rules(urls: pa.Array) -> list[pa.Array]:
        rows = []
        for url in urls.to_pylist():
            rule = index.match(url)
            site = rule.name if rule and rule.is_site else None
            pattern = rule.name if rule and not rule.is_site else None
            verdict = rule.verdict if rule else default
            rows.append((*re.match(_ADDRESS, url).groups(), site, verdict, pattern))
        return [pa.array(column, pa.string()) for column in zip(*rows)]

    output_schema = (
        "host string, path string, rule string, verdict string, pattern string"
    )
    return map_texts(pages, normalised_url, lambda: apply_rules, output_schema, keep)


def _normalise_url(url: Column) -> Column:
    host, rest = (
        F.regexp_extract(url, "(?s)://([^/?#]*)(.*)", group) for group in (1, 2)
    )
    return F.concat(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase), rest
    )


def _count_urls_per_token(
    pages: DataFrame, url: Column, rules: Sequence[UrlRule]
) -> dict[str, int]:
    """Count the URLs that contain each rule token."""
    rule_tokens = pa.array(
        sorted({token for rule in rules for token in rule.tokens}), pa.string()
    )
    url_tokens = F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit(_TOKEN), 0))
    counts = (
        pages.select(F.explode(url_tokens).alias("token"))
        .join(
            F.broadcast(
                pages.sparkSession.createDataFrame(pa.table({"token": rule_tokens}))
            ),
            "token",
        )
        .groupBy("token")
        .count()
    )
    return dict(counts.collect())
