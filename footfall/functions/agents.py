"""Classify user agents by browser, operating system and device type using ordered rules."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-facet fallback labels for when no rule matches, and the label for a missing user agent.
DEFAULT_LABELS = {"browser": "Other", "os": "Other", "device_type": "Desktop"}
UNKNOWN = "Unknown"

# Maximum number of rules compiled into a single pass over the user agents.
RULES_PER_BLOCK = 500

_LITERAL_PATTERN = re.compile(r"[^\\^$.|?*+()\[\]{}]+")

# Capture the model of Windows Phone, Apple, Android and BlackBerry devices. On Android, a locale may precede it.
_DEVICE_MODEL_PATTERNS = (
    r"Windows Phone[^)]*; ([^;)]+)\)",
    r"\((iPhone|iPad|iPod)",
    r"Android [\d.]+; (?:[a-z]{2}[-_][A-Za-z]{2}; )?(?!Mobile;|Tablet;)([^;)]+?)(?: Build/[^;)]*)?[;)]",
    r"(BlackBerry ?\d+|PlayBook)",
)


class AgentRule(NamedTuple):
    """A rule that assigns ``label`` to user agents containing a ``regex`` match. The first match per facet wins.

    If ``label`` is None, the first capture group of ``regex`` is used as the label.
    """

    facet: str
    regex: str
    label: str | None


@dataclass(frozen=True)
class _StreamedRules:
    """A large rule table, fetched one partition at a time on every iteration."""

    in_order: DataFrame

    def __iter__(self) -> Iterator[AgentRule]:
        return (AgentRule(*row) for row in self.in_order.toLocalIterator())


def read_rules(rule_table: DataFrame) -> Iterable[AgentRule]:
    """Return the rules ordered by ``rule_id``. Small tables are collected once; large ones are fetched lazily."""
    sorted_rules = rule_table.orderBy("rule_id").select(*AgentRule._fields)
    head_rows = sorted_rules.take(RULES_PER_BLOCK + 1)
    return (
        [AgentRule(*row) for row in head_rows]
        if len(head_rows) <= RULES_PER_BLOCK
        else _StreamedRules(sorted_rules)
    )


def batch_rules(rules: Iterable[AgentRule]) -> Iterator[list[AgentRule]]:
    """Yield the rules in order, in batches small enough for a single query plan."""
    rule_iter = iter(rules)
    while batch := list(islice(rule_iter, RULES_PER_BLOCK)):
        yield batch


def first_matching_label(
    user_agent: str, facet: str, rules: Iterable[AgentRule]
) -> Column:
    """Return the label of the first matching rule for ``facet``, or null if none matches."""
    agent_col = F.col(user_agent)
    label_expr = F.when(agent_col.isNull(), F.lit(None).cast("string"))
    for rule in rules:
        if rule.facet == facet:
            rule_label = (
                F.regexp_extract(agent_col, rule.regex, 1)
                if rule.label is None
                else rule.label
            )
            label_expr = label_expr.when(
                matches_pattern(rule.regex, agent_col), rule_label
            )
    return label_expr


def extract_device_model(user_agent: str) -> Column:
    """Extract the phone or tablet model from a user agent, or return null if there is none."""
    return F.coalesce(
        *(
            F.nullif(F.regexp_extract(user_agent, pattern, 1), F.lit(""))
            for pattern in _DEVICE_MODEL_PATTERNS
        )
    )


def matches_pattern(regex: str, text: Column) -> Column:
    """Search for a pattern, using substring checks as a replacement or prefilter for the regex where possible.

    Most rules are literals joined by ``|`` and ``.*``. A substring check is much cheaper than a
    regex match, and most rules do not match a given user agent.
    """
    alternatives = [alternative.split(".*") for alternative in regex.split("|")]
    if not all(
        _LITERAL_PATTERN.fullmatch(substring)
        for substrings in alternatives
        for substring in substrings
    ):
        return _regex_search(regex, text)
    has_substrings = reduce(
        operator.or_,
        (
            reduce(operator.and_, map(text.contains, substrings))
            for substrings in alternatives
        ),
    )
    return (
        has_substrings & _regex_search(regex, text) if ".*" in regex else has_substrings
    )


def _regex_search(regex: str, text: Column) -> Column:
    """Search in UNIX_LINES mode so that ``.`` matches anything but a line feed, as in most other regex engines."""
    return text.rlike(f"(?d){regex}")
