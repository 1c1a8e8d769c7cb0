"""Regex rules and validators for detecting personal data, plus looser rules for labelling training text."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

Span = tuple[str, int, int]


class Rule(NamedTuple):
    """A regex ``pattern`` whose matches are validated by ``accept``. The cheap RE2 pattern ``cue`` prefilters texts."""

    kind: str
    cue: str
    pattern: str
    accept: Callable[[str], bool] = bool


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip_address(text: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


# A match that fails after consuming a run of characters also fails from every later offset in that run.
# (*SKIP) avoids those retries, which would take quadratic time on long runs.
BASE_RULES = (
    Rule("email", "@", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    Rule("ip", r"\.[0-9]+\.[0-9]", r"[0-9]++(*SKIP)(?:\.[0-9]+){3}", _is_ip_address),
    Rule("card", r"(?:[0-9][ -]?){14}", r"[0-9](?:[\x20-]?[0-9])+", _is_card),
    Rule("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)

# Too broad or too narrow to use as standalone detectors, but useful for labelling training data: numbers
# formatted like cards or national phone numbers, credential assignments, and cloud access key ids.
LABELLING_RULES = (
    *BASE_RULES,
    Rule(
        "secret",
        "[=:]",
        r"""(?i)(?:password|passwd|secret|token|api[_-]?key) ?[=:] ?["']?\K[A-Za-z0-9+/_-]{8,}""",
    ),
    Rule("secret", "A[KS]IA", r"\bA[KS]IA[A-Z0-9]{16}\b"),
    Rule("card", "[0-9]{4}", r"\b[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b"),
    Rule(
        "phone", "[0-9]{4}", r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b"
    ),
)


def find_rule_spans(texts: pa.Array, rules: Sequence[Rule]) -> list[list[Span]]:
    """Return each text's code point spans in rule order: the leftmost non-overlapping matches that pass validation."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for rule in rules:
        finditer = regex.compile(rule.pattern).finditer
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.cue)
        ).to_pylist():
            spans[row] += [
                (rule.kind, *match.span())
                for match in finditer(texts[row].as_py())
                if rule.accept(match[0])
            ]
    return spans
