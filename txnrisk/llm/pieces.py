"""Regex pre-tokenization with the same Unicode character classes as the tokenizer libraries."""

from __future__ import annotations

from collections.abc import Callable

import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split


def make_pre_tokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that finds all matches of ``pattern`` in a text.

    The ``regex`` module is fast, but may recognise letters that are newer than the tokenizer libraries'
    Unicode tables. Python's own, older tables classify those as unprintable, so texts containing them fall
    back to the ``tokenizers`` regex engine.
    """
    find_all = regex.compile(pattern).findall
    split = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str

    def pre_tokenize(text: str) -> list[str]:
        if text.isascii() or text.replace("\n", "").isprintable():
            return find_all(text)
        return [piece for piece, _ in split(text)]

    return pre_tokenize
