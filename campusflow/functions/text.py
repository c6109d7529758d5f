"""Search-string tokenisation, run as an Arrow-batched pandas UDF.

Spark has no Unicode NFKC normalisation, which is needed so that full-width
and compatibility forms match their plain spelling; the UDF does only that
per-string work, and Spark does the exploding, grouping and counting.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# A token is a maximal run of Unicode letters and digits.
_TOKEN = regex.compile(r"[\p{L}\p{N}]+")
# A run of CJK unified ideographs, which a dictionary may cut into words.
_IDEOGRAPHS = regex.compile(r"\p{Unified_Ideograph}+")


def _segment(run: str, words: frozenset[str], longest: int) -> list[str]:
    """Cut a run of ideographs greedily from the left into the longest dictionary words."""
    out, i = [], 0
    while i < len(run):
        for size in range(min(longest, len(run) - i), 0, -1):
            piece = run[i : i + size]
            if size == 1 or piece in words:
                out.append(piece)
                i += size
                break
    return out


def tokenize(text: str | None, words: frozenset[str] = frozenset()) -> list[str]:
    """Distinct tokens of a search string, in first-seen order."""
    if text is None:
        return []
    norm = unicodedata.normalize("NFKC", text).lower()
    longest = max((len(w) for w in words), default=1)
    seen: dict[str, None] = {}
    for token in _TOKEN.findall(norm):
        if not words:
            seen.setdefault(token, None)
            continue
        pos = 0
        for m in _IDEOGRAPHS.finditer(token):
            if m.start() > pos:
                seen.setdefault(token[pos : m.start()], None)
            for piece in _segment(m.group(), words, longest):
                seen.setdefault(piece, None)
            pos = m.end()
        if pos < len(token):
            seen.setdefault(token[pos:], None)
    return list(seen)


def keyword_array(col: Column, dictionary: Iterable[str] | None = None) -> Column:
    """array<string> of the distinct keywords of each string (see ``tokenize``)."""
    words = frozenset(unicodedata.normalize("NFKC", w).lower() for w in (dictionary or ()))

    @F.pandas_udf(ArrayType(StringType()))
    def _keywords(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: tokenize(t if isinstance(t, str) else None, words))

    return _keywords(col)
