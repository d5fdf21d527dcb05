"""Words and structure of whole texts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, functions as F

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_words(text: str | None) -> list[bytes]:
    """The text's words; ``bytes.split`` parts at ASCII white space and at nothing else."""
    return text.encode().split() if text else []


def n_words(text: Column) -> Column:
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(size))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total = end = 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            total += at + size - max(at, end)
            end = at + size
    return total


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def structure(text: str | None) -> dict[str, int]:
    """Counts that describe how a text is built, for rules and classifiers; a null text is empty."""
    text = text or ""
    words = split_words(text)
    joined = b"".join(words)
    return {
        "n_words": len(words),
        "word_chars": len(joined.decode()),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeated_words(words),
        "n_capitals": len(joined) - len(joined.translate(None, CAPITALS)),
    }
