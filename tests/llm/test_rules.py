"""Quality rules: counts against brute force, and limits that follow each group. All texts are made up for the test."""

import random
import re
from collections import Counter

from feedloom.llm import rules

DOCS = "doc_id long, text string, lang string, source string, limits string, verdict string, counts string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(again))


def test_counts_match_brute_force(spark):
    draw = random.Random(7)
    texts = [None, "", "\n \n", "a b c a b c a", "x\r\nx\nx\n y", "É# & é <|>"]
    texts += ["".join(draw.choice(["a ", "b ", "c\n", "Dé\t", "# ", "\x85", " "]) for _ in range(draw.randrange(120))) for _ in range(150)]
    docs = spark.createDataFrame([(i, text, None, "s", "l", "v", "c") for i, text in enumerate(texts)], DOCS)
    found = rules.judged(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        v, expected = row.verdict, counts(texts[row.doc_id])
        assert (v.n_words, v.word_chars, v.n_symbols, v.n_dup_lines, v.n_repeat_words) == expected
        assert v.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert (row.limits, row.counts) == ("l", "c") and not (v.base_failed and v.kept)


def test_limits_follow_each_group(spark):
    draw = random.Random(3)

    def text(share):
        return " ".join("&" if draw.random() < share else f"w{draw.randrange(9999)}" for _ in range(200))

    # Prose has no symbols, code up to one in two words; texts of symbols alone are junk in both.
    rows = [(i, text(0), "en", "prose") for i in range(300)] + [(300 + i, text(i / 600), "en", "code") for i in range(300)]
    rows += [(1000, text(0.4), "en", "prose"), (1001, text(0.4), "en", "code"), (1002, "### " * 20 + text(0.9), "en", "prose"),
             (1003, " ".join(f"{i}####" for i in range(200)), "en", "code")]
    docs = spark.createDataFrame([(*row, "l", "v", "c") for row in rows], DOCS)
    kept = rules.kept_by_rules(docs)
    assert kept.columns == docs.columns and kept.first().verdict == "v"
    assert {row.doc_id for row in kept.collect()} == {*range(600), 1001}
