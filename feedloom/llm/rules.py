"""Quality rules whose limits follow the texts of each language and source.

Fixed cut-offs suit one kind of text and fail others. Here each (language, source) group gets its own
limits from quantile sketches of its texts' measures: a limit lies above the group's ordinary texts, which
end where its upper quantiles jump. Sketches merge, so a group of any size is read in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from feedloom.llm.storage import prepared, stored
from feedloom.llm.words import structure

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")

MEASURES = ("symbols", "capitals", "repeats", "lines")

# Upper quantiles at which a group's measures are read, from the median to the greatest value.
RANKS = [rank / 100 for rank in range(50, 101)]

# A text is ordinary if it lies above others by at most JUMP times their distance from the median, or LEAST_JUMP.
JUMP, LEAST_JUMP = 2.0, 0.05

# Texts that a group needs for its own limits to weigh as much as those of its language.
EVEN_WEIGHT = 100


def counted(text: Column) -> Column:
    """The text's ``structure`` as a struct column."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            yield pd.DataFrame([structure(text) for text in texts], columns=COUNTS)

    return count(text.cast("string"))


def measures(counts: str) -> dict[str, Column]:
    """Shares by which texts of any length can be compared; all are 0 for an empty text."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(f"{counts}.{part}"), F.col(f"{counts}.{whole}")), F.lit(0.0))
    return {"symbols": share("n_symbols", "n_words"), "capitals": share("n_capitals", "word_chars"),
            "repeats": share("n_repeat_words", "n_words"), "lines": share("n_dup_lines", "n_words") * 10}


def limit(sketch: Column) -> Column:
    """Where the ordinary values of a sketch end, going up from the median until a value jumps."""
    values = F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, RANKS)))
    room = lambda top: F.greatest(F.lit(LEAST_JUMP), JUMP * (top - values[0]))

    def climb(state: Column, value: Column) -> Column:
        near = state["near"] & (value - state["top"] <= room(state["top"]))
        return F.struct(F.when(near, value).otherwise(state["top"]).alias("top"), near.alias("near"))

    return F.aggregate(values, F.struct(values[0].alias("top"), F.lit(True).alias("near")), climb,
                       lambda state: state["top"] + room(state["top"]))


def group_limits(measured: DataFrame) -> DataFrame:
    """Upper limits of each measure for each (lang, source): one row per group.

    The fewer texts a group has, the more its limits lean on those of its language, and these on
    those of all texts.
    """
    sketches = [F.kll_sketch_agg_double(name).alias(name) for name in MEASURES]
    merged = [F.kll_merge_agg_double(name).alias(name) for name in MEASURES]
    groups = measured.groupBy("lang", "source").agg(*sketches, F.count("*").alias("n"))
    langs = groups.groupBy("lang").agg(*merged, F.sum("n").alias("n"))
    everything = langs.agg(F.struct(*merged)).scalar()
    rows = groups.alias("g").join(langs.alias("l"), F.expr("g.lang <=> l.lang")).withColumn("t", everything)

    def leaning(name: str) -> Column:
        found = limit(F.col(f"t.{name}"))
        for level in ("l", "g"):
            n = F.col(f"{level}.n")
            found = (n * limit(F.col(f"{level}.{name}")) + EVEN_WEIGHT * found) / (n + EVEN_WEIGHT)
        return found.alias(f"most_{name}")

    return rows.select("g.lang", "g.source", *map(leaning, MEASURES))


def judged(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``verdict`` to every document: its counts, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 50 words or more than half of its words in repeated
    three-word windows. The rest are kept if no measure passes its group's limit. Null and empty
    texts have no words and fail; a null language or source is a group of its own. ``columns`` (all by
    default) and repeated rows stay as they are; ``verdict`` replaces a column of that name. Texts are
    counted once, and the columns are stored with their counts.
    """
    prepared(docs.sparkSession)
    kept = [F.col(f"`{name}`") for name in columns or docs.columns if name != "verdict"]
    rows = stored(docs.select(F.struct(*kept).alias("row"), *[F.col(name).cast("string").alias(name) for name in ("lang", "source")],
                              counted(F.col("text")).alias("counts")), "counted")
    limits = group_limits(rows.select("lang", "source", *[c.alias(name) for name, c in measures("counts").items()]))
    same = F.expr("texts.lang <=> limits.lang AND texts.source <=> limits.source")
    failed = (F.col("counts.n_words") < 50) | (100 * F.col("counts.n_repeat_words") > 50 * F.col("counts.n_words"))
    within = [share <= F.col(f"most_{name}") for name, share in measures("counts").items()]
    verdict = F.struct("counts.*", failed.alias("base_failed"), (~failed & within[0] & within[1] & within[2] & within[3]).alias("kept"))
    return rows.alias("texts").join(limits.alias("limits"), same).select("row.*", verdict.alias("verdict"))


def kept_by_rules(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with the columns they came with."""
    whole = docs.select(F.struct("*").alias("document"), "lang", "source", "text")
    return judged(whole, ["document"]).where("verdict.kept").select("document.*")
