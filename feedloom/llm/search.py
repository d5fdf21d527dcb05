"""Ranking all documents for each of a set of queries by the words they share.

Most of a document plays no part in a ranking: only the queries' own terms and the document's length
do. Documents are restricted to those terms once; documents that are then alike form a class, which
is scored once for all its members.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from feedloom.llm.storage import prepared, stored

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Terms times queries that one pass over the documents handles.
MOST_CELLS = 4_000_000
RANKED = "item_id long, rank int, doc_id long, score long"
NO_ID = (1 << 63) - 1


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def query_blocks(items: DataFrame) -> Iterator[tuple[list[int | None], np.ndarray, dict[bytes, int]]]:
    """Ids, presence (term by query) and numbered terms of as many queries as ``MOST_CELLS`` allows at a time."""
    ids, found, vocabulary = [], [], {}
    for item_id, text in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        own = set(terms(text))
        if ids and len(own | vocabulary.keys()) * (len(ids) + 1) > MOST_CELLS:
            yield ids, presence(found, len(vocabulary)), vocabulary
            ids, found, vocabulary = [], [], {}
        ids.append(item_id)
        found.append([vocabulary.setdefault(term, len(vocabulary)) for term in sorted(own)])
    if vocabulary:
        yield ids, presence(found, len(vocabulary)), vocabulary


def presence(found: list[list[int]], n_terms: int) -> np.ndarray:
    held = np.zeros((n_terms, len(found)), np.int64)
    for query, numbers in enumerate(found):
        held[numbers, query] = 1
    return held


def bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms) and bag: (term, count) pairs of the vocabulary as 32-bit integers, by term."""

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                every = terms(text)
                if every:
                    counts = Counter(filter(None.__ne__, map(vocabulary.get, every)))
                    rows.append((doc_id, len(every), np.array(sorted(counts.items()), "<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "n", "bag"])

    columns = [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text")]
    return docs.select(*columns).mapInArrow(restrict, "doc_id long, n long, bag binary")


def pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of all entries in a column of bags."""
    rows = column.to_pylist()
    entries = np.frombuffer(b"".join(rows), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(rows)), [len(row) // 8 for row in rows]), entries[:, 0], entries[:, 1]


def statistics(bagged: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            total[:n_terms] += np.bincount(pairs(batch.column("bag"))[1], minlength=n_terms)
            total[n_terms:] += batch.num_rows, int(np.sum(batch.column("n").to_numpy()))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["number", "total"])

    sums = bagged.select("n", "bag").mapInArrow(count, "number long, total long").groupBy("number").agg(F.sum("total").alias("total"))
    found = np.zeros(n_terms + 2, np.int64)
    for number, total in sums.collect():
        found[number] = total
    return int(found[-2]), int(found[-1]), found[:-2]


def classes(bagged: DataFrame, n_docs: int, n_words: int, top: int) -> DataFrame:
    """Documents of equal bag and length norm ``m`` together, with the ``top`` smallest of their ids.

    No query can rank more than ``top`` members. The hash spreads and sorts the rows; the bags
    themselves decide whether documents are alike. Every task cuts its members before they move.
    """
    share = f"(50 * cast(n as decimal(19,0)) * cast({n_docs} as decimal(19,0))) div cast({n_words} as decimal(19,0))"
    keyed = bagged.where("length(bag) > 0").select(F.expr(f"50 + {share}").cast("long").alias("m"), "bag", "doc_id")
    keyed = keyed.withColumn("hash", F.xxhash64("m", "bag"))
    place = F.row_number().over(Window.partitionBy("hash", "m", "bag").orderBy("doc_id"))
    first = keyed.withColumn("place", place).where(F.col("place") <= top)
    return first.groupBy("hash", "m", "bag").agg(F.array_sort(F.collect_list("doc_id")).alias("members")).drop("hash")


def best_classes(alike: DataFrame, weights: np.ndarray, top: int) -> DataFrame:
    """The ``top`` best classes of every task for each query: query, score, members.

    A task keeps ``top`` scores per query and the ids of the classes behind them, whatever it reads.
    """
    n_terms, n_queries = weights.shape
    # Below this many terms all sums stay under 2 ** 53, where doubles are exact.
    exact = weights.astype(np.float64) if n_terms < 300_000 else weights
    step = max(1, MOST_CELLS // n_terms)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = np.zeros((0, n_queries), np.int64)
        firsts, places, kept, n_read = scores, scores, {}, 0
        for whole in batches:
            for batch in (whole.slice(i, step) for i in range(0, whole.num_rows, step)):
                row, term, count = pairs(batch.column("bag"))
                norm = batch.column("m").to_numpy()[row]
                parts = np.zeros((batch.num_rows, n_terms), exact.dtype)
                parts[row, term] = 1_000_000_000 * count // (1000 * count + 20 * norm)
                members = batch.column("members").to_pylist()
                new = [(parts @ exact).astype(np.int64), np.array([m[0] for m in members])[:, None],
                       n_read + np.arange(len(members))[:, None]]
                scores, firsts, places = (np.concatenate([old, np.broadcast_to(more, new[0].shape)])
                                          for old, more in zip((scores, firsts, places), new))
                order = np.lexsort((firsts, -scores), axis=0)[:top]
                scores, firsts, places = (np.take_along_axis(a, order, 0) for a in (scores, firsts, places))
                kept = {at: kept[at] if at < n_read else members[at - n_read] for at in np.unique(places).tolist()}
                n_read += len(members)
        at, query = np.nonzero(scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(scores[at, query]), pa.array([kept[i] for i in places[at, query].tolist()], pa.list_(pa.int64()))],
            ["query", "score", "members"])

    return alike.mapInArrow(score, "query long, score long, members array<long>")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """Each item's ``top`` highest-scoring documents with a score above 0: item_id, rank, doc_id, score.

    With N documents that have a term, L terms in all, n in a document and df documents that hold a
    term, a term weighs w = floor(1000 ln((2N + 2) / (2 df + 1))). A document's norm m is 50 plus the
    whole part of 50 n N / L. Its score is the sum over an item's terms, each once, of w times the whole
    part of 10^9 tf / (1000 tf + 20 m). Equal scores rank by ascending doc_id, null ids last.

    Null and empty texts have no terms. Repeated rows rank each; so do repeated items. Empty tables
    give no rows. Other columns are ignored. Items are taken in blocks, each of which reads the
    documents once.
    """
    spark = prepared(docs.sparkSession)
    results = []
    for ids, held, vocabulary in query_blocks(items):
        bagged = stored(bags(docs, vocabulary), "bags")
        n_docs, n_words, holders = statistics(bagged, len(vocabulary))
        if not n_docs:
            break
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()])
        best = best_classes(classes(bagged, n_docs, n_words, top), held * weights[:, None], top)
        order = [F.desc("score"), F.col("members")[0]]
        cut = best.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("place") <= top)
        each = cut.select("query", "score", F.explode("members").alias("doc_id"))
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        names = F.array(*[F.lit(i).cast("long") for i in ids])
        results.append(each.withColumn("rank", rank).where(F.col("rank") <= top).select(
            names[F.col("query").cast("int")].alias("item_id"), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    whole = spark.createDataFrame([], RANKED)
    for result in results:
        whole = whole.unionAll(result)
    return whole
