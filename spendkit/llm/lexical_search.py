"""Rank documents for queries by the words they share, with the best position algorithm.

A first pass writes, for every document, which query terms it holds and how
often; corpus statistics follow from these.  Then each task builds impact lists
over the documents it holds: per term, its documents by falling impact.  For a
query, the lists are read from the top.  Every document met is looked up in all
other lists at once, so its score is complete, and its places in them count as
seen.  A list's best position is the end of its unbroken run of seen places; no
document that is still unmet can score more than the impacts at the best
positions add up to.  Reading ends when that sum is below the k-th best score.
The best of all tasks are merged.

Queries are taken in blocks of ``QUERIES_AT_ONCE``, which bounds what tasks hold.

Defined cases: null texts and texts without a term match nothing and do not
count in the statistics; rows that share an id are ranked each by its own text;
repeated queries each get their result; equal scores go by document id, those
without one last; without documents or queries the result is empty.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendkit.workspace import materialize

BEST = 10
QUERIES_AT_ONCE = 1_000
#: How often a term counts, and how much a document's length does, in fixed-point steps.
IMPACT_SCALE = 1_000_000_000
LENGTH_SHARE = 75  # per cent
#: List entries read at first; each further reading doubles them.
FIRST_DEPTH = 16

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def terms(text: str | None) -> list[str]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return _TERM.findall(text.translate(_LOWER)) if text else []


def _postings(docs: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """For each document with a term: doc_id, n_terms, and the numbers and counts of the query terms in it."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                counts = Counter(words)
                known = [(numbers[w], counts[w]) for w in counts.keys() & numbers.keys()]
                lengths.append(len(words))
                found.append([k for k, _ in known])
                times.append([c for _, c in known])
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_terms", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_terms long, terms array<int>, times array<long>").where("n_terms > 0")


class ImpactLists:
    """Impacts of the terms of some documents, by term and by falling impact."""

    def __init__(self, n_docs: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        order = np.lexsort((-impact, term))
        self._doc, self._impact = doc[order], impact[order]
        self._ends = np.searchsorted(term[order], np.arange(n_terms + 1))
        self._n_docs = n_docs

    def best(self, weights: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold the k highest scores, and all that equal the k-th, with their scores."""
        spans = [(self._ends[t], self._ends[t + 1], w) for t, w in weights.items() if w > 0]
        lists = [(self._doc[a:b], self._impact[a:b] * w) for a, b, w in spans if b > a]
        if not lists:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        by_document = np.zeros((len(lists), self._n_docs), dtype=np.int64)
        for row, (docs, impacts) in zip(by_document, lists):
            row[docs] = impacts
        seen = np.zeros(self._n_docs, dtype=bool)
        scores = np.zeros(self._n_docs, dtype=np.int64)
        position, depth = [0] * len(lists), FIRST_DEPTH
        while True:
            met = np.unique(np.concatenate([docs[p : p + depth] for p, (docs, _) in zip(position, lists)]))
            fresh = met[~seen[met]]
            seen[fresh] = True
            scores[fresh] = by_document[:, fresh].sum(axis=0)
            bound = 0
            for i, (docs, impacts) in enumerate(lists):
                p = position[i]
                while p < len(docs):  # on to the first place not seen yet
                    unseen = np.flatnonzero(~seen[docs[p : p + depth]])
                    p += unseen[0] if len(unseen) else depth
                    if len(unseen):
                        break
                position[i] = p = min(p, len(docs))
                bound += int(impacts[p - 1]) if p < len(docs) else 0
            known = np.flatnonzero(seen)
            least = np.partition(scores[known], -k)[-k] if len(known) >= k else 0
            if bound < least or not bound:
                chosen = known[(scores[known] >= least) & (scores[known] > 0)]
                return chosen, scores[chosen]
            depth *= 2


def _ranked(postings: DataFrame, queries: list[dict[int, int]], n_terms: int, k: int) -> DataFrame:
    """(query, doc_id, score): the ``k`` best documents of each query, by position in ``queries``."""
    corpus = postings.agg(F.count("*").alias("documents"), F.sum("n_terms").alias("length")).first()
    holding = {r.term: r["count"] for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    n, length = corpus.documents, corpus.length or 1
    rarity = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in holding.items()}
    weights = [{t: times * rarity[t] for t, times in q.items() if t in rarity} for q in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            lists = batch.column("terms")
            doc = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
            times = batch.column("times").flatten().to_numpy()
            damping = 100 - LENGTH_SHARE + LENGTH_SHARE * batch.column("n_terms").to_numpy() * n // length
            impact = IMPACT_SCALE * times // (1000 * times + 8 * damping[doc])
            index = ImpactLists(len(batch), doc, lists.flatten().to_numpy(), impact, n_terms)
            by_id = pc.rank(batch.column("doc_id"), null_placement="at_end", tiebreaker="first").to_numpy()
            for number, q in enumerate(weights):
                found, scores = index.best(q, k)
                first = np.lexsort((by_id[found], -scores))[:k]
                found, scores = found[first], scores[first]
                if len(found):
                    columns = [pa.array(np.full(len(found), number)), batch.column("doc_id").take(pa.array(found)), pa.array(scores)]
                    yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    found = postings.mapInArrow(search, f"query long, doc_id {postings.schema['doc_id'].dataType.simpleString()}, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best of ``docs`` (doc_id, text) for every row of ``queries`` (item_id, text): item_id, rank, doc_id, score."""
    spark = docs.sparkSession
    numbered = materialize(queries.select("item_id", "text").withColumn("_query", F.monotonically_increasing_id()))
    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"
    results, after = [], -1
    while block := numbered.where(F.col("_query") > after).orderBy("_query").limit(QUERIES_AT_ONCE).collect():
        after = block[-1]["_query"]
        counts = [Counter(terms(q.text)) for q in block]
        numbers = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
        wanted = [{numbers[t]: times for t, times in c.items()} for c in counts]
        ranked = _ranked(materialize(_postings(docs, numbers)), wanted, len(numbers), k)
        names = spark.createDataFrame([(i, q["_query"]) for i, q in enumerate(block)], "query long, _query long")
        results.append(ranked.join(F.broadcast(names), "query").select("_query", "rank", "doc_id", "score"))
    if not results:
        return spark.createDataFrame([], schema)
    found = reduce(DataFrame.union, results)
    return found.join(numbered, "_query").select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def search_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
