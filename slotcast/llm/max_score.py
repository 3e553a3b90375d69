"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood 1995).

Vectors are sparse: ``terms`` with integer ``weights``, which may be negative. Each shard builds
posting lists and walks its entries in windows of ascending id. A term's bound is the most that it
can add to a score. The terms whose bounds together can't beat the k-th best score so far are
non-essential: only the other terms' postings are traversed, and theirs are probed for an entry
only as long as it can still win.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from slotcast.errors import ConfigurationError
from slotcast.frames import require_columns, select
from slotcast.llm.batches import from_lists, owners
from slotcast.llm.shards import best_entries, finite_vectors, search_shards, shard_count

# Scores beyond this, or below its negative, are reported as that.
MAX_SCORE = 2**63 - 1

# The first window only has to raise the threshold; each later one is this much larger.
_FIRST_WINDOW = 256
_WINDOW_GROWTH = 32


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Turn each ``embedding`` into ``terms``, its positions, and ``weights`` of floor(scale * x).

    Rows are left out if the id or the vector is null, or a component null or not finite. A weight
    that doesn't fit in 64 bits becomes the nearest that does.
    """
    return select(
        finite_vectors(vectors),
        "vec_id",
        terms="transform(embedding, (x, position) -> position)",
        weights=f"transform(embedding, x -> floor({scale} * x))",
    )


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int, shard_rows: int = 32_768
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best inner products.

    Both tables have ``vec_id``, ``terms`` and ``weights``. Every vector but the one with the
    query's own id is a candidate, so one that shares no term, such as an empty one, competes with
    a score of 0. Ties go to the smaller id. A term given twice adds up, and an id given twice
    counts once, with its best score.

    Scores are exact up to ``MAX_SCORE``. Rows take no part if they hold a null or if their two
    lists differ in length. Other columns are ignored, and an empty table gives no rows.
    """
    if min(k, shard_rows) < 1:
        raise ConfigurationError("k and shard_rows must be positive.")
    entries = _usable(vectors)
    shards = shard_count(vectors.sparkSession, entries.count(), shard_rows)
    return search_shards(
        entries.withColumn("shard", pmod(xxhash64("vec_id"), lit(shards))),
        _usable(queries).withColumn(
            "shard", explode(sequence(lit(0), lit(shards - 1)))
        ),
        shards,
        partial(_open_shard, k=k),
        "long",
        k,
    )


class Postings(NamedTuple):
    """The entries that hold a term, by their ascending place in the shard, and their weights."""

    places: np.ndarray
    weights: np.ndarray


class InvertedIndex:
    """One shard's posting lists. ``ids`` must ascend."""

    def __init__(
        self,
        ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        places = owners(offsets)[order]
        is_new = np.ones(len(terms), bool)
        is_new[1:] = (terms[1:] != terms[:-1]) | (places[1:] != places[:-1])
        weights = np.add.reduceat(weights[order], np.flatnonzero(is_new))

        self.ids = ids
        self.terms, starts = np.unique(terms[is_new], return_index=True)
        self.extremes = np.stack(
            [f.reduceat(weights, starts) for f in (np.minimum, np.maximum)]
        )
        lists = (np.split(values, starts[1:]) for values in (places[is_new], weights))
        self.postings = list(map(Postings, *lists))
        self.postings_read = 0

    def search(
        self, own_id: int, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the shard's ``k`` best entries, other than ``own_id``."""
        present = np.isin(terms, self.terms)
        lists, weights = self.terms.searchsorted(terms[present]), weights[present]
        extremes = self.extremes[:, lists]
        if np.abs(extremes * weights.astype(float)).sum() > MAX_SCORE / 2:
            # Sums might overflow on the way, so this query is scored in Python's integers.
            weights = weights.astype(object)
        bounds = (extremes * weights).max(axis=0, initial=0)
        order = np.argsort(bounds, kind="stable")
        query = [(self.postings[lists[i]], weights[i : i + 1]) for i in order]
        reach = np.cumsum(bounds[order])

        best_ids = np.zeros(0, np.int64)
        best_scores = np.zeros(0, np.int64)
        start, size = 0, _FIRST_WINDOW
        while start < len(self.ids):
            end = min(start + size, len(self.ids))
            # Later entries have larger ids, so they have to beat the threshold, not just tie it.
            threshold = (
                int(best_scores[-1]) if len(best_scores) == k else -MAX_SCORE - 1
            )
            places, scores = self._beating(threshold, query, reach, start, end)
            others = self.ids[places] != own_id
            best_ids, best_scores = best_entries(
                np.append(best_ids, self.ids[places[others]]),
                np.append(best_scores, scores[others]),
                k,
            )
            start, size = end, size * _WINDOW_GROWTH
        return best_ids, best_scores

    def _beating(
        self,
        threshold: int,
        query: list[tuple],
        reach: np.ndarray,
        start: int,
        end: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The places and scores of a window's entries that score above ``threshold``.

        ``query`` is ordered by bound, and ``reach[i]`` is the sum of the bounds up to ``i``.
        """
        first_essential = reach.searchsorted(threshold, "right")
        scores = np.zeros(end - start, reach.dtype)
        met = np.full(end - start, threshold < 0)
        for postings, weight in query[first_essential:]:
            first, last = postings.places.searchsorted((start, end))
            is_full = last - first == end - start
            holders = slice(None) if is_full else postings.places[first:last] - start
            scores[holders] += weight * postings.weights[first:last]
            met[holders] = True
            self.postings_read += last - first

        places = start + np.flatnonzero(met)
        scores = scores[met]
        for term in reversed(range(first_essential)):
            competitive = scores + reach[term] > threshold
            places = places[competitive]
            scores = scores[competitive]
            if not len(places):
                break
            postings, weight = query[term]
            scores += weight * self._probe(postings, places)
        scores = scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)
        return places[scores > threshold], scores[scores > threshold]

    def _probe(self, postings: Postings, places: np.ndarray) -> np.ndarray:
        """A term's weight at each of ``places``, or 0 where it is absent."""
        self.postings_read += len(places)
        if len(postings.places) == len(self.ids):
            return postings.weights[places]
        at = postings.places.searchsorted(places).clip(max=len(postings.places) - 1)
        return postings.weights[at] * (postings.places[at] == places)


def _usable(vectors: DataFrame) -> DataFrame:
    require_columns(vectors, ["vec_id", "terms", "weights"], "The vectors")
    lists = {name: f"CAST({name} AS ARRAY<LONG>)" for name in ("terms", "weights")}
    return select(vectors, vec_id="bigint(vec_id)", **lists).filter(
        """vec_id IS NOT NULL AND size(terms) = size(weights)
           AND forall(concat(terms, weights), value -> value IS NOT NULL)"""
    )


def _open_shard(entries: pa.StructArray, k: int):
    terms, offsets = from_lists(entries.field("terms"))
    weights, _ = from_lists(entries.field("weights"))
    index = InvertedIndex(entries.field("vec_id").to_numpy(), terms, weights, offsets)

    def search(query: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
        lists = (query[name].values.to_numpy() for name in ("terms", "weights"))
        return index.search(query["vec_id"].as_py(), *lists, k)

    return lambda queries: list(map(search, queries))
