"""Best documents for each search item, by descending trees of impact maxima.

The terms of all items and a range of documents span a grid; a cell holds what
a term adds to a document's score before its weight.  Each grid is stored as a
compressed quadtree whose every node keeps the highest value below it.  An item is
one row of the grid for each of its terms.  Its rows descend together, each step
halving a range of documents, and the ranges with the highest possible score go
first; those that can't reach the item's ten best so far are never opened.

Scores are whole numbers: a term's weight comes from how few documents hold it, and
its value in a document from how often it occurs there and the document's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.llm.texts import hash_runs, joined_bytes, stored, text_slices

TOP = 10
#: Documents of one grid.
RANGE = 4096
#: Items searched in one pass over the grids, about.
ITEMS = 10_000
#: Document ranges opened at once.
OPENED = 128

#: White space in place of everything in ASCII but letters and digits.
_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def _term_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the text of each."""
    data, bounds = joined_bytes(texts)
    starts, hashes = hash_runs(np.frombuffer(data.translate(_TERMS), np.uint8))
    return hashes, np.searchsorted(bounds, starts, "right") - 1


_GRIDS = "docs binary, lengths binary, terms binary, places binary, uses binary, n_docs bigint, n_terms bigint"


def _occurrences(asked: np.ndarray):
    """Sorted hashes of the asked terms -> a row for each range of documents with where they occur."""
    common = np.zeros(1 << 16, bool)
    common[asked & np.uint64(0xFFFF)] = True

    def row(parts: list[tuple]) -> pa.RecordBatch:
        docs, lengths, terms, places, uses = (np.concatenate(x) for x in zip(*parts, strict=True))
        values = [docs, lengths, terms.astype(np.int32), places.astype(np.int32), uses.astype(np.int64)]
        return pa.RecordBatch.from_arrays([*(pa.array([x.tobytes()], pa.binary()) for x in values), pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])], [c.split()[0] for c in _GRIDS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, count = [], 0
        for batch in text_slices(batches, "text"):
            for at in range(0, batch.num_rows, RANGE):
                part = batch.slice(at, RANGE)
                if count + part.num_rows > RANGE:
                    yield row(parts)
                    parts, count = [], 0
                hashes, owner = _term_hashes(part.column("text").to_pylist())
                lengths = np.bincount(owner, minlength=part.num_rows)
                use = common[hashes & np.uint64(0xFFFF)]
                hashes, owner = hashes[use], owner[use]
                term = np.minimum(np.searchsorted(asked, hashes), len(asked) - 1)
                hit = asked[term] == hashes
                cells, uses = np.unique(owner[hit] * len(asked) + term[hit], return_counts=True)
                parts.append((part.column("doc").to_numpy(), lengths, cells % len(asked), cells // len(asked) + count, uses))
                count += part.num_rows
        if parts:
            yield row(parts)

    return run


class Treap:
    """A sparse grid of positive whole numbers as a quadtree with the maximum of every node."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        """One entry for each filled cell, none twice."""
        self.height = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
        code = np.zeros(len(rows), np.int64)
        for k in range(self.height):
            code |= (columns.astype(np.int64) >> k & 1) << 2 * k | (rows.astype(np.int64) >> k & 1) << (2 * k + 1)
        order = np.argsort(code)
        code, peaks = code[order], values[order]
        levels = [(np.zeros(len(code), np.uint8), peaks)]
        for _ in range(self.height):
            parent, child = code >> 2, code & 3
            firsts = np.flatnonzero(np.diff(parent, prepend=-1))
            levels.append((np.bitwise_or.reduceat((1 << child).astype(np.uint8), firsts), np.maximum.reduceat(levels[-1][1], firsts)))
            code = parent[firsts]
        levels.reverse()
        #: Which of its four children each node has, from the root down, and its maximum.
        self.children, self.peaks = (np.concatenate(x) for x in zip(*levels, strict=True))
        #: Children follow in the order of their parents, so a node's first one is found by counting.
        self.first_child = np.cumsum(_CHILDREN[self.children]) - _CHILDREN[self.children] + 1

    def open(self, nodes: np.ndarray, quadrant: np.ndarray) -> np.ndarray:
        """The given child of each node, or -1; also for nodes that are -1."""
        there = self.children[nodes]
        found = self.first_child[nodes] + _CHILDREN[there & ((1 << quadrant) - 1).astype(np.uint8)]
        return np.where((nodes >= 0) & (there >> quadrant.astype(np.uint8) & 1 > 0), found, -1)


_CHILDREN = np.array([bin(x).count("1") for x in range(16)])


def search(treap: Treap, rows: np.ndarray, weights: np.ndarray, docs: np.ndarray, best: list[tuple[int, int]], top: int = TOP) -> list[tuple[int, int]]:
    """Update an item's ``best`` (negative score and id, sorted) with the documents of one grid.

    ``rows`` and ``weights`` belong to the item's terms; ``docs`` has the id of each column in ascending order.
    """
    start = np.zeros((1, len(rows)), np.int64)
    ranges, levels, nodes, bounds = np.zeros(1, np.int64), np.zeros(1, np.int64), start, (weights * treap.peaks[0]).sum(keepdims=True)
    while len(ranges):
        if len(best) == top:  # equal scores still count for lower ids
            least, last = -best[-1][0], best[-1][1]
            lowest = docs[np.minimum(ranges << (treap.height - levels), len(docs) - 1)]
            open_ = (bounds > least) | (bounds == least) & (lowest < last)
            ranges, levels, nodes, bounds = ranges[open_], levels[open_], nodes[open_], bounds[open_]
        if len(ranges) > OPENED:
            order = np.argpartition(-bounds, OPENED)
            now, later = order[:OPENED], order[OPENED:]
        else:
            now, later = np.arange(len(ranges)), np.zeros(0, np.int64)
        halves, depth = ranges[now], levels[now]
        upper = rows >> (treap.height - depth - 1)[:, None] & 1
        new = [(halves * 2 + side, depth + 1, treap.open(nodes[now], upper * 2 + side)) for side in (0, 1)]
        halves, depth, opened = (np.concatenate(x) for x in zip(*new, strict=True))
        scores = (np.where(opened >= 0, treap.peaks[opened], 0) * weights).sum(axis=1)
        done = (depth == treap.height) & (scores > 0)
        if done.any():
            best = sorted([*best, *zip((-scores[done]).tolist(), docs[halves[done]].tolist(), strict=True)])[:top]
        more = (depth < treap.height) & (scores > 0)
        ranges, levels, nodes, bounds = (np.concatenate([old[later], x[more]]) for old, x in ((ranges, halves), (levels, depth), (nodes, opened), (bounds, scores)))
    return best


def _ranked(items: dict[int, np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    """Grids -> the best documents of a task for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {i: [] for i in items}
        for batch in batches:
            for grid in batch.to_pylist():
                docs, lengths, uses = (np.frombuffer(grid[c], np.int64) for c in ("docs", "lengths", "uses"))
                terms, places = (np.frombuffer(grid[c], np.int32) for c in ("terms", "places"))
                if not len(terms):
                    continue
                order = np.argsort(docs, kind="stable")
                column = np.empty_like(order)
                column[order] = np.arange(len(order))
                middle = 10 + 90 * lengths * n_docs // n_terms
                treap = Treap(terms, column[places], 1_000_000_000 * uses // (1000 * uses + 8 * middle[places]))
                for item, rows in items.items():
                    best[item] = search(treap, rows, weights[rows], docs[order], best[item], top)
        found = [(item, doc, -score) for item, hits in best.items() for score, doc in hits]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)] if found else [pa.array([], pa.int64())] * 3, ["item", "doc", "score"])

    return run


def _search_all(documents: DataFrame, items: dict[int, np.ndarray], top: int) -> DataFrame:
    """The best documents of each task, for items given by the hashes of their terms."""
    spark = documents.sparkSession
    asked = np.unique(np.concatenate([*items.values(), np.zeros(1, np.uint64)]))
    grids = stored(documents.mapInArrow(_occurrences(asked), _GRIDS), "treap_search/grids")
    sums = grids.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = sums[0] or 0, sums[1] or 1

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(asked), np.int64)
        for batch in batches:
            for terms in batch.column("terms"):
                held += np.bincount(np.frombuffer(terms.as_buffer(), np.int32), minlength=len(held))
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["term", "n"])

    counted = grids.select("terms").mapInArrow(holders, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    weights = np.zeros(len(asked), np.int64)
    for r in counted.collect():  # a row for each asked term
        weights[r["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["n"] + 1)))
    rows = {i: np.searchsorted(asked, terms) for i, terms in items.items()}
    return grids.mapInArrow(_ranked(rows, weights, n_docs, n_terms, top), "item bigint, doc bigint, score bigint")


def rank_documents(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest score for each item: item, ``rank``, document, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are
    lower-cased.  Equal scores are ranked by id.  Null and empty texts have no terms, so
    they find nothing and are never found; neither are documents without an id.  Rows that
    repeat an item's id are one item with all their terms; rows that repeat a document's
    id are ranked one by one.  Items are searched ``ITEMS`` at a time.
    """
    docs = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).cast("string").alias("text")).where("doc IS NOT NULL")
    asked = items.select(F.col(item_column).cast("bigint").alias("item"), F.col(item_text_column).cast("string").alias("text")).where("item IS NOT NULL AND text != ''")
    parts = max(1, math.ceil(asked.count() / ITEMS))
    found = None
    for part in range(parts):
        terms: dict[int, np.ndarray] = {}
        for r in asked.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect():
            terms[r["item"]] = np.union1d(terms.get(r["item"], np.zeros(0, np.uint64)), _term_hashes([r["text"]])[0])
        here = _search_all(docs, {i: t for i, t in terms.items() if len(t)}, top)
        found = here if found is None else found.unionByName(here)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), "doc"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select(F.col("item").alias(item_column), "rank", F.col("doc").alias(id_column), "score")
