"""Near-duplicate documents: MinHash bands, exact confirmation, star components.

Documents are compared by their sets of distinct word shingles.  Universal
hash minima, cut into bands, propose pairs; the minima of both sides sort out
hopeless pairs; the full sets decide.  Documents joined by links form a group,
found by alternating large-star and small-star steps on the table of links.

Exact copies (equal sets) count as one node from the start.  Inside a band
bucket a node is first compared with the bucket's lowest and highest node only,
which connects most copies at a cost in proportion to the bucket.  Buckets that
still hold several components are then compared fully, inside tasks and in
blocks, and only links between components leave them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.texts import hash_words, mix, stored, text_slices
from fleetlife.session import checkpoint_root

#: 36 bands of 5 minima miss a pair of similarity 0.8 once in about 1.6 million.
BANDS, ROWS = 36, 5
#: Pairs whose minima agree less often than the threshold by this much are not
#: confirmed on the sets; at 180 minima that is more than 6 standard deviations.
SLACK = 0.2
#: Nodes of one bucket, and shingles of them, that one task compares with as many others.
BLOCK, BLOCK_SHINGLES = 4096, 1 << 20

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)
_ORDER = [np.uint64(x | 1) for x in _random.integers(1, 1 << 63, 64).tolist()]


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and each text's offset.

    A text with fewer than ``words`` words has its whole sequence as one
    shingle; a text without words has none.
    """
    hashes, offsets = hash_words(texts)
    found = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        n = b - a
        if not n:
            found.append(hashes[:0])
            continue
        width = min(words, n)
        sums = np.full(n - width + 1, width, np.uint64)
        for k in range(width):
            sums += hashes[a + k : b - width + 1 + k] * _ORDER[k % 64]
        found.append(np.unique(mix(sums)))
    return np.concatenate([hashes[:0], *found]), np.cumsum([0, *map(len, found)])


def minima(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The hash minima of every non-empty set, one row for each set."""
    keys = shingles >> np.uint64(32)
    out = np.empty((len(offsets) - 1, BANDS * ROWS), np.uint32)
    at = 0
    while at < len(out):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + 32768)) - 1)
        part, firsts = keys[offsets[at] : offsets[to]], offsets[at:to] - offsets[at]
        for k in range(BANDS * ROWS):
            values = part * _FACTORS[k]
            values += _SHIFTS[k]
            out[at:to, k] = np.minimum.reduceat(values, firsts) >> np.uint64(32)
        at = to
    return out


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets, offsets = shingle_sets(batch.column("text").to_pylist(), words)
            sizes = np.diff(offsets)
            full = sizes > 0
            firsts = offsets[:-1][full]
            low = minima(sets, np.append(firsts, offsets[-1])) if full.any() else np.empty((0, BANDS * ROWS), np.uint32)
            bands = low.reshape(len(low), BANDS, ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(low), BANDS)).copy()
            for k in range(ROWS):
                keys = mix(keys * _ORDER[k] + bands[:, :, k])
            prints = np.zeros((len(sizes), 2), np.uint64)
            if full.any():
                prints[full, 0] = np.add.reduceat(sets, firsts)
                prints[full, 1] = np.add.reduceat(mix(sets * _ORDER[7]), firsts)
            keys = keys & ~np.uint64(63) | np.arange(BANDS, dtype=np.uint64)  # the low bits name the band
            lists = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(prints[:, 0].view(np.int64)),
                    pa.array(prints[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(lists, keys.ravel().view(np.int64)),
                ],
                ["doc", "n", "print1", "print2", "bands"],
            )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets, offsets = shingle_sets(batch.column("text").to_pylist(), words)
            full = np.flatnonzero(np.diff(offsets))
            low = minima(sets, np.append(offsets[full], offsets[-1])) if len(full) else []
            shingles = pa.ListArray.from_arrays(offsets.astype(np.int32), sets.view(np.int64)).take(pa.array(full))
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(full)), shingles, pa.array([x.tobytes() for x in low], pa.binary())], ["node", "shingles", "minima"])

    return run


def _alike(least: float):
    """Keep pairs whose minima agree in at least this share of places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1) for c in ("minima_a", "minima_b"))
                yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))

    return run


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node reachable.

    Alternates large-star and small-star steps until every link points from a
    node to its component.  Only counts come back to the driver.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        after = small.where("u > v").distinct().checkpoint()
        heads = after.select("v").distinct()
        # A star forest: no node that is pointed at points on, and each node points once.
        settled = after.join(heads.withColumnRenamed("v", "u"), "u", "left_semi").isEmpty() and after.groupBy("u").count().where("count > 1").isEmpty()
        edges = after
        if settled:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(heads.select(F.col("v").alias("node"), F.col("v").alias("component")))


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    minima = {x: sets.select(F.col("node").alias(x), F.col("minima").alias(f"minima_{x}")) for x in "ab"}
    full = {x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab"}
    likely = pairs.join(minima["a"], "a").join(minima["b"], "b").mapInArrow(_alike(threshold - SLACK), "a bigint, b bigint").distinct()
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return likely.join(full["a"], "a").join(full["b"], "b").where(100 * both >= round(100 * threshold) * union).select("a", "b").distinct()


def _labelled(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)`` of all nodes; one without links is its own component."""
    return nodes.join(components(links), "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _mixed(shared: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bucket members with their component, and the buckets that hold several."""
    here = shared.join(labels, "node")
    ends = F.min("component").alias("c1"), F.max("component").alias("c2"), F.min("node").alias("low"), F.max("node").alias("high")
    return here, here.groupBy("bucket").agg(*ends, F.count("*").alias("members"), F.sum("n").alias("shingles")).where("c1 < c2")


def _with_one(shared: DataFrame, labels: DataFrame, end: str) -> DataFrame:
    """Pairs of each unconnected bucket member with the bucket's lowest or highest node."""
    here, mixed = _mixed(shared, labels)
    pairs = here.join(mixed.select("bucket", F.col(end).alias("other")), "bucket").where("node != other")
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _promising(least: float):
    """Of one bucket's nodes, those that may have a link to another component.

    A pair counts only in the first band in which it meets, so the many
    buckets that one group of copies shares don't each repeat the work.
    """

    def run(table: pa.Table) -> pa.Table:
        component = table.column("component").to_numpy()
        low = np.frombuffer(b"".join(table.column("minima").to_pylist()), np.uint32).reshape(-1, BANDS * ROWS)
        band, use = table.column("bucket")[0].as_py() & 63, np.zeros(len(low), bool)
        for i in range(len(low) - 1):
            rest = i + 1 + np.flatnonzero(component[i + 1 :] != component[i])
            same = low[rest] == low[i]
            near = same.mean(axis=1) >= least
            if near.any():
                first = same[near].reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)
                hits = rest[near][first == band]
                use[hits] = True
                use[i] |= len(hits) > 0
        return table.select(["bucket", "left", "right", "node", "component"]).filter(pa.array(use))

    return run


def _links_within(percent: int):
    """Links between components among the nodes of one bucket, by their full sets."""

    def run(table: pa.Table) -> pa.Table:
        nodes, component = table.column("node").to_numpy(), table.column("component").to_numpy().copy()
        shingles = table.column("shingles").combine_chunks()
        sizes = np.diff(shingles.offsets.to_numpy())
        _, values = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
        firsts, mark, found = np.cumsum(sizes) - sizes, np.zeros(values.max() + 1, np.int64), []
        for i in range(len(nodes)):
            own = values[firsts[i] : firsts[i] + sizes[i]]
            mark[own] = 1
            both = np.add.reduceat(mark[values], firsts)
            mark[own] = 0
            for j in np.flatnonzero(100 * both >= percent * (sizes + sizes[i] - both)):
                if component[i] != component[j]:
                    found.append((nodes[i], nodes[j]))
                    component[component == component[j]] = component[i]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    return run


def _remaining(shared: DataFrame, labels: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """All links between components that are still apart.

    Buckets are compared inside tasks, large ones in pairs of blocks, and only
    the links leave them.
    """
    here, mixed = _mixed(shared, labels)
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    placed = here.join(mixed.select("bucket", blocks.alias("blocks")), "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least("block", k).alias("left"), F.greatest("block", k).alias("right")))
    spread = placed.select("bucket", "node", "component", F.explode(pair).alias("p")).select("bucket", "p.*", "node", "component")
    key, kinds = ["bucket", "left", "right"], "bucket bigint, left int, right int, node bigint, component bigint"
    likely = spread.join(sets.select("node", "minima"), "node").groupBy(key).applyInArrow(_promising(threshold - SLACK), kinds).distinct()
    return likely.join(sets.select("node", "shingles"), "node").groupBy(key).applyInArrow(_links_within(round(100 * threshold)), "a bigint, b bigint").distinct()


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row for each input row: the id, ``n_shingles``,
    ``component_id`` (the smallest id of the group) and ``kept`` (the row has
    that id).  Texts that are null or without words have no shingles and stand
    alone; so do rows with a null id (``component_id`` null, kept).  Rows that
    repeat an id are one document, linked through any of its texts.  Other
    columns of the input are ignored.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signatures(words), "doc bigint, n bigint, print1 bigint, print2 bigint, bands array<bigint>"), "near_duplicates/signatures")

    # Documents with equal sets are one node, named by their smallest id.
    same = ["n", "print1", "print2"]
    linkable = signed.where("n > 0 AND doc IS NOT NULL")
    members = stored(linkable.select("doc", *same).join(linkable.groupBy(same).agg(F.min("doc").alias("node")), same), "near_duplicates/members")
    nodes = members.where("doc = node").select("node").distinct()

    buckets = linkable.select(F.col("doc").alias("node"), "n", F.explode("bands").alias("bucket")).join(nodes, "node", "left_semi")
    crowded = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("bucket")
    shared = stored(buckets.join(crowded, "bucket").distinct(), "near_duplicates/shared")
    wanted = stored(shared.select("node").distinct(), "near_duplicates/wanted")
    sets = texts.join(wanted, texts.doc == wanted.node, "left_semi").mapInArrow(_sets(words), "node bigint, shingles array<bigint>, minima binary")
    sets = stored(sets, "near_duplicates/sets")

    labels = wanted.select("node", F.col("node").alias("component"))
    for step in ("low", "high", "rest"):
        links = _remaining(shared, labels, sets, threshold) if step == "rest" else _confirmed(_with_one(shared, labels, step), sets, threshold)
        found = stored(links, f"near_duplicates/links_{step}")
        known = labels.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        labels = stored(_labelled(wanted, known.unionByName(found)), f"near_duplicates/labels_{step}")

    groups = members.join(labels, "node", "left").select("doc", *same, F.coalesce("component", "node").alias("component")).distinct()
    out = signed.select("doc", *same).join(groups, ["doc", *same], "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc"))
    return out.select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"))
