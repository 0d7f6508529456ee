"""Groups of near-duplicate documents: a prefix join over word sequences.

Two documents are linked when the Jaccard similarity of their sets of word
sequences (shingles) reaches a threshold. Put in one order common to all
documents, rare shingles first, the sets of linked documents share a shingle in
their first places, so only those are indexed. Documents are collapsed twice:
equal sets count once, and documents with the same size and the same first
shingles form one group in the index. Groups that share a shingle are
candidates; their members are compared by size and by a coarse histogram,
both of which never miss a link, and at last by their texts.

Only the components of the links are wanted. So each group is first compared
with the hub that it shares most shingles with, then with other hubs that it is not yet
connected to, and at last only documents that are still apart are compared
with each other. A crowd of near copies costs about one comparison a document, not
one a pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .storage import staged
from .tokens import row_slices
from .words import shingle_sets

#: Size of the table of frequent shingles that go last in the order. It only
#: decides which shingles are indexed, never which documents are linked.
FREQUENT_SHINGLES = 250_000
HISTOGRAM_BITS = 7
#: Larger sets have no histogram; their texts are compared without that filter.
HISTOGRAM_MOST = 1_000_000


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from row_slices(batch, "text", 1 << 20)


def frequent_shingles(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """The most frequent shingles, ascending; those met once in a task's share of the documents don't count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def repeated() -> pa.RecordBatch:
            shingles, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"]
            )

        for part in _texts(batches):
            sets = shingle_sets(part["text"], words)
            held.extend(sets)
            size += sum(map(len, sets))
            if size > 4_000_000:
                yield repeated()
                held, size = [], 0
        if held:
            yield repeated()

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "shingle long, n long")
    ranked = counts.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle")
    top = ranked.limit(FREQUENT_SHINGLES).select("shingle").toArrow()["shingle"].to_numpy()
    return np.sort(top.view(np.uint64))


def _least_overlap(size: int, percent: int) -> int:
    """Shingles that a set shares with any set it is linked to."""
    return -(-size * percent // 100)


def set_prints(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Per document: set size, set digest, first shingles in the common order, histogram."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, text, words))
    key_type = docs.schema[key].dataType.simpleString()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value
        for part in _texts(batches):
            sizes, digests, firsts, histograms = [], [], [], []
            for shingles in shingle_sets(part["text"], words):
                size = len(shingles)
                common = np.zeros(size, dtype=bool)
                if len(table):
                    common = table[np.searchsorted(table, shingles) % len(table)] == shingles
                ordered = np.concatenate([shingles[~common], shingles[common]])
                sizes.append(size)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                firsts.append(ordered[: size - _least_overlap(size, percent) + 1 if size else 0].view(np.int64))
                bins = np.bincount(shingles >> np.uint64(64 - HISTOGRAM_BITS), minlength=1 << HISTOGRAM_BITS)
                histograms.append(bins.astype(np.int16) if size <= HISTOGRAM_MOST and bins.max() < 1 << 15 else None)
            arrays = [part["key"], part["version"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
            arrays += [pa.array(firsts, pa.list_(pa.int64())), pa.array(histograms, pa.list_(pa.int16()))]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "version", "size", "digest", "first", "histogram"])

    source = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    schema = f"key {key_type}, version long, size long, digest binary, first array<long>, histogram array<smallint>"
    return source.mapInArrow(prints, schema)


def _may_start(x: Column, y: Column, percent: int) -> Column:
    """Whether two sets can be linked if the first shingle they share, in the common order, lies at
    these places (from 0): all others that they share come after it in both."""
    after = F.least(*(side["size"] - side["place"] for side in (x, y)))
    return after * (100 + percent) >= (x["size"] + y["size"]) * percent


def _may_link(percent: int) -> Column:
    """Whether sizes and histograms of ``x`` and ``y`` allow a link.

    A link needs ``overlap >= p / (1 + p) * (size x + size y)``, and the overlap is at
    most the sum of the smaller counts of the histograms' bins.
    """
    sizes = F.col("x.size") + F.col("y.size")
    most = F.aggregate(
        F.zip_with("x.histogram", "y.histogram", lambda a, b: F.least(a, b)), F.lit(0), lambda total, n: total + n.cast("int")
    )
    near = F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent
    return near & F.coalesce(most * (100 + percent) >= sizes * percent, F.lit(True))


def _linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose texts are similar enough."""
    brief = nodes.select("node", F.struct("size", "histogram", "version").alias("print"))
    hopeful = (
        pairs.distinct()
        .join(brief.select(F.col("node").alias("a"), F.col("print").alias("x")), "a")
        .join(brief.select(F.col("node").alias("b"), F.col("print").alias("y")), "b")
        .filter(_may_link(percent))
        .select("a", "b", F.col("x.version").alias("version_a"), F.col("y.version").alias("version_b"))
    )
    hopeful = staged(hopeful, "pairs")
    wanted = hopeful.select(F.col("a").alias("key"), F.col("version_a").alias("version")).union(
        hopeful.select("b", "version_b")
    )
    texts = docs.join(wanted.distinct(), ["key", "version"]).dropDuplicates(["key"]).select("key", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _texts(batches):
            both = zip(shingle_sets(part["text"], words), shingle_sets(part["other"], words), strict=True)
            similar = []
            for x, y in both:
                overlap = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * overlap >= percent * (len(x) + len(y) - overlap))
            yield part.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    node_type = nodes.schema["node"].dataType.simpleString()
    return (
        hopeful.select("a", "b")
        .join(texts.withColumnRenamed("key", "a"), "a")
        .join(texts.select(F.col("key").alias("b"), F.col("text").alias("other")), "b")
        .select("a", "b", "text", "other")
        .mapInArrow(compare, f"a {node_type}, b {node_type}")
    )


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85
) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the smallest key that links lead to, the row's own
    included. Sets are made of sequences of ``words`` words with ASCII letters
    lowered; a shorter text is one sequence. Texts without words, null texts
    included, are linked with nothing. Rows with a null key get a null
    component. Rows that repeat a key stand for the document of that key.
    """
    prints = staged(set_prints(docs, key, text, words, percent), "prints")
    source = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    some = prints.filter("size > 0 and key is not null")
    nodes = some.groupBy("digest").agg(
        F.min(F.struct("key", "version")).alias("first_copy"), F.first("size").alias("size"),
        F.first("first").alias("first"), F.first("histogram").alias("histogram"),
    )
    nodes = staged(nodes.select("digest", F.col("first_copy.key").alias("node"), "first_copy.version", "size", "first", "histogram"), "sets")
    members = Window.partitionBy("size", "first")
    grouped = nodes.select("node", "size", "first", F.min("node").over(members).alias("group"))
    index = grouped.filter("node = group").select("group", "size", F.posexplode("first").alias("place", "shingle"))
    sharing = Window.partitionBy("shingle")
    first_group = F.min(F.struct("group", "size", "place")).over(sharing)
    shared = index.select("shingle", "group", "size", "place", first_group.alias("hub"), F.count("*").over(sharing).alias("groups"))
    shared = staged(shared.filter("groups > 1").drop("groups"), "shared")
    within = grouped.filter("node != group").select(F.col("group").alias("a"), F.col("node").alias("b"))

    # Each group meets the hub that it shares most shingles with, and only then the others.
    here = F.struct("size", "place")
    hubs = shared.filter((F.col("group") != F.col("hub.group")) & _may_start(here, F.col("hub"), percent))
    hubs = staged(hubs.groupBy("group", F.col("hub.group").alias("hub")).agg(F.count("*").alias("n")), "hubs")
    best = hubs.groupBy("group").agg(F.max_by("hub", F.struct("n", "hub")).alias("best"))
    links = staged(_linked(best.select(F.col("best").alias("a"), F.col("group").alias("b")).union(within), nodes, source, words, percent), "links")
    roots = connected_components(links)
    other = (
        hubs.join(best, "group").filter("hub != best")
        .join(roots.select(F.col("node").alias("group"), F.col("root").alias("own")), "group", "left")
        .join(roots.select(F.col("node").alias("hub"), F.col("root").alias("its")), "hub", "left")
        .filter(F.coalesce("own", "group") != F.coalesce("its", "hub"))
        .select(F.col("hub").alias("a"), F.col("group").alias("b"))
    )
    links = links.union(staged(_linked(other, nodes, source, words, percent), "links"))

    roots = connected_components(links)
    in_groups = grouped.select("node", "group").join(roots, "node", "left")
    alone = grouped.filter("node != group").select("group", "size").distinct()
    entries = (
        shared.select("shingle", "group", "size", "place")
        .union(alone.select(F.xxhash64("group", F.lit("group")), "group", "size", F.lit(0)))
        .join(in_groups, "group")
        .select("shingle", "node", "size", "place", F.coalesce("root", "node").alias("root"))
    )
    by_root = entries.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    largest = by_root.groupBy("shingle").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("roots"))
    open_entries = staged(entries.join(largest.filter("roots > 1"), "shingle").drop("roots"), "unconnected")
    x, y = open_entries.filter("root != main").alias("x"), open_entries.alias("y")
    apart = (F.col("x.root") != F.col("y.root")) & ((F.col("y.root") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
    near = _may_start(*(F.struct(f"{side}.size", f"{side}.place") for side in "xy"), percent)
    rest = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & apart & near).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
    )
    links = links.union(_linked(rest, nodes, source, words, percent))

    found = connected_components(links)
    components = nodes.select("digest", "node").join(found, "node", "left")
    named = prints.select("key", "size", "digest").join(
        components.select("digest", F.coalesce("root", "node").alias("root")), "digest", "left"
    )
    component = F.when(F.col("key").isNotNull(), F.coalesce("root", "key"))
    return named.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"))
