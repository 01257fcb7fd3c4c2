"""Groups of documents whose word n-grams overlap, found by vertical partitioning.

A document is the set of its distinct word n-grams. All n-grams have one global order, that of
their hashes. The order is cut into fragments, so each set falls into segments, one for each
fragment. Two sets that are similar enough differ in few n-grams; with two more fragments than
that, at least two of their segments are equal. Equal segments bring sets together, whatever
passages the documents share otherwise. Among all sets that equal segments connect, overlaps are
counted fragment by fragment and summed for each pair, which ends as soon as no pair can reach the
limit any more.

How many n-grams may differ depends on the size of the sets. Sizes are therefore cut into classes
so wide that similar sets lie in the same or in neighbouring ones; each two neighbours have
fragments of their own. Documents with equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.llm.buffers import LOWER, WHITE, SpanHasher, chunks, word_spans
from barflow.llm.components import connected_components
from barflow.llm.stage import materialize, possible_matches

#: N-grams that one task compares at once; larger groups are compared tile by tile.
TILE_GRAMS = 4_000_000

#: N-grams of all documents for each task that sorts segments or compares sets, few enough to
#: sort in memory.
TASK_GRAMS = 2_000_000

#: Fragments in which overlaps are counted.
COUNTED_FRAGMENTS = 4

MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * SpanHasher.MIX
    return values ^ (values >> np.uint64(29))


def gram_sets(column: pa.Array, words: int, hasher: SpanHasher) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct n-grams of ``words`` words.

    A text of fewer words has one, all of them; one without words has none.
    """
    for first, end, data, bounds in chunks(column):
        data = LOWER[data]
        starts, ends, row = word_spans(~WHITE[data], bounds)
        names = hasher.load(data).spans(starts, ends)
        counts = np.bincount(row, minlength=end - first)
        to = np.cumsum(counts)
        grams = np.zeros(max(0, len(names) - words + 1), np.uint64)
        for i in range(words):
            grams = grams * MIX + names[i : i + len(grams)]
        grams = _mixed(grams)
        for a, b in zip((to - counts).tolist(), to.tolist()):
            if b - a >= words:
                yield np.unique(grams[a : b - words + 1])
            elif b > a:
                whole = b - a
                for name in names[a:b].tolist():
                    whole = (whole * int(MIX) + name) % 2**64
                yield _mixed(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _set_name(grams: np.ndarray) -> int:
    """A hash of a set of n-grams."""
    return int(_mixed(np.array([_mixed(grams + MIX).sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


class SizeClasses:
    """Classes of set sizes, and the fragments that each class shares with the next one."""

    def __init__(self, percent: int) -> None:
        self.percent, self.highest, self.fragments = percent, [0], [0]

    def of(self, size: int) -> int:
        """The class of a size."""
        while self.highest[-1] < size:
            top = (self.highest[-1] + 1) * 100 // self.percent
            differing = (100 - self.percent) * (top + top * 100 // self.percent) // (100 + self.percent)
            self.highest.append(top)
            self.fragments.append(differing + 2 if differing else 0)  # none: only equal sets are similar
        return int(np.searchsorted(self.highest, size))


def _segment_names(grams: np.ndarray, classes: SizeClasses) -> np.ndarray:
    """Names of the set's segments, for the fragments shared with the classes above and below.

    Segments of few n-grams, or none, are often equal by chance or through a passage that very
    many documents share. Such small ones are named by twos: similar sets have at least two equal
    segments, so these are either two small ones, or one of them is large.
    """
    own, names = classes.of(len(grams)), []
    for shared in (own - 1, own):
        count = classes.fragments[shared]
        if not count:
            continue
        small = 2 if count < 64 else 1 if count < 1500 else 0  # keeps the number of twos low
        fragment = ((grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
        size = np.bincount(fragment, minlength=count)
        name = (np.uint64(shared) << np.uint64(32)) + np.arange(count, dtype=np.uint64)
        name *= MIX
        held = np.flatnonzero(size)
        name[held] += np.add.reduceat(grams, np.cumsum(size)[held] - size[held])
        name = _mixed(name)
        names.append(name[size > small])
        few = name[size <= small]
        a, b = np.triu_indices(len(few), 1)
        names.append(_mixed(few[a] * MIX + few[b]))
    return np.concatenate(names) if names else np.zeros(0, np.uint64)


def _named_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, text_hash, node, grams): the name of each document's set and its size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            named = [(_set_name(grams), len(grams)) for grams in gram_sets(batch.column("text"), words, hasher)]
            node, size = np.array(named, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(node), pa.array(size)],
                ["doc_id", "text_hash", "node", "grams"],
            )

    return docs.mapInArrow(run, "doc_id long, text_hash long, node long, grams long")


def _posted_segments(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(segment, node) for every set; within a task, equal sets are posted once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, classes, posted = SpanHasher(), SizeClasses(percent), set()
        for batch in batches:
            segments, nodes = [], []
            for grams in gram_sets(batch.column("text"), words, hasher):
                node = _set_name(grams)
                if len(grams) and node not in posted:
                    posted.add(node)
                    segments.append(_segment_names(grams, classes))
                    nodes.append(np.full(len(segments[-1]), node))
            if segments:
                columns = [pa.array(np.concatenate(segments).view(np.int64)), pa.array(np.concatenate(nodes))]
                yield pa.RecordBatch.from_arrays(columns, ["segment", "node"])

    return docs.select("text").mapInArrow(run, "segment long, node long")


def _spanning_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Links that join the sets of one group as all pairs that are similar enough would.

    Walks outwards from each set over those not reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    _, grams = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    width = max(1, -(-(int(grams.max()) + 1) // COUNTED_FRAGMENTS))
    fragments = [(grams[inside], owner[inside]) for f in range(COUNTED_FRAGMENTS) for inside in [grams // width == f]]
    held = [np.bincount(o, minlength=len(sets)) for _, o in fragments]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    mark, left, found = np.zeros(int(grams.max()) + 1, bool), np.ones(len(sets), bool), []
    known = len(sets)
    for seed in range(len(sets)):
        if not left[seed]:
            continue
        left[seed], todo = False, [seed]
        while todo and left.any():
            at = todo.pop()
            own = grams[bounds[at] : bounds[at + 1]]
            mark[own] = True
            both = sizes + sizes[at]
            overlap, rest = np.zeros(len(sets), np.int64), sizes.copy()
            for (gram, who), part in zip(fragments, held):
                overlap += np.bincount(who[mark[gram]], minlength=len(sets))
                rest = rest - part
                if not (left & ((100 + percent) * (overlap + rest) >= percent * both)).any():
                    break
            mark[own] = False
            other = np.flatnonzero(left & (rest == 0) & ((100 + percent) * overlap >= percent * both))
            if len(other):
                left[other] = False
                found.append(np.stack([np.full(len(other), nodes[at]), nodes[other]]))
                todo.extend(other.tolist())
            if left.sum() * 2 < known:  # forget the sets that are reached
                known = left.sum()
                fragments = [(gram[left[who]], who[left[who]]) for gram, who in fragments]
    return found


def _links(groups: DataFrame, percent: int) -> DataFrame:
    """(a, b) links between the sets of each tile (tile, node, set), rows sorted by tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, members = None, {}

        def links() -> Iterator[pa.RecordBatch]:
            if len(members) > 1:
                found = _spanning_links(np.array(list(members), np.int64), list(members.values()), percent)
                if found:
                    a, b = np.concatenate(found, axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            for now, node, grams in zip(*(batch.column(c).to_pylist() for c in ("tile", "node", "set"))):
                if now != tile:
                    yield from links()
                    tile, members = now, {}
                members[node] = np.frombuffer(grams, np.uint64)
        yield from links()

    return groups.mapInArrow(run, "a long, b long")


def _with_sets(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` with their ``set`` in place of their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            sets = [grams.tobytes() for grams in gram_sets(batch.column("text"), words, hasher)]
            yield batch.drop_columns(["text"]).append_column("set", pa.array(sets, pa.binary()))

    return docs.mapInArrow(run, docs.drop("text").schema.add("set", "binary"))


def overlap_groups(docs: DataFrame, words: int = 5, percent: int = 80, tile_grams: int = TILE_GRAMS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked when the n-grams of ``words`` words that both hold are at least
    ``percent`` percent of those that either holds; ``component_id`` is the smallest doc_id that
    links reach. Words are split at ASCII white space after lower-casing A-Z. A text of fewer
    words is one n-gram as a whole; one without words, or null, has none and stays alone. Rows
    with a null doc_id are grouped under the smallest known id of their group, if any. Repeated
    rows stay repeated, other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    named = materialize(_named_sets(docs, words), "gram-sets")
    total = named.agg(F.sum("grams")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TASK_GRAMS)

    together = Window.partitionBy("segment").orderBy("node")
    posted = _posted_segments(docs, words, percent).repartition(parts, "segment")
    met = posted.withColumn("leader", F.min("node").over(together)).where("node <> leader").select("leader", "node").distinct()
    met = connected_components(met.select(F.col("leader").alias("a"), F.col("node").alias("b")))

    one = named.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("one"), F.first("grams").alias("grams"))
    members = met.join(one, "node").select("node", "component", F.col("one.doc_id").alias("id"), F.col("one.text_hash").alias("hash"), "grams")
    tiles = members.groupBy("component").agg(F.ceil(F.sum("grams") / tile_grams).cast("int").alias("tiles"))
    # Written first, so that its size is known: while it is small, no text has to be shuffled. Once
    # it is large, only the texts that it names are.
    members = materialize(members.join(tiles, "component").drop("grams"), "gram-groups")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    compared = possible_matches(docs, F.xxhash64("doc_id", "text_hash"), members, F.xxhash64("id", "hash"))
    sets = _with_sets(compared.join(members, same).select("text", "node", "component", "tiles"), words)
    own, other = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    dealt = sets.withColumn("own", own).withColumn("other", other)
    tile = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    groups = dealt.select(tile.alias("tile"), "node", "set").repartition(parts, "tile").sortWithinPartitions("tile")
    reached = connected_components(_links(groups, percent)).withColumnRenamed("component", "group")

    named = named.join(reached, "node", "left").withColumn("group", F.coalesce("group", "node"))
    first = named.where("grams > 0").groupBy("group").agg(F.min("doc_id").alias("first"))
    component = F.when(F.col("grams") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id")
    return named.join(first, "group", "left").select("doc_id", F.col("grams").alias("n_shingles"), component)
