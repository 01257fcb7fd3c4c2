"""Near-duplicate documents by SimHash fingerprints.

Each text gets a 64-bit fingerprint that similar texts nearly share. Fingerprints that differ in
a few bits are linked, and linked documents form groups. Links are searched among distinct
fingerprints only, so copies cost nothing.

The search keeps a table of pivot distances: the Hamming distance of every fingerprint to fixed
reference fingerprints. Two fingerprints whose distances to any pivot differ by more than the
limit cannot be linked, which discards most pairs before their bits are compared. To avoid
looking at all pairs, fingerprints first meet in buckets: cut into ``max_bits + 2`` blocks, two
linked fingerprints have at least two blocks in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.buffers import flat_utf8
from barflow.llm.components import connected_components
from barflow.llm.stage import materialize

PIVOTS = 16
TILE_ROWS = 20_000


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set."""
    total = np.zeros(64, np.int64)
    lanes = np.uint64(0x0001000100010001)
    for first in range(0, len(hashes), 65_535):  # what a 16-bit lane can count
        part = hashes[first : first + 65_535]
        for bit in range(16):
            total[bit::16] += ((part >> np.uint64(bit)) & lanes).sum(dtype=np.uint64).reshape(1).view(np.uint16)
    return total


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text: each bit is set if most shingle hashes have it set."""
    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())]
    set_bits = _bit_sums(np.array(hashes, np.uint64)) * 2 > len(hashes)
    return int.from_bytes(np.packbits(set_bits, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a signed long) for each row; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flat_utf8(batch.column("text"))
            raw = data.tobytes()
            marks = [simhash(raw[a:b], shingle_words) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            column = pa.array(np.array(marks, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _spanning_links(marks: np.ndarray, nodes: np.ndarray, near: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that join the fingerprints of one bucket as all pairs within ``max_bits`` would.

    Walks outwards from each fingerprint over those not reached yet, so a bucket of near copies
    takes little more than one pass and gives fewer links than it has rows.
    """
    order = np.argsort(near[:, 0], kind="stable")
    marks, nodes, near = marks[order], nodes[order], near[order]
    first = near[:, 0]
    left, found = np.ones(len(marks), bool), []
    for seed in range(len(marks)):
        if not left[seed]:
            continue
        left[seed], todo = False, [seed]
        while todo:
            at = todo.pop()
            low, high = np.searchsorted(first, (first[at] - max_bits, first[at] + max_bits + 1))
            other = low + np.flatnonzero(left[low:high])
            other = other[(np.abs(near[other] - near[at]) <= max_bits).all(axis=1)]
            other = other[np.bitwise_count(marks[other] ^ marks[at]) <= max_bits]
            if len(other):
                left[other] = False
                found.append(np.stack([np.full(len(other), nodes[at]), nodes[other]]))
                todo.extend(other.tolist())
    return found


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches sorted by bucket, dealt anew so that no bucket is spread over two of them."""
    rest = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        rest = [np.concatenate((a, batch.column(i).to_numpy())) for i, a in enumerate(rest)]
        cut = int(np.searchsorted(rest[0], rest[0][-1])) if len(rest[0]) else 0
        yield tuple(a[:cut] for a in rest)
        rest = [a[cut:] for a in rest]
    yield tuple(rest)


def near_links(marks: DataFrame, max_bits: int = 4, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(a, b) links between the nodes of distinct fingerprints (fingerprint, node).

    The links connect the same nodes as all pairs within ``max_bits`` bits would. A bucket of
    over ``tile_rows`` rows is compared tile by tile, each pair of tiles in a task of its own.
    """
    spark = marks.sparkSession
    blocks = max_bits + 2
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    part = [
        F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])
    ]
    keys = F.array(*(F.xxhash64(F.lit(i), part[a], part[b]) for i, (a, b) in enumerate(combinations(range(blocks), 2))))
    posted = marks.select(F.explode(keys).alias("bucket"), "fingerprint", "node")
    sizes = posted.groupBy("bucket").count().where("count > 1")
    tiles = F.ceil(F.col("count") / tile_rows).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    dealt = (
        posted.join(sizes.withColumn("tiles", tiles), "bucket")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "fingerprint", "node")
    )
    pivots = np.random.default_rng(7).integers(0, 2**64, PIVOTS, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, mark, node in _runs(batches):
            bits = mark.view(np.uint64)
            near = np.bitwise_count(bits[:, None] ^ pivots[None, :]).astype(np.int16)
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(tile)) + 1, [len(tile)]))
            found = [x for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1 for x in _spanning_links(bits[a:b], node[a:b], near[a:b], max_bits)]
            if found:
                a, b = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(parts, "tile").sortWithinPartitions("tile").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id that links reach. Words are split at ASCII white
    space after lower-casing A-Z; a text without words, or null, has fingerprint 0 and is
    linked like any other. Rows with a null doc_id are grouped under the smallest known id of
    their group, if any. Repeated rows stay repeated, extra columns are ignored, and an empty
    table gives an empty result.
    """
    marks = materialize(fingerprints(docs, shingle_words), "fingerprints")
    nodes = materialize(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    groups = connected_components(near_links(nodes.where("node IS NOT NULL"), max_bits))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
