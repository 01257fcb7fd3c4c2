"""Find and remove long passages that occur earlier in the corpus.

A byte goes when some string of 100 bytes around it also starts earlier: in a document with a
smaller id, or before it in the same document. The search is prefix doubling over suffixes of the
whole corpus, with hashes as the names of equal prefixes, so that equal names need no global
order. A name over a short prefix comes first; suffixes whose name is unique drop out; the rest
are named anew over longer and longer strings until they are unique or reach 100 bytes.

Two things keep the rounds small. The first round does not name every position: of the prefixes
inside each 100-byte string only the one with the smallest hash is posted, and equal strings
choose the same one. All strings that share such an anchor stand together, so the second round
names them all at once. Where neighbouring texts differ, the third names the anchor with half of
what is missing to 100 bytes before it and after it: a repeated string holds one of the two. Only
strings for which that name occurs twice are named singly. And each task settles what repeats within its own rows before anything is shuffled, so
a passage that very many documents share costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.llm.buffers import SpanHasher, chunks, flat_utf8
from barflow.llm.stage import materialize, with_other_columns

#: Bytes that the first round names.
PREFIX = 24

#: A document's place in the order: null ids come first.
NO_ID = -(2**63)

ANCHORS = "name long, span long, doc long, place long, strings int, sides long, repeated boolean"
STRINGS = "name long, doc long, place long, strings int, repeated boolean"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[: len(values) - reach], values[reach:])
        reach *= 2
    extra = width - reach
    return np.minimum(values[: len(values) - extra], values[extra:]) if extra else values


def _anchors(data: np.ndarray, bounds: np.ndarray, hasher: SpanHasher, length: int) -> np.ndarray:
    """Columns name, span, row, start, strings and sides: the anchors of one chunk of texts.

    ``strings`` consecutive strings of ``length`` bytes, the first at ``start``, have the same
    anchor; ``span`` names the bytes that they cover together with the anchor's place in them.
    ``sides`` packs 16 bits each of the names to the left and right and the anchor's distance
    from ``start``, which is below 256 for the lengths allowed.
    """
    if len(data) < length:
        return np.zeros((6, 0), np.int64)
    hasher.load(data)
    at = np.arange(len(data) - PREFIX + 1)
    names = hasher.spans(at, at + PREFIX)
    low32 = np.uint64(0xFFFFFFFF)
    anchor = (_sliding_min((names & ~low32) | at.astype(np.uint64), length - PREFIX + 1) & low32).astype(np.int64)
    edges = np.zeros(len(data) + 1, np.int64)
    starts, ends = bounds[:-1], bounds[1:]
    whole = ends - starts >= length
    edges[starts[whole]] += 1
    edges[ends[whole] - length + 1] -= 1
    inside = np.cumsum(edges)[: len(anchor)] > 0
    change = np.concatenate(([True], anchor[1:] != anchor[:-1], [True]))
    first = np.flatnonzero(inside & (change[:-1] | ~np.concatenate(([False], inside[:-1]))))
    last = np.flatnonzero(inside & (change[1:] | ~np.concatenate((inside[1:], [False]))))
    chosen = anchor[first]
    span = hasher.spans(first, last + length) + (chosen - first).astype(np.uint64) * SpanHasher.MIX
    half, before = (length - PREFIX) // 2, chosen - first
    left, right = before >= half, last > chosen - half
    sides = [span.copy(), span.copy()]
    sides[0][left] = hasher.spans(chosen[left] - half, chosen[left] + PREFIX)
    sides[1][right] = hasher.spans(chosen[right], chosen[right] + PREFIX + half)
    packed = (sides[0] >> np.uint64(48) << np.uint64(24)) | (sides[1] >> np.uint64(48) << np.uint64(8))
    row = np.searchsorted(bounds, first, "right") - 1
    return np.stack(
        [names[chosen].view(np.int64), span.view(np.int64), row, first - bounds[row], last - first + 1, packed.view(np.int64) | before]
    )


def _repeated(doc: np.ndarray, place: np.ndarray, *names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by name, document and place, and which rows in it are not the first of their name."""
    order = np.lexsort((place, doc, *reversed(names)))
    new = np.ones(len(order), bool)
    new[1:] = np.any([n[order][1:] != n[order][:-1] for n in names], axis=0)
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order, (doc[order] != doc[order][first]) | (place[order] != place[order][first])


def _places(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A checksum of each text in the upper half of a number, so that texts under one id keep
    apart; the lower half takes positions."""
    raw = data.tobytes()
    return np.array([crc32(raw[a:b]) >> 1 for a, b in zip(bounds[:-1], bounds[1:])], np.int64) << 32


def _settled(names: list[np.ndarray], doc: np.ndarray, place: np.ndarray, strings: np.ndarray, sides: list[np.ndarray]) -> pa.RecordBatch:
    """Rows to shuffle by name: the first of each name, and what repeats within these rows.

    The latter needs no other task. It is joined to long runs, each under a name of its own that
    spreads them evenly.
    """
    order, repeated = _repeated(doc, place, *names)
    first, known = order[~repeated], order[repeated]
    known = known[np.lexsort((place[known], doc[known]))]
    d, p, n = doc[known], place[known], strings[known]
    new = np.flatnonzero(np.concatenate(([True], (d[1:] != d[:-1]) | (p[1:] != p[:-1] + n[:-1]))) if len(d) else [])
    d, p, n = d[new], p[new], np.add.reduceat(n, new) if len(new) else n
    own = d * 0x2545F4914F6CDD1D ^ p * 0x5851F42D4C957F2D
    columns = [np.concatenate((x[first], own)) for x in names]
    columns += [np.concatenate((x[first], y)) for x, y in ((doc, d), (place, p), (strings, n))]
    columns += [np.concatenate((x[first], np.zeros(len(d), np.int64))) for x in sides]
    columns[len(names) + 2] = columns[len(names) + 2].astype(np.int32)
    labels = ["name", "span"][: len(names)] + ["doc", "place", "strings"] + ["sides"][: len(sides)] + ["repeated"]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, np.arange(len(columns[0])) >= len(first))], labels)


def _post_anchors(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            ids, found = batch.column("doc").to_numpy(), []
            for first, end, data, bounds in chunks(batch.column("text")):
                name, span, row, start, strings, sides = _anchors(data, bounds, hasher, length)
                found.append((name, span, ids[first:end][row], _places(data, bounds)[row] + start, strings, sides))
            if found:
                name, span, doc, place, strings, sides = map(np.concatenate, zip(*found))
                yield _settled([name, span], doc, place, strings, [sides])

    return texts.mapInArrow(run, ANCHORS)


def _post_strings(wanted: DataFrame, length: int) -> DataFrame:
    """Names of the single strings of ``length`` bytes that ``wanted`` lists for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            data, bounds = flat_utf8(_unpacked(batch.column("packed")))
            found = []
            for i, (doc, check, spans) in enumerate(zip(batch.column("doc").to_pylist(), batch.column("check").to_pylist(), batch.column("spans"))):
                start, strings = (spans.values.field(c).to_numpy().astype(np.int64) for c in ("start", "strings"))
                hasher.load(data[bounds[i] : bounds[i + 1]])
                at = np.repeat(start - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
                found.append((hasher.spans(at, at + length).view(np.int64), np.full(len(at), doc), at + (check << 32)))
            if found:
                name, doc, place = map(np.concatenate, zip(*found))
                yield _settled([name], doc, place, np.ones(len(name), np.int64), [])

    return wanted.mapInArrow(run, STRINGS)


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``text`` compressed to ``packed``, to shuffle fewer bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flat_utf8(batch.column("text"))
            raw = memoryview(np.ascontiguousarray(data))
            sizes = np.diff(bounds).astype("<u4")
            packed = [n.tobytes() + pa.compress(raw[a:b], codec="zstd", asbytes=True) for n, a, b in zip(sizes, bounds[:-1], bounds[1:])]
            yield batch.drop_columns(["text"]).append_column("packed", pa.array(packed, pa.binary()))

    return docs.mapInArrow(run, docs.drop("text").schema.add("packed", "binary"))


def _unpacked(packed: pa.Array) -> pa.Array:
    texts = (pa.decompress(x[4:], int.from_bytes(x[:4], "little"), codec="zstd", asbytes=True) for x in packed.to_pylist())
    return pa.array(texts, pa.large_binary()).cast(pa.large_string())


def _per_text(spans: DataFrame) -> DataFrame:
    """(doc, check, spans): the spans of each text in one row; their number is bounded by it."""
    start = F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    return spans.groupBy("doc", F.shiftright("place", 32).alias("check")).agg(
        F.collect_list(F.struct(start.alias("start"), "strings")).alias("spans")
    )


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` (doc_id, text, ...) without passages of ``length`` bytes that occur earlier.

    In place of ``text`` it has ``kept``, the remaining bytes of the text, ``n_bytes``, ``n_removed`` and ``n_spans``
    (runs of removed bytes). A null text has no bytes. Strings are judged on the input, overlap
    freely and never cross documents. Null ids come first in the order. Rows that repeat both
    id and text count as one document and get the same result; different texts under one id are
    ordered by a checksum. Extra columns are kept, ones named like the new ones replaced.
    ``length`` may be from 25 to 279.
    """
    if not PREFIX < length < PREFIX + 256:
        raise ValueError(f"length must be over {PREFIX} and below {PREFIX + 256}")
    return with_other_columns(lambda texts: _remove_repeats(texts, length), docs, ("doc_id", "text"))


def _remove_repeats(docs: DataFrame, length: int) -> DataFrame:
    check = F.shiftright(F.crc32(F.coalesce("text", F.lit(""))), 1)
    keyed = docs.drop("kept", "n_bytes", "n_removed", "n_spans").withColumns(
        {"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "_check": check}
    )
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    side = {"left": F.shiftright("sides", 24), "right": F.shiftright("sides", 8).bitwiseAND(F.lit(0xFFFF))}
    differs = lambda *by: F.min("span").over(Window.partitionBy("name", *by)) != F.max("span").over(Window.partitionBy("name", *by))
    ranked = (
        _post_anchors(texts, length)
        .repartition(parts, "name")
        .withColumn("repeated", F.col("repeated") | (F.rank().over(Window.partitionBy("name", "span").orderBy("doc", "place")) > 1))
        .withColumn("open", differs())
        .where("repeated OR open")
        .withColumns(side)
        .withColumns({"left": differs("left"), "right": differs("right")})
        .where("repeated OR left OR right")
    )
    # An open anchor's strings reach at least half of the missing bytes to its left, or to its right.
    lefts = F.greatest(F.lit(0), F.least("strings", F.col("sides").bitwiseAND(F.lit(0xFF)).cast("int") - (length - PREFIX) // 2 + 1))
    part = lambda first, strings: F.struct((F.col("place") + first).alias("place"), strings.alias("strings"))
    pieces = F.when(F.col("repeated"), F.array(part(F.lit(0), F.col("strings")))).otherwise(
        F.array(
            part(F.lit(0), F.when(F.col("left"), lefts).otherwise(0)),
            part(lefts, F.when(F.col("right"), F.col("strings") - lefts).otherwise(0)),
        )
    )
    ranked = materialize(ranked.select("doc", "repeated", F.inline(pieces)).where("strings > 0"), "ranked")

    packed = _packed(keyed.select("_doc", "_check", "text"))
    same = (F.col("doc") == F.col("_doc")) & (F.col("check") == F.col("_check"))
    wanted = _per_text(ranked.where("NOT repeated")).join(packed, same).select("doc", "check", "spans", "packed")
    strings = _post_strings(wanted, length).withColumn(
        "repeated", F.col("repeated") | (F.rank().over(Window.partitionBy("name").orderBy("doc", "place")) > 1)
    )
    spans = _per_text(ranked.unionByName(strings.drop("name")).where("repeated"))
    joined = _packed(keyed).join(spans, same, "left")
    keep = [c for c in docs.columns if c not in ("text", "kept", "n_bytes", "n_removed", "n_spans")]
    source = joined.select(*keep, F.col("packed").alias("_packed"), F.col("spans").alias("_spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flat_utf8(_unpacked(batch.column("_packed")))
            kept, removed, n_spans = [], [], []
            for i, spans in enumerate(batch.column("_spans")):
                text = data[bounds[i] : bounds[i + 1]]
                edges = np.zeros(len(text) + 1, np.int64)
                if spans.is_valid:
                    start, strings = (spans.values.field(c).to_numpy() for c in ("start", "strings"))
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + strings + length - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept.append(text[~gone].tobytes())
                removed.append(int(gone.sum()))
                n_spans.append(int((gone & ~np.concatenate(([False], gone[:-1]))).sum()) if len(gone) else 0)
            for name, column in (("kept", pa.array(kept, pa.binary())), ("n_bytes", pa.array(np.diff(bounds))), ("n_removed", pa.array(removed, pa.int64())), ("n_spans", pa.array(n_spans, pa.int64()))):
                batch = batch.append_column(name, column)
            yield batch.drop_columns(["_packed", "_spans"])

    schema = docs.select(*keep).schema.add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return source.mapInArrow(run, schema)


def kept_text(kept: Column) -> Column:
    """Remaining bytes as text. Parts of characters that were cut at an edge are left out."""
    text, unknown = kept.cast("string"), "\ufffd"
    return F.when(F.contains(text, F.lit(unknown)), F.make_valid_utf8(text)).otherwise(
        F.replace(F.make_valid_utf8(text), F.lit(unknown), F.lit(""))
    )
