"""Find license notices in documents, built from SQL functions only.

A notice is known by its shingles of five words, or by all its words if it has fewer. Overlapping
windows of a text are compared with pieces of the known notices by MinHash: the least shingle of a
window that lies within a notice is also the least of every piece around it, so the two collide in
each of the six bands. A window that only reaches into a notice misses it if its least shingle
lies outside in all six. Windows of one shingle serve for notices too short for that. For each
match the share of the notice's shingles that the text holds around it is then counted exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.stage import materialize, possible_matches

SHINGLE_WORDS = 5

#: Shingles per piece of a long notice; windows, and long notices, have at least one less than
#: twice as many. Bands.
PIECE, BANDS = 8, 6

#: Pieces up to this number are broadcast; more are joined by a shuffle.
BROADCAST_PIECES = 100_000

#: Notices that licenses ask to be placed in works, and short forms in common use.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES '
        "OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("GPL", "licensed under the GNU General Public License, version"),
    (
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met",
    ),
    ("CC-BY", "Licensed under CC BY 4.0"),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0"),
    ("CC", "This work is licensed under a Creative Commons Attribution"),
    ("proprietary", "All rights reserved."),
]


def _hashed(words: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words."""
    run = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(n)))
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - n), run)
    return F.when(F.size(words) >= n, runs).otherwise(F.array().cast("array<bigint>"))


def _runs_of(text: Column, n: int) -> Column:
    return _from_words(text, lambda words: _hashed(words, n))


def _from_words(text: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the text's words, letters and digits in lower case; null has none.

    One pass over an array of one element names the words, so that they are split only once.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.flatten(F.transform(F.array(words), use))


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words."""
    return _runs_of(text, SHINGLE_WORDS)


def _bands(some: Column, at: Column) -> Column:
    """MinHash keys of some shingles, each with its place."""
    key = lambda band: F.xxhash64(F.lit(band), F.array_min(F.transform(some, lambda h: F.xxhash64(h, F.lit(band)))))
    return F.array(*(F.struct(key(band).alias("key"), at.cast("int").alias("at")) for band in range(BANDS)))


def _single(all_: Column) -> Column:
    return F.transform(all_, lambda h, i: F.struct(h.alias("key"), i.alias("at")))


def _windows(all_: Column, width: int, last: int, step: int) -> Column:
    """Keys of the windows that start every ``step`` shingles, up to ``last`` before the end."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(all_) - last, F.lit(0)), F.lit(step))
    return F.flatten(F.transform(starts, lambda i: _bands(F.slice(all_, i + 1, F.lit(width)), i)))


def _keys(text: Column, lengths: Sequence[int]) -> Column:
    """All keys under which a text can meet a notice, each with its place."""

    def keys(words: Column) -> Column:
        long = F.flatten(F.transform(F.array(_hashed(words, SHINGLE_WORDS)), lambda a: F.concat(_single(a), _windows(a, 2 * PIECE - 1, 1, PIECE))))
        return F.concat(long, *(_single(_hashed(words, n)) for n in lengths))

    return _from_words(text, keys)


def _shares(text: Column, hits: Column) -> Column:
    """For each hit, the part of the notice's shingles that the text holds around it, and where."""

    def share(all_: Column, hit: Column) -> Column:
        around = F.slice(all_, hit["start"] + 1, F.size(hit["notice"]) + 3 * PIECE)
        found = F.array_intersect(around, hit["notice"])
        first = hit["start"] + F.array_position(around, F.get(found, F.lit(0))).cast("int") - 1
        part = F.size(found) / F.size(F.array_distinct(hit["notice"]))
        return F.struct(hit["license"].alias("license"), part.alias("share"), first.alias("at_word"))

    return F.flatten(F.transform(F.array(shingles(text)), lambda all_: F.transform(hits, lambda hit: share(all_, hit))))


def find_notices(docs: DataFrame, notices: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, license, share, at_word) for each license whose notice a text holds.

    ``notices`` has license and text. ``share`` is the largest part of a notice's shingles found
    together, at least ``least``, and ``at_word`` the first word of the earliest such place.
    Notices of fewer than five words are found as a whole. Null texts hold nothing, and notices
    without words are never found. Rows that repeat a doc_id are reported together, and extra
    columns are ignored.
    """
    count = F.size(_from_words(F.col("text"), lambda words: words))
    sized = notices.select("license", "text", F.least(count, F.lit(SHINGLE_WORDS)).alias("words")).where("words > 0")
    lengths = sorted(r["words"] for r in sized.select("words").distinct().collect())  # at most five
    short = [n for n in lengths if n < SHINGLE_WORDS]
    notice = F.coalesce(*(F.when(F.col("words") == n, _runs_of(F.col("text"), n)) for n in lengths or [SHINGLE_WORDS]))
    known = sized.select("license", "words", notice.alias("notice"))
    whole = F.size("notice") >= 2 * PIECE - 1
    keys = F.when(whole, _windows(F.col("notice"), PIECE, PIECE, 1)).otherwise(_single(F.col("notice")))
    pieces = known.select("license", "words", "notice", F.inline(keys)).withColumnRenamed("at", "piece_at")
    pieces = F.broadcast(pieces) if pieces.count() <= BROADCAST_PIECES else pieces

    # Only keys and places are posted; the few texts with a hit are read again to count shares.
    read = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    met = read.select("doc_id", "text_hash", F.inline(_keys(F.col("text"), short))).join(pieces, "key")
    met = materialize(met.select("doc_id", "text_hash", "license", "words", "notice", "at", "piece_at"), "license-hits")
    start = F.greatest(F.lit(0), F.col("at") - F.col("piece_at") - PIECE)
    long = met.where(F.col("words") == SHINGLE_WORDS)
    hits = long.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    hits = hits.agg(F.collect_set(F.struct("license", "notice", start.alias("start"))).alias("hits"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    again = possible_matches(read, F.xxhash64("doc_id", "text_hash"), long, F.xxhash64("doc_id", "text_hash"))
    near = again.join(hits, same).select("doc_id", F.inline(_shares(F.col("text"), F.col("hits")))).where(F.col("share") >= least)
    exact = met.where(F.col("words") < SHINGLE_WORDS).select("doc_id", "license", F.lit(1.0).alias("share"), F.col("at").alias("at_word"))
    return near.unionByName(exact).groupBy("doc_id", "license").agg(F.max("share").alias("share"), F.min("at_word").alias("at_word"))
