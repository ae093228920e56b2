"""Near duplicates by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import components
from landfall.llm.storage import bound_batches, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
TILE_ROWS = 4096
BLOCK_ROWS = 512
_PART = 16384


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, repeats included."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, n, _PART):
        part = words[start : min(start + _PART, n) + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed integer)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.fromiter((text_fingerprint(t, shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "unnamed": batch["unnamed"], "fingerprint": values.view(np.int64)})

    # pandas would turn a column of ids with a NULL into floats.
    named = docs.selectExpr("coalesce(CAST(doc_id AS BIGINT), 0) AS doc_id", "doc_id IS NULL AS unnamed", "text")
    prints = named.mapInPandas(run, "doc_id bigint, unnamed boolean, fingerprint bigint")
    return prints.selectExpr("if(unnamed, NULL, doc_id) AS doc_id", "fingerprint")


def linked_in_tile(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each value, the index of the first value of its group in the tile.

    Compares every pair exactly, block by block in order of population count,
    skipping pairs of blocks whose counts differ by more than ``max_bits``.
    """
    order = np.argsort(np.bitwise_count(values), kind="stable")
    ranked = values[order]
    ones = np.bitwise_count(ranked).astype(np.int64)
    group = np.arange(len(values))
    starts = range(0, len(values), BLOCK_ROWS)
    for i in starts:
        left = ranked[i : i + BLOCK_ROWS]
        most = ones[min(i + BLOCK_ROWS, len(values)) - 1] + max_bits
        for j in starts[i // BLOCK_ROWS :]:
            if ones[j] > most:
                break
            near = np.bitwise_count(left[:, None] ^ ranked[None, j : j + BLOCK_ROWS]) <= max_bits
            a, b = np.nonzero(near)
            a, b = group[a + i], group[b + j]
            while (apart := a != b).any():
                a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
                parent = np.arange(len(values))
                np.minimum.at(parent, b, a)
                while (up := parent[parent] != parent).any():
                    parent = parent[parent]
                group, a, b = parent[group], parent[a], parent[b]
    root = np.empty(len(values), np.int64)
    root[order] = order[group]
    return root


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges that connect all fingerprints up to ``max_bits`` bits apart.

    ``prints`` has distinct ``fingerprint`` and its ``node``.  The 64 bits are
    cut into ``max_bits + 1`` bands; two fingerprints within the radius agree
    on at least one of them, so only fingerprints of one band value must meet.
    Band values are dealt to tiles of a few thousand rows, whose number grows
    with the table.  A tile that comes out larger, because many fingerprints
    share a band value, is cut into parts, and every pair of its parts meets
    in a task of its own.  Tasks return a spanning star per group, not pairs.
    """
    bands = max_bits + 1
    width = ceil(64 / bands)
    tiles = max(1, ceil(prints.count() / TILE_ROWS))
    band = f"explode(transform(sequence(0, {bands - 1}), i -> struct(i, shiftrightunsigned(fingerprint, CAST(i * {width} AS INT)) & {(1 << width) - 1} AS bits)))"
    rows = prints.selectExpr("node", "fingerprint", f"{band} AS band").selectExpr(
        "node", "fingerprint", "band.i AS band", f"pmod(xxhash64(band.i, band.bits), {tiles}) AS tile"
    )
    sizes = rows.groupBy("band", "tile").agg(F.ceil(F.count("*") / (2 * TILE_ROWS)).alias("parts"))
    own = f"pmod(xxhash64(fingerprint, 7), parts)"
    dealt = rows.join(sizes, ["band", "tile"]).selectExpr("*", f"{own} AS own").selectExpr(
        "node", "fingerprint", "band", "tile",
        "explode(transform(sequence(0, parts - 1), p -> struct(least(p, own) AS low, greatest(p, own) AS high))) AS pair",
    ).selectExpr("node", "fingerprint", "band", "tile", "pair.low AS low", "pair.high AS high")

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        nodes = tile["node"].to_numpy()
        root = nodes[linked_in_tile(tile["fingerprint"].to_numpy().view(np.uint64), max_bits)]
        moved = root != nodes
        return pd.DataFrame({"a": nodes[moved], "b": root[moved]})

    return dealt.groupBy("band", "tile", "low", "high").applyInPandas(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and the least ``doc_id`` each row can reach.

    Texts are compared by their ASCII-lower-cased words; a text of fewer words
    than a shingle is one shingle.  A NULL, empty or blank text has
    fingerprint zero and links like any other, as do repeated rows.  Equal
    fingerprints are compared once, as one node, so a group of copies costs no
    more than a single text.  Rows without a ``doc_id`` link like any other; a
    group of such rows alone has a NULL ``component_id``.  Other columns are
    ignored and an empty table gives an empty result.
    """
    bound_batches(docs.sparkSession)
    prints = stored(fingerprints(docs, shingle_words))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).withColumn("node", F.col("fingerprint")))
    groups = components(fingerprint_links(distinct, max_bits))
    linked = stored(distinct.join(groups, "node", "left").selectExpr("fingerprint", "least", "coalesce(component, node) AS root"))
    roots = linked.join(linked.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fingerprint", "component_id")
    return prints.join(stored(roots), "fingerprint").select("doc_id", "fingerprint", "component_id")
