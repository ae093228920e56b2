"""How two tokenizers cut the same texts, and which of their tokens belong together."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.storage import bound_batches, written
from landfall.llm.tokenizer_files import TokenizerFile

LANE_TOKENS = 256
BLOCK_CHARS = 4_000_000
# Words and gaps that a byte-level tokenizer with its own pattern never merges across.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_STORED = (
    "block bigint, doc_id string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    "groups_sha256 string, used binary, times binary, pairs array<bigint>, documents array<bigint>"
)


def byte_level_tokens(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file.

    Such files write each byte as one character: visible ones of Latin-1 as
    they are, the others counted up from U+0100.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    byte = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    model = json.loads(content)
    special = {t["content"] for t in model["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}


class TokenizerPair:
    """A byte-level BPE (A) and a sentencepiece model (B), with their tokens' bytes."""

    def __init__(self, a: TokenizerFile, b: TokenizerFile):
        import tiktoken

        ranks = byte_level_tokens(a.content.value)
        # The same ids as the file's own library gives, several times faster.
        self._a = tiktoken.Encoding("byte level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self._b = b.load()
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        pieces = [(self._b.id_to_piece(i), self._b.is_byte(i)) for i in range(self._b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]
        self.a_lengths = np.array([len(t) for t in self.a_bytes], np.int64)
        self.b_lengths = np.array([len(t) for t in self.b_bytes], np.int64)
        self.texts = [b"%d%c" % (i, end) for table, ends in ((self.a_bytes, b",|"), (self.b_bytes, b",;")) for i in range(len(table)) for end in ends]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of a space and the text by A and by B; none where bytes are lost."""
        if not text:
            return [], []
        want = b" " + text.encode()
        a, b = self._a.encode_ordinary(" " + text), self._b.encode(text)
        same = b"".join(map(self.a_bytes.__getitem__, a)) == want == b"".join(map(self.b_bytes.__getitem__, b))
        return (a, b) if same else ([], [])


def merge_lanes(a_ends: np.ndarray, b_ends: np.ndarray, a: np.ndarray, b: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge many lanes of tokens at once: links as two arrays, and the cuts.

    A lane is a stretch of text that starts and ends where tokens of both sides
    do.  All lanes move together: at each step every lane links the two tokens
    it points to and leaves the one that ends first, or both where they end
    together, which is a cut.  Lanes that reach their ``stop`` drop out.
    """
    links, cuts = ([a[:0]], [b[:0]]), ([a[:0]], [b[:0]])
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        together = a_end == b_end
        for found, tokens in zip((*links, *cuts), (a, b, a[together], b[together])):
            found.append(tokens)
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(np.concatenate(x) for x in (*links, *cuts))


@dataclass
class Alignment:
    """Tokens of some texts, one after the other, with their links and groups."""

    a: np.ndarray
    b: np.ndarray
    a_starts: np.ndarray
    b_starts: np.ndarray
    a_links: np.ndarray
    b_links: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray


def align(pair: TokenizerPair, encoded: list[tuple[list[int], list[int]]], lane_tokens: int = LANE_TOKENS) -> Alignment:
    """Align texts by the byte offsets of their tokens.

    Long texts are cut into lanes at about every ``lane_tokens``-th token, where
    the other side has a token's end too, so that no text holds up the others.
    """
    (a, a_starts), (b, b_starts) = (
        (np.fromiter((i for ids in side for i in ids), np.int64), np.cumsum([0, *map(len, side)])) for side in zip(*encoded)
    )
    a_ends, b_ends = np.cumsum(pair.a_lengths[a]), np.cumsum(pair.b_lengths[b])
    tries = np.arange(lane_tokens, len(a), lane_tokens) - 1
    met = np.searchsorted(b_ends, a_ends[tries])
    shared = b_ends[met] == a_ends[tries]
    first_a = np.union1d(a_starts, tries[shared] + 1)
    first_b = np.union1d(b_starts, met[shared] + 1)
    found = merge_lanes(a_ends, b_ends, first_a[:-1], first_b[:-1], first_a[1:])
    return Alignment(a, b, a_starts, b_starts, *found)


def group_texts(pair: TokenizerPair, found: Alignment) -> Iterator[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``, ids in order."""
    a_last, b_last = np.zeros(len(found.a), np.int64), np.zeros(len(found.b), np.int64)
    a_last[found.a_cuts], b_last[found.b_cuts] = 1, 1
    a_cuts, b_cuts = np.sort(found.a_cuts), np.sort(found.b_cuts)
    # A group's A tokens stand before its B tokens, after all tokens of earlier groups.
    a_slots = np.arange(len(found.a)) + np.r_[0, b_cuts + 1][np.cumsum(a_last) - a_last]
    b_slots = np.arange(len(found.b)) + np.r_[a_cuts + 1, 0][np.cumsum(b_last) - b_last]
    codes = np.empty(len(found.a) + len(found.b), np.int64)
    codes[a_slots] = 2 * found.a + a_last
    codes[b_slots] = 2 * (len(pair.a_bytes) + found.b) + b_last
    starts = found.a_starts + found.b_starts
    for start, stop in zip(starts[:-1], starts[1:]):
        yield b"".join(itemgetter(*codes[start:stop].tolist())(pair.texts))[:-1] if stop > start else b""


def _aligned_block(pair: TokenizerPair, block: int, ids: list[str | None], encoded: list[tuple[list[int], list[int]]]) -> pd.DataFrame:
    """A row per text, and one with the id pairs linked in the block.

    ``used`` and ``times`` say which of the block's pairs a text holds, by
    their place in the sorted list, and how often.
    """
    found = align(pair, encoded)
    texts, width = len(encoded), len(pair.b_bytes)
    owner = np.searchsorted(found.a_starts, found.a_links, side="right") - 1
    pairs = len(pair.a_bytes) * width
    held, times = np.unique(owner * pairs + found.a[found.a_links] * width + found.b[found.b_links], return_counts=True)
    holder, linked = np.divmod(held, pairs)
    known, place, documents = np.unique(linked, return_inverse=True, return_counts=True)
    edges = np.searchsorted(holder, np.arange(texts + 1))
    used, times = place.astype("<u4"), times.astype("<u4")
    rows = pd.DataFrame({
        "block": block, "doc_id": ids, "n_a": np.diff(found.a_starts), "n_b": np.diff(found.b_starts),
        "n_groups": np.bincount(np.searchsorted(found.a_starts, found.a_cuts, side="right") - 1, minlength=texts),
        "n_links": np.bincount(owner, minlength=texts),
        "groups_sha256": [hashlib.sha256(t).hexdigest() if t else "" for t in group_texts(pair, found)],
        "used": [used[i:j].tobytes() for i, j in zip(edges, edges[1:])],
        "times": [times[i:j].tobytes() for i, j in zip(edges, edges[1:])],
        "pairs": None, "documents": None,
    })
    whole = {"block": block, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "pairs": known, "documents": documents}
    return pd.concat([rows, pd.DataFrame([whole | dict.fromkeys(("doc_id", "groups_sha256", "used", "times"))], columns=rows.columns)])


def align_documents(docs: DataFrame, a: TokenizerFile, b: TokenizerFile, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """How two tokenizers' tokens of each text overlap, and how usual that is.

    ``a`` is a byte-level BPE file, ``b`` a sentencepiece model.  Both encode a
    space and the text; strings of special tokens are plain text.  Byte offsets
    where tokens of both end cut a text into groups, and tokens whose bytes
    overlap are linked.  A pair of ids counts the documents of the table that
    hold it linked.

    Texts are aligned in blocks.  What a block needs to know of the whole table
    is one count per pair of ids that it holds, so pairs are counted and looked
    up by block, not by document.  NULL and empty texts, and texts that a
    tokenizer changes, have no tokens: zeros and an empty ``groups_sha256``.
    Repeated rows count as documents of their own; ``doc_id`` may be NULL or
    repeated; other columns are ignored; an empty table gives an empty result.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose count is the highest of their A id, ties included),
    ``count_sum`` (over links) and ``groups_sha256``.
    """
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, block = TokenizerPair(a, b), TaskContext.get().partitionId() << 32
        ids, encoded, chars = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id)
                encoded.append(pair.encode(text))
                chars += len(text or "")
                if chars >= block_chars:
                    yield _aligned_block(pair, block, ids, encoded)
                    ids, encoded, chars, block = [], [], 0, block + 1
        if ids:
            yield _aligned_block(pair, block, ids, encoded)

    # As text, since pandas would turn a column of ids with a NULL into floats.
    named = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    blocks = written(named.mapInPandas(run, _STORED), "aligned")
    asked = blocks.where("pairs IS NOT NULL").selectExpr("block AS of_block", "inline(arrays_zip(pairs, documents))")
    counts = asked.groupBy("pairs").agg(F.sum("documents").alias("count"))
    width = b.load().vocab_size()
    best = f"count = max(count) OVER (PARTITION BY pairs DIV {width}) AS best"  # at most one row per id of B
    counts = written(counts.selectExpr("pairs AS pair", "count", best), "pairs")
    answers = asked.join(counts, F.col("pairs") == F.col("pair")).select("of_block", "pair", "count", "best")

    def look_up(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("pair")
        count, best = known["count"].to_numpy(), known["best"].to_numpy().astype(np.int64)
        links = [(np.frombuffer(u, "<u4"), np.frombuffer(t, "<u4").astype(np.int64)) for u, t in zip(texts["used"], texts["times"])]
        sums = {"n_best": [int(best[u] @ t) for u, t in links], "count_sum": [int(count[u] @ t) for u, t in links]}
        return texts.drop(columns=["block", "used", "times"]).assign(**sums)

    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    texts = blocks.where("pairs IS NULL").select("block", "used", "times", *columns)
    out = "doc_id string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint"
    found = texts.groupBy("block").cogroup(answers.groupBy("of_block")).applyInPandas(look_up, out)
    return found.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
