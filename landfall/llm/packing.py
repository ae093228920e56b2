"""Token sequences of fixed length packed from documents by histogram."""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from landfall.llm.storage import bound_batches, stored
from landfall.llm.tokenizer_files import TokenizerFile

SEQUENCE_TOKENS = 2048
END_ID = 1
BATCH_CHARS = 4_000_000
_PIECES = "doc_id bigint, unnamed boolean, start bigint, length bigint, doc_tokens bigint, ids binary, task int, nth bigint"


# Lower-case letters of ASCII and Latin-1, then any ASCII punctuation.
_PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class WordEncoder:
    """Ids of whole texts for a byte-level tokenizer of lower-cased words.

    No token of such a tokenizer spans white space or joins a letter to
    punctuation behind it.  Each distinct word is therefore encoded once, and
    a text's ids are those of its words in order, as little-endian 32-bit
    bytes.
    """

    LIMIT = 1_000_000

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        added = tokenizer.get_added_tokens_decoder()
        self.mark_id, mark = max(added.items())
        self.mark = mark.content
        self.known: dict[str, bytes] = {}
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {n: as_bytes.pre_tokenize_str(chr(n))[0][0] for n in range(0xDF, 0x100)}

    def learn(self, words: set[str]) -> None:
        """Encode new words: plain ones by the merge rules alone."""
        split = {word: _PLAIN_WORD.fullmatch(word) for word in words}
        ends = {match[2] for match in split.values() if match}
        self.learn_any([*ends.difference(self.known), *(word for word, match in split.items() if not match)])
        merged = self.tokenizer.model.tokenize
        for word, match in split.items():
            if match:
                ids = array("I", [token.id for token in merged(match[1].translate(self.letters))])
                self.known[word] = ids.tobytes() + self.known[match[2]]

    def learn_any(self, words: list[str]) -> None:
        """Encode many words in one call, a special token between them."""
        plain = [word for word in words if self.mark not in word]
        for start in range(0, len(plain), 20_000):
            part = plain[start : start + 20_000]
            ids = np.array(self.tokenizer.encode_batch_fast([self.mark.join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids)) * 4
            data, begin = ids.tobytes(), 0
            for word, end in zip(part, ends.tolist(), strict=True):
                self.known[word] = data[begin:end]
                begin = end + 4
        for word in words:
            if self.mark in word:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
                self.known[word] = np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        # Added tokens are told by their case, so texts that may hold one keep it.
        lowered = [text.encode("utf-8") if "<|" in text else text.encode("utf-8").lower() for text in texts]
        split = pc.ascii_split_whitespace(pa.array(lowered, pa.binary()).cast(pa.string()))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > self.LIMIT:
            self.known.clear()
        self.learn(set(distinct).difference(self.known))

        ids = [self.known[word] for word in distinct]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        word = words.indices.to_numpy()
        counts = lengths[word]
        ends = np.concatenate([[0], np.cumsum(counts)])
        source = np.repeat((np.cumsum(lengths) - lengths)[word] - ends[:-1], counts) + np.arange(ends[-1])
        data = np.frombuffer(b"".join(ids), "<u4")[source].tobytes()
        cuts = (ends[split.offsets.to_numpy()] * 4).tolist()
        return [data[begin:end] for begin, end in zip(cuts, cuts[1:])]


_encoders: dict[str, WordEncoder] = {}


def worker_encoder(tokenizer: TokenizerFile) -> WordEncoder:
    """The tokenizer's encoder of this Python worker.

    Spark gives a worker many tasks in turn, and each finds the words that the
    ones before it have met.
    """
    if tokenizer.digest not in _encoders:
        _encoders.clear()
        _encoders[tokenizer.digest] = WordEncoder(tokenizer.load())
    return _encoders[tokenizer.digest]


def token_pieces(docs: DataFrame, tokenizer: TokenizerFile, sequence_tokens: int, end_id: int) -> DataFrame:
    """Documents' ids, each closed by ``end_id``, cut where a sequence is full.

    ``task`` and ``nth`` number the pieces of each length within a task.
    """
    step = sequence_tokens * 4
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task = worker_encoder(tokenizer), TaskContext.get().partitionId()
        numbered = np.zeros(sequence_tokens + 1, np.int64)
        for batch in batches:
            rows, held, size = [], [], 0
            last = len(batch) - 1
            for at, (doc_id, unnamed, text) in enumerate(zip(batch["doc_id"], batch["unnamed"], batch["text"])):
                held.append((doc_id, unnamed, text))
                size += len(text)
                if size < BATCH_CHARS and at < last:
                    continue
                for (owner, unnamed, _), ids in zip(held, encoder.encode([t for _, _, t in held])):
                    ids += end
                    for begin in range(0, len(ids), step):
                        piece = ids[begin : begin + step]
                        length = len(piece) // 4
                        rows.append((owner, unnamed, begin // 4, length, len(ids) // 4, piece, task, numbered[length]))
                        numbered[length] += 1
                held, size = [], 0
            yield pd.DataFrame(rows, columns=["doc_id", "unnamed", "start", "length", "doc_tokens", "ids", "task", "nth"])

    # pandas would turn a column of ids with a NULL into floats.
    docs = docs.selectExpr("coalesce(CAST(doc_id AS BIGINT), 0) AS doc_id", "doc_id IS NULL AS unnamed", "coalesce(text, '') AS text")
    return docs.mapInPandas(run, _PIECES).withColumn("doc_id", F.expr("if(unnamed, NULL, doc_id)")).drop("unnamed")


def pack_histogram(counts: dict[int, int], sequence_tokens: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packing patterns for a histogram of lengths, shortest pack first.

    Lengths are placed longest first, each into the pack with the most room.
    Packs of one pattern move together, so the work follows the number of
    lengths and patterns, not of pieces.  A pattern is (number of packs,
    [(length, pieces of it per pack)]).
    """
    packs: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    rooms: list[int] = []

    def put(room: int, count: int, pattern: list[tuple[int, int]]) -> None:
        if room not in packs:
            packs[room] = []
            heapq.heappush(rooms, -room)
        packs[room].append((count, pattern))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not rooms or -rooms[0] < length:
                each = sequence_tokens // length
                full, rest = divmod(left, each)
                if full:
                    put(sequence_tokens - each * length, full, [(length, each)])
                if rest:
                    put(sequence_tokens - rest * length, 1, [(length, rest)])
                break
            room = -rooms[0]
            count, pattern = packs[room].pop()
            if not packs[room]:
                del packs[room]
                heapq.heappop(rooms)
            following = -rooms[0] if rooms else 0
            each = max(1, min(left // count, room // length, (room - following) // length))
            used = min(count, left // each)
            put(room - each * length, used, [*pattern, (length, each)])
            if used < count:
                put(room, count - used, pattern)
            left -= used * each
    return [entry for entries in packs.values() for entry in entries]


def _slots(patterns: list[tuple[int, list[tuple[int, int]]]]) -> pd.DataFrame:
    """Runs of ranks of each length with the sequences and offset they take."""
    used: dict[int, int] = {}
    rows, first = [], 0
    for count, pattern in patterns:
        offset = 0
        for length, each in pattern:
            for _ in range(each):
                rows.append((length, used.get(length, 0), first, offset))
                used[length] = used.get(length, 0) + count
                offset += length
        first += count
    return pd.DataFrame(rows, columns=["length", "rank", "sequence_id", "offset"]).sort_values(["length", "rank"])


def place_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of known length.

    Only the histogram (one count per length) reaches the driver.  A piece's
    rank among those of its length, from its task's offset and its number
    within the task, finds its place in the patterns.
    """
    per_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(pack_histogram(counts, sequence_tokens))
    lengths, ranks = slots["length"].to_numpy(np.int64), slots["rank"].to_numpy(np.int64)
    sequences, offsets = slots["sequence_id"].to_numpy(np.int64), slots["offset"].to_numpy(np.int64)
    begins = np.searchsorted(lengths, np.arange(sequence_tokens + 2))
    shared = pieces.sparkSession.sparkContext.broadcast((begins, ranks, sequences, offsets))

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        begins, ranks, sequences, offsets = shared.value
        slot = np.empty(len(length), np.int64)
        lengths, rank = length.to_numpy(), rank.to_numpy()
        for one in np.unique(lengths):
            mine = lengths == one
            low, high = begins[one], begins[one + 1]
            slot[mine] = low + np.searchsorted(ranks[low:high], rank[mine], side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[slot] + rank - ranks[slot], "offset": offsets[slot]})

    find = F.pandas_udf(place, "sequence_id bigint, offset bigint")
    before = per_task.selectExpr(
        "length", "task", "sum(n) OVER (PARTITION BY length ORDER BY task) - n AS earlier"
    )
    columns = [F.col(f"`{c}`") for c in pieces.columns if c not in ("task", "nth")]
    return (
        pieces.join(before, ["length", "task"])
        .withColumn("__place", find("length", F.col("earlier") + F.col("nth")))
        .select(*columns, "__place.sequence_id", "__place.offset")
    )


def pack_documents(
    docs: DataFrame, tokenizer: TokenizerFile, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
    ids_as: str = "ids",
) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences.

    A document is its text's ids and ``end_id``; a NULL or empty text is the
    end id alone.  A document longer than a sequence is cut where a sequence
    is full, so each id lies in exactly one piece.  Repeated rows are packed
    as documents of their own, as are rows without a ``doc_id``; other columns
    are ignored, and an empty table gives an empty result.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` and the SQL expression ``ids_as`` over ``ids``, the piece's ids
    as little-endian 32-bit bytes.
    """
    bound_batches(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, sequence_tokens, end_id)
    kept = pieces.selectExpr("doc_id", "start", "length", "doc_tokens", ids_as, "task", "nth")
    return place_pieces(stored(kept), sequence_tokens)
