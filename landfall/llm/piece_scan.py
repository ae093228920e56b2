"""SentencePiece encoding of giant documents by a parallel scan over chunks.

A BPE model gives a text exactly one segmentation: the one whose neighbouring
pieces, merged on their own, stay as they are.  So a path through the pieces of
a text weighs 0 if all its neighbours are allowed and minus infinity if not,
and the best path is the model's encoding.  In this max-plus form a chunk of
the text is a matrix from the piece that covers its left edge to the piece that
covers its right edge.  Chunks are weighed apart, their matrices combined in
order, and each chunk is then segmented between the two edges found for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.storage import bound_batches, stored
from landfall.llm.tokenizer_files import TokenizerFile

CHUNK_CHARS = 16_384
BATCH_CHARS = 4_000_000
SPACE = "▁"
START = 0


class PieceScanner:
    """Segments chunks of normalised text exactly as the model's library does."""

    def __init__(self, tokenizer: TokenizerFile) -> None:
        self.model = model = tokenizer.load()
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        self.score = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.longest = max(map(len, self.score))
        self.joined = {p[i : i + 2] for p in self.score for i in range(len(p) - 1)}
        # A character that no piece holds parts a text without changing it.
        held = set("".join(self.score))
        self.guard = next(c for c in "\n\t\x0b\x0c\x01" if c not in held)
        self.guard_ids = model.encode(self.guard)
        self.allowed = lru_cache(1 << 20)(self._allowed)

    def merged(self, text: str) -> list[str]:
        """Byte pairs of a short text merged by score, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.score.get(parts[i] + parts[i + 1], -np.inf), -i))
            if parts[best] + parts[best + 1] not in self.score:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _allowed(self, left: str, right: str) -> bool:
        return self.merged(left + right) == [left, right]

    def parted(self, text: str, at: int) -> bool:
        """Whether no piece can cover both sides of a place in a text."""
        return text[at - 1 : at + 1] not in self.joined

    def walk(self, text: str, begin: int, end: int, before: str, like: list[int] | None = None) -> list[int]:
        """Length of the last piece of the allowed path to each place, or 0.

        Paths start at ``begin`` behind the piece ``before`` (empty: the text's
        start).  Once the last places agree with those of the walk ``like``,
        the rest does too.
        """
        last = [0] * (end + 1)
        for at in range(begin + 1, end + 1):
            for start in range(max(begin, at - self.longest), at):
                if start > begin and not last[start]:
                    continue
                piece = text[start:at]
                if at - start > 1 and piece not in self.score:
                    continue
                left = text[start - last[start] : start] if start > begin else before
                if not left or self.allowed(left, piece):
                    last[at] = at - start
                    break
            if like and at % 64 == 0 and at - begin > 64 and last[at - self.longest : at + 1] == like[at - self.longest : at + 1]:
                return last[: at + 1] + like[at + 1 :]
        return last

    def leaving(self, text: str, last: list[int], begin: int, edge: int, before: str) -> list[int]:
        """States of the pieces that allowed paths have across ``edge``."""
        found = []
        for start in range(max(begin, edge - self.longest), edge):
            if start > begin and not last[start]:
                continue
            left = text[start - last[start] : start] if start > begin else before
            for stop in range(edge, min(len(text), start + self.longest) + 1):
                piece = text[start:stop]
                if (len(piece) == 1 or piece in self.score) and (not left or self.allowed(left, piece)):
                    found.append(self.state(edge - start, stop - edge))
        return found

    def state(self, before: int, behind: int) -> int:
        """A piece by the characters it has before and behind an edge."""
        return before * (self.longest + 1) + behind

    def entering(self, text: str, edge: int) -> list[int]:
        """States of all pieces that could lie across the left edge."""
        if not edge:
            return [START]
        spans = [(a, b) for a in range(max(0, edge - self.longest), edge) for b in range(edge, min(len(text), a + self.longest) + 1)]
        return [self.state(edge - a, b - edge) for a, b in spans if b - a == 1 or text[a:b] in self.score]

    def entry(self, text: str, edge: int, state: int) -> tuple[int, str]:
        """Where a chunk's own pieces begin, and the piece before them."""
        before, behind = divmod(state, self.longest + 1)
        return edge + behind, text[edge - before : edge + behind]

    def sure_places(self, text: str, left: int, right: int) -> tuple[int, int] | None:
        """First and last place inside a chunk where every path has an edge."""
        first = next((i for i in range(left + self.longest, right) if self.parted(text, i)), None)
        if first is None:
            return None
        return first, next(i for i in range(right - 1, first - 1, -1) if self.parted(text, i))

    def matrix(self, text: str, left: int, right: int) -> list[int]:
        """Allowed (entering, leaving) states of a chunk, as flat pairs."""
        sure, pairs, like = self.sure_places(text, left, right), [], None
        leave = self.leaving(text, self.walk(text, sure[1], right, ""), sure[1], right, "") if sure else []
        for state in self.entering(text, left):
            begin, before = self.entry(text, left, state)
            if sure:
                reaches = begin == sure[0] or self.walk(text, begin, sure[0], before)[sure[0]]
                found = leave if reaches else []
            else:
                last = self.walk(text, begin, right, before, like)
                like = like or last
                found = self.leaving(text, last, begin, right, before)
            pairs += [number for out in found for number in (state, out)]
        return pairs

    def back(self, text: str, begin: int, end: int, before: str) -> list[str]:
        """Pieces of the allowed path from ``begin`` to ``end``."""
        last, pieces = self.walk(text, begin, end, before), []
        while end > begin:
            pieces.append(text[end - last[end] : end])
            end -= last[end]
        return pieces[::-1]

    def ids(self, pieces: list[str]) -> list[int]:
        """Ids of pieces; a character without one is spelled in bytes."""
        known = [[self.model.piece_to_id(p)] if p in self.score else self.inner_ids(p) for p in pieces]
        return [i for one in known for i in one]

    def inner_ids(self, text: str) -> list[int]:
        """The library's ids of a text between two sure places."""
        return self.model.encode(self.guard + text)[len(self.guard_ids) :]

    def segment(self, text: str, left: int, right: int, enter: int, leave: int) -> list[int]:
        """Ids of the pieces that begin in a chunk, given its edge states."""
        begin, before = self.entry(text, left, enter)
        crossing, behind = divmod(leave, self.longest + 1)
        end = right - crossing
        tail = [text[end : right + behind]]
        sure = self.sure_places(text, left, right)
        if not sure or sure[0] > end:
            return self.ids(self.back(text, begin, end, before) + tail)
        head = self.back(text, begin, sure[0], before)
        stop = min(sure[1], end)
        return self.ids(head) + self.inner_ids(text[sure[0] : stop]) + self.ids(self.back(text, stop, end, "") + tail)

    def text_of(self, ids: list[int], first: bool) -> str:
        """The text of a chunk's ids; only a document's first has a prefix."""
        return self.model.decode(ids) if first else self.model.decode([*self.guard_ids, *ids])[1:]


def combine(left: list[int], right: list[int]) -> list[int]:
    """Max-plus product of two matrices of allowed states (associative)."""
    after: dict[int, list[int]] = {}
    for state, out in zip(right[::2], right[1::2]):
        after.setdefault(state, []).append(out)
    pairs = {(state, out) for state, middle in zip(left[::2], left[1::2]) for out in after.get(middle, ())}
    return [number for pair in sorted(pairs) for number in pair]


def edge_states(matrices: list[list[int]]) -> tuple[list[int], list[int]]:
    """The states in which the one allowed path enters and leaves each chunk."""
    from_start = list(accumulate(matrices, combine))
    to_end = list(accumulate(reversed(matrices), lambda later, earlier: combine(earlier, later)))[::-1]
    edges = [START]
    for reached, ahead in zip(from_start, to_end[1:]):
        edges.append((set(reached[1::2]) & set(ahead[::2])).pop())
    return edges, [*edges[1:], from_start[-1][1]]


def encode_documents(docs: DataFrame, tokenizer: TokenizerFile, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Ids of every whole text as the model's library gives them, by chunk.

    Texts under two chunks are encoded in one go; longer ones are cut, and
    their chunks spread over the cluster.  A piece belongs to the chunk it
    begins in.  A NULL or empty text has one chunk without ids.  Repeated rows
    are encoded as rows of their own, as are rows without a ``doc_id``; other
    columns are ignored, and an empty table gives an empty result.

    Returns ``doc_id``, ``chunk`` (from 0) and ``ids``.
    """
    bound_batches(docs.sparkSession)
    out = "doc_id bigint, unnamed boolean, chunk int, ids array<int>"
    # pandas would turn a column of ids with a NULL into floats.
    docs = docs.selectExpr("coalesce(CAST(doc_id AS BIGINT), 0) AS doc_id", "doc_id IS NULL AS unnamed", "coalesce(text, '') AS text")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = tokenizer.load()
        for batch in batches:
            parts = np.cumsum(batch["text"].str.len().to_numpy()) // BATCH_CHARS
            for _, part in batch.groupby(parts):
                yield pd.DataFrame({"doc_id": part["doc_id"], "unnamed": part["unnamed"], "chunk": 0, "ids": model.encode(part["text"].tolist(), num_threads=1)})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reach = PieceScanner(tokenizer).longest
        for batch in batches:
            for row, doc_id, unnamed, text in zip(batch["row"], batch["doc_id"], batch["unnamed"], batch["text"]):
                text = SPACE + text.replace(" ", SPACE)
                edges = [*range(0, len(text) - chunk_chars + 1, chunk_chars), len(text)]
                lows = [max(0, edge - reach) for edge in edges]
                yield pd.DataFrame({
                    "row": row, "doc_id": doc_id, "unnamed": unnamed, "chunk": range(len(edges) - 1),
                    "text": [text[low : end + reach] for low, end in zip(lows, edges[1:])],
                    "left": [edge - low for low, edge in zip(lows, edges[:-1])],
                    "right": [end - low for low, end in zip(lows, edges[1:])],
                })

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = PieceScanner(tokenizer)
        for batch in batches:
            moves = [scanner.matrix(*chunk) for chunk in zip(batch["text"], batch["left"], batch["right"])]
            yield pd.DataFrame({"row": batch["row"], "chunk": batch["chunk"], "moves": moves})

    def resolve(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("chunk")
        enter, leave = edge_states([list(m) for m in chunks["moves"]])
        return pd.DataFrame({"row": chunks["row"], "chunk": chunks["chunk"], "enter": enter, "leave": leave})

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = PieceScanner(tokenizer)
        for batch in batches:
            columns = (batch[c] for c in ("text", "left", "right", "enter", "leave"))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "unnamed": batch["unnamed"], "chunk": batch["chunk"], "ids": [scanner.segment(*c) for c in zip(*columns)]})

    giant = F.length("text") >= 2 * chunk_chars
    whole = docs.where(~giant).mapInPandas(encode, out)
    columns = "row bigint, doc_id bigint, unnamed boolean, chunk int, text string, left int, right int"
    chunks = docs.where(giant).select(F.monotonically_increasing_id().alias("row"), "doc_id", "unnamed", "text").mapInPandas(cut, columns)
    chunks = stored(chunks.repartition("row", "chunk"))
    # A text's matrices are a few numbers per chunk, and a text has under 2^31 bytes.
    moves = chunks.mapInPandas(weigh, "row bigint, chunk int, moves array<int>")
    edges = moves.groupBy("row").applyInPandas(resolve, "row bigint, chunk int, enter int, leave int")
    encoded = whole.union(chunks.join(edges, ["row", "chunk"]).mapInPandas(trace, out))
    return encoded.selectExpr("if(unnamed, NULL, doc_id) AS doc_id", "chunk", "ids")


def decode_chunks(encoded: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add each chunk's ``text``; a document's chunks in order give its text."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = PieceScanner(tokenizer)
        for batch in batches:
            texts = [scanner.text_of(ids.tolist(), chunk == 0) for ids, chunk in zip(batch["ids"], batch["chunk"])]
            yield batch.assign(text=texts)

    named = encoded.selectExpr("coalesce(doc_id, 0) AS doc_id", "doc_id IS NULL AS unnamed", "chunk", "ids")
    decoded = named.mapInPandas(decode, "doc_id bigint, unnamed boolean, chunk int, ids array<int>, text string")
    return decoded.selectExpr("if(unnamed, NULL, doc_id) AS doc_id", "chunk", "ids", "text")
