"""Token counts that follow edits without encoding whole documents again.

The pre-tokens of a document (the pieces that a byte-pair encoder never joins)
lie in the leaves of a segment tree, whose nodes hold the characters and tokens
below them. An edit re-encodes the leaves it touches, with what may depend on
them before and behind, and updates the sums on the way to the root.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradelake.llm.text import text_batches

#: How the tokenizer parts text before it encodes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens in a leaf of a new tree.
LEAF = 32
TREE = "chars:array<int>,tokens:array<int>"


class PieceCounts(dict):
    """Tokens in each pre-token, remembered up to ``most`` of them."""

    def __init__(self, ranks: bytes, most: int = 500_000):
        import regex
        import tiktoken

        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in pairs}).encode_ordinary
        self.pattern, self.most = regex.compile(PATTERN), most

    def __missing__(self, piece: str) -> int:
        n = len(self.encode(piece))
        if len(piece) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[piece] = n
        return n


@lru_cache(maxsize=1)
def piece_counts(ranks: bytes) -> PieceCounts:
    """One memory of counts for each worker process."""
    return PieceCounts(ranks)


class TokenTree:
    """Sums of characters and tokens as heaps: the children of node ``i`` are ``2 i`` and ``2 i + 1``, the root is 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens, self.size = chars, tokens, len(chars) // 2

    @classmethod
    def of(cls, text: str, counts: PieceCounts) -> TokenTree:
        pieces = counts.pattern.findall(text)
        leaves = max(-(-len(pieces) // LEAF), 1)
        size = 1 << (leaves - 1).bit_length()
        chars, tokens = np.zeros(2 * size, np.int32), np.zeros(2 * size, np.int32)
        if pieces:
            starts = np.arange(0, len(pieces), LEAF)
            chars[size:size + leaves] = np.add.reduceat(np.fromiter(map(len, pieces), np.int32, len(pieces)), starts)
            tokens[size:size + leaves] = np.add.reduceat(np.fromiter(map(counts.__getitem__, pieces), np.int32, len(pieces)), starts)
        for sums in (chars, tokens):
            level = size
            while level > 1:
                sums[level // 2:level] = sums[level:2 * level:2] + sums[level + 1:2 * level:2]
                level //= 2
        return cls(chars, tokens)

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The node of the leaf that holds the character at ``place``, and the leaf's first character."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if place - start >= self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Set a leaf and carry the difference up to the root."""
        for sums, value in ((self.chars, chars), (self.tokens, tokens)):
            change, node = value - int(sums[leaf]), leaf
            while change and node:
                sums[node] += change
                node //= 2

    def edit(self, text: str, start: int, end: int, new: str, counts: PieceCounts) -> tuple[str, int]:
        """The text with ``text[start:end]`` replaced, and how many pre-tokens were encoded for it."""
        # A pre-token depends on two characters past its end at most: spaces leave their last one to a word behind them.
        first, begin = self.leaf_at(max(start - 2, 0))
        last, last_begin = self.leaf_at(min(end, max(len(text) - 1, 0)))
        shift = len(new) - (end - start)
        stop = last_begin + int(self.chars[last]) + shift
        text = text[:start] + new + text[end:]
        pieces, place = [], begin
        if stop > begin:
            for piece in counts.pattern.finditer(text, begin):
                pieces.append(piece[0])
                place = piece.end()
                # The old pieces go on from where a new one ends on an old border.
                while place > stop and last + 1 < 2 * self.size:
                    last += 1
                    stop += int(self.chars[last])
                if place == stop:
                    break
        for k, leaf in enumerate(range(first, last + 1)):
            own = pieces[k * LEAF:] if leaf == last else pieces[k * LEAF:(k + 1) * LEAF]
            self.put(leaf, sum(map(len, own)), sum(counts[p] for p in own))
        return text, len(pieces)


def _trees(trees: list[TokenTree]) -> list[pa.Array]:
    return [pa.array([x.tolist() for x in column], pa.list_(pa.int32()))
            for column in ([t.chars for t in trees], [t.tokens for t in trees])]


def count_tokens(docs: DataFrame, ranks: str, id_column: str = "doc_id", text: str = "text",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """The id, the text, the ``keep`` columns, and the text's tree: ``chars`` and ``tokens`` (the total is ``tokens[1]``).

    ``ranks`` is the path of a rank file. Null texts are empty and have no
    tokens; repeated rows are counted alike; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())
    columns = [id_column, *keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = piece_counts(shared.value)
        for batch in text_batches(batches, text):
            whole = [t or "" for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(whole, pa.string()), *_trees([TokenTree.of(t, counts) for t in whole])],
                names=[*columns, text, "chars", "tokens"])

    rows = docs.select(*columns, text)
    return rows.mapInArrow(run, f"{rows.schema.simpleString()[7:-1]},{TREE}")


def apply_edits(counted: DataFrame, ranks: str, edits: str = "edits", id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of :func:`count_tokens` after their edits, with the updated trees.

    ``edits`` holds ``array<struct<start:int,end:int,text:string>>``: what
    replaces the characters from ``start`` to before ``end`` of the text as it
    was. Adds ``n_before`` and ``n_tokens``, the tokens before and after, and
    ``n_encoded``, the pre-tokens encoded for the edits. Places beyond the text
    mean its end. Null edits, and those that begin before an earlier one ends,
    change nothing; a null replacement is empty.
    """
    shared = counted.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = piece_counts(shared.value)
        for batch in text_batches(batches, text):
            whole, trees, before, encoded = [], [], [], []
            columns = (batch.column(c).to_pylist() for c in (text, "chars", "tokens", edits))
            for t, chars, tokens, own in zip(*columns, strict=True):
                tree, n = TokenTree(np.array(chars, np.int32), np.array(tokens, np.int32)), 0
                before.append(int(tree.tokens[1]))
                for start, end, new in reversed(_in_order(own, len(t))):
                    t, more = tree.edit(t, start, end, new, counts)
                    n += more
                whole.append(t), trees.append(tree), encoded.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(whole, pa.string()), *_trees(trees), pa.array(before, pa.int64()),
                 pa.array([int(t.tokens[1]) for t in trees], pa.int64()), pa.array(encoded, pa.int64())],
                names=[id_column, text, "chars", "tokens", "n_before", "n_tokens", "n_encoded"])

    rows = counted.select(id_column, text, "chars", "tokens", edits)
    kinds = rows.drop(edits).schema.simpleString()[7:-1]
    return rows.mapInArrow(run, f"{kinds},n_before:long,n_tokens:long,n_encoded:long")


def _in_order(edits: list[dict] | None, length: int) -> list[tuple[int, int, str]]:
    """Edits sorted by place and moved into the text, without those that overlap an earlier one as given."""
    out, last = [], (-1, -1)
    known = [e for e in edits or [] if e and e["start"] is not None and e["end"] is not None]
    for e in sorted(known, key=lambda e: (e["start"], e["end"], e["text"] or "")):
        if e["start"] > last[0] and e["start"] >= last[1]:
            last = e["start"], e["end"]
            start = min(max(e["start"], 0), length)
            out.append((start, min(max(e["end"], start), length), e["text"] or ""))
    return out
