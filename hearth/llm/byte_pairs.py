"""Byte-level BPE encoding and streaming decoding with a public vocabulary.

The merge table is compiled, lazily, into a deterministic finite-state transducer from bytes
to token ids. The construction rests on a property of BPE: a token sequence is the encoding of
its bytes exactly if every two neighbours are the encoding of their own bytes. A state is the
last token; the longest vocabulary entry ahead selects the next move. Each prefix of a text has
one encoding, so a move is taken back only within the length of the longest token, and all
earlier tokens are final. States and moves are made when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pieces that are merged separately: contractions, words, numbers, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces are found inside chunks of white space and what follows it, which no piece crosses.
_SPACE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

# Remembered chunks per task; beyond these the later half is forgotten, as frequent words come early.
MAX_CHUNKS = 250_000
# Remembered moves per worker; beyond these the memory starts anew.
MAX_MOVES = 400_000
# Tokens decoded between two yields.
DECODE_TOKENS = 65_536
# Key of a node's number among its branches, which have bytes as keys.
_NUMBER = -1


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by rank from a vocabulary file with a base64 token and a rank per line."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class MergeTransducer:
    """Finite-state transducer from bytes to token ids, made as texts need it."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.split = regex.compile(pattern)
        self.rank = {token: i for i, token in enumerate(tokens)}
        self.longest = max(map(len, tokens))
        # All tokens as a tree of their bytes: the token that ends at a node, and the node before it.
        self.root: dict = {_NUMBER: 0}
        self.ends: dict[int, int] = {}
        self.parent: dict[int, int] = {}
        for i in range(len(tokens)):
            node = self.root
            for byte in tokens[i]:
                if byte not in node:
                    node[byte] = {_NUMBER: len(self.parent) + 1}
                    self.parent[len(self.parent) + 1] = node[_NUMBER]
                node = node[byte]
            self.ends[node[_NUMBER]] = i
        self.edges: dict[tuple[int, bool], list[tuple[bytes, int, int]]] = {}
        # Last token, node and turn in one number; the next token and its length in another, or -1.
        self.moves: dict[int, int] = {}
        self.chunks = _Chunks(self)

    def merged(self, piece: bytes, parts_left: int = 1) -> list[bytes]:
        """Encoding by definition: merge the leftmost pair of the lowest rank until none is
        left, or only ``parts_left`` parts."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        none = len(self.tokens)
        while len(parts) > parts_left:
            ranks = [self.rank.get(a + b, none) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == none:
                break
            i = ranks.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, token: int, right: bool) -> list[tuple[bytes, int, int]]:
        """What stands at one edge of a token while it is merged, last first: the bytes, and
        the ranks at which they appear and are merged on."""
        known = self.edges.get((token, right))
        if known is None:
            part, until, known = self.tokens[token], len(self.tokens), []
            while True:
                since = self.rank[part] if len(part) > 1 else -1
                known.append((part, since, until))
                if len(part) == 1:
                    break
                part, until = self.merged(part, 2)[-1 if right else 0], since
            self.edges[token, right] = known
        return known

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens are the encoding of their joint bytes: nothing at their common
        edge merges across it before it is merged away from it."""
        get = self.rank.get
        for a, a_since, a_until in self._edge(left, True):
            for b, b_since, b_until in self._edge(right, False):
                if a_since < b_until and b_since < a_until:
                    across = get(a + b)
                    if across is not None and across < a_until and across <= b_until:
                        return False
        return True

    def _move(self, last: int, node: int, turn: int) -> int:
        """The ``turn``-th longest token that may follow ``last`` where the bytes ahead lead
        to ``node``, and its length in the last 16 bits; -1 if there is none."""
        while node:
            token = self.ends.get(node)
            if token is not None and (last < 0 or self.fits(last, token)):
                if not turn:
                    return token << 16 | len(self.tokens[token])
                turn -= 1
            node = self.parent[node]
        return -1

    def encode_piece(self, data: bytes) -> list[int]:
        whole = self.rank.get(data)
        if whole is not None:
            return [whole]
        root, moves = self.root, self.moves
        if len(moves) > MAX_MOVES:
            moves.clear()
        at, last, turn, end, longest = 0, -1, 0, len(data), self.longest
        ids, turns = [], []
        while at < end:
            node = root
            for byte in data[at : at + longest]:
                if byte not in node:
                    break
                node = node[byte]
            key = last + 1 << 40 | node[_NUMBER] << 16 | turn
            move = moves.get(key)
            if move is None:
                move = moves[key] = self._move(last, node[_NUMBER], turn)
            if move >= 0:
                turns.append(turn)
                last = move >> 16
                ids.append(last)
                at, turn = at + (move & 0xFFFF), 0
            else:
                at -= len(self.tokens[ids.pop()])
                last, turn = ids[-1] if ids else -1, turns.pop() + 1
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        return np.frombuffer(b"".join(map(self.chunks.__getitem__, _CHUNK.findall(text))), np.int32)

    def forget(self) -> None:
        """Free the chunks remembered from earlier texts. Moves belong to the vocabulary and stay."""
        self.chunks.clear()


class _Chunks(dict):
    """Packed token ids of the chunks seen so far; a missing chunk is encoded on the way."""

    def __init__(self, transducer: MergeTransducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, chunk: str) -> bytes:
        word = chunk[chunk[0] == " " :]
        plain = word.isascii() and word.isalpha()
        pieces = [chunk] if plain else self.transducer.split.findall(chunk)
        if len(pieces) == 1:
            packed = array("i", self.transducer.encode_piece(chunk.encode())).tobytes()
        else:  # a word with marks around it is mostly known without them
            packed = b"".join([self[piece] for piece in pieces])
        if len(chunk) < 64:
            if len(self) >= MAX_CHUNKS:
                for _ in range(MAX_CHUNKS // 2):
                    self.popitem()
            self[chunk] = packed
        return packed


_compiled: dict[tuple[int, str], MergeTransducer] = {}


def _transducer(tokens: list[bytes], pattern: str) -> MergeTransducer:
    """The worker's transducer for a vocabulary; a worker that is reused keeps its tables."""
    key = hash(tuple(tokens)), pattern
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = MergeTransducer(tokens, pattern)
    return _compiled[key]


class TokenBytes:
    """The vocabulary's bytes laid end to end, to look up many tokens at once."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length

    def of(self, ids: np.ndarray) -> bytes:
        length = self.length[ids]
        shift = self.start[ids] - (np.cumsum(length) - length)
        return self.data[np.arange(length.sum()) + np.repeat(shift, length)].tobytes()


def stream_decode(ids: np.ndarray, vocabulary: TokenBytes) -> Iterator[str]:
    """Text of token ids, piece by piece. A character whose bytes are spread over several
    tokens comes with the last of them; bytes that are no UTF-8 become U+FFFD."""
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    for start in range(0, len(ids), DECODE_TOKENS):
        yield utf8.decode(vocabulary.of(ids[start : start + DECODE_TOKENS]))
    yield utf8.decode(b"", True)


def encoder(ranks_path: str, pattern: str = SPLIT_PATTERN):
    """A function from a text column to a column of its token ids (``array<int>``).

    Each match of ``pattern`` is encoded by itself and no special token is recognised. Null
    and empty texts give an empty array. ``ranks_path`` is read where this is called; tasks get
    its contents.
    """
    tokens = read_ranks(ranks_path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = _transducer(tokens, pattern)
        for texts in batches:
            parts = [transducer.encode(text.as_py() or "") for text in texts]
            offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *parts])))
        # Spark keeps the worker for later stages, which need the memory.
        transducer.forget()

    return encode


def round_trip(ranks_path: str, pattern: str = SPLIT_PATTERN):
    """A function from a text column to ``token_ids``, as ``encoder`` gives them, and ``decoded``,
    the text that they decode to. One worker does both, so its tables are in memory once."""
    tokens = read_ranks(ranks_path)

    @F.arrow_udf("struct<token_ids:array<int>,decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer, vocabulary = _transducer(tokens, pattern), TokenBytes(tokens)
        for texts in batches:
            parts = [transducer.encode(text.as_py() or "") for text in texts]
            offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *parts])))
            decoded = pa.array(["".join(stream_decode(part, vocabulary)) for part in parts], pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])
        transducer.forget()

    return both


def decoder(ranks_path: str):
    """A function from a column of token ids to a column of their text; null gives null."""
    tokens = read_ranks(ranks_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = TokenBytes(tokens)
        for lists in batches:
            values = lists.values.to_numpy(zero_copy_only=False)
            ends = lists.offsets.to_numpy()
            yield pa.array(
                [
                    "".join(stream_decode(values[a:b], vocabulary)) if valid else None
                    for a, b, valid in zip(ends[:-1], ends[1:], lists.is_valid().to_pylist())
                ],
                pa.string(),
            )

    return decode


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id column and ``token_ids`` of the whole text."""
    return docs.select(F.col(id_col), encoder(ranks_path)(F.col(text_col).cast("string")).alias("token_ids"))


def ids_digest(ids: Column) -> Column:
    """Lowercase hex SHA-256 of the decimal ids joined by one space."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)
