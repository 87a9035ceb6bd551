"""SentencePiece encoding and decoding by matching the whole vocabulary against a batch at once.

The distinct words of a batch are joined into one text and indexed by a suffix
array. A binary search for every piece of the vocabulary gives the range of
suffixes that begin with it, and so all places where it occurs. Each place is an
edge between two character positions. Sorted by word, merge priority and
position, the edges are then relaxed: in each round every word takes its best
edge that spans exactly two current tokens and joins them, until none is left.

That order is the one of byte-pair encoding, so the ids equal those of the
SentencePiece library for models of that type.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trapscore.llm.texts import text_slices
from trapscore.llm.vocab import piece_model, vocabulary_path
from trapscore.sources.tables import read_table

_DEPTH = 16  # characters that the suffix order looks at: four 64-bit keys of four characters
_SLICE_BYTES = 4 << 20
_CACHED_UNITS = 600_000
#: Stretches that no piece crosses: a run of word marks with the word after it, or a line break.
_UNIT = re.compile("▁*[^▁\n]+|▁+|\n")
#: Longer units need as many rounds as they have merges; the library's queue is better there.
_LONG_UNIT = 200


class Vocabulary:
    """Pieces of a byte-pair model as fixed-width character codes, ready to be searched for."""

    def __init__(self, path: str):
        self.model = model = piece_model(path)
        every = range(model.get_piece_size())
        text = {i: model.id_to_piece(i) for i in every
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        if any(len(p) > _DEPTH or re.search("[^▁]▁|\n", p) for p in text.values()):
            raise ValueError(f"{path}: a piece is too long or crosses words")
        alphabet = sorted({ord(c) for p in text.values() for c in p})
        self.code = np.zeros(0x110000, np.uint64)  # 0: in no piece
        self.code[alphabet] = np.arange(1, len(alphabet) + 1)
        self.single = np.full(len(alphabet) + 1, -1, np.int64)
        for i, p in text.items():
            if len(p) == 1:
                self.single[int(self.code[ord(p)])] = i
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        merged = sorted((i for i in text if len(text[i]) > 1), key=lambda i: (-model.get_score(i), i))
        scores = np.array([model.get_score(i) for i in merged])
        self.ids = np.array(merged, np.int64)
        self.lengths = np.array([len(text[i]) for i in merged], np.int64)
        self.priority = np.concatenate(([0], np.cumsum(scores[1:] != scores[:-1])))
        low = np.zeros((len(merged), _DEPTH), np.uint64)
        high = np.full((len(merged), _DEPTH), 0xFFFF, np.uint64)
        for row, i in enumerate(merged):
            low[row, :len(text[i])] = high[row, :len(text[i])] = self.code[[ord(c) for c in text[i]]]
        self.low, self.high = _keys(low), _keys(high)
        #: Text of every id, for decoding.
        self.spelling = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                         else text.get(i, "").replace("▁", " ").encode() for i in every]


def _keys(codes: np.ndarray) -> np.ndarray:
    """Four characters per 64-bit key, in reading order."""
    parts = codes.reshape(len(codes), -1, 4)
    return (parts[..., 0] << np.uint64(48)) | (parts[..., 1] << np.uint64(32)) | (parts[..., 2] << np.uint64(16)) | parts[..., 3]


vocabulary = lru_cache(maxsize=2)(Vocabulary)


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of the ``_DEPTH`` characters from each, and the 4-character key at every position."""
    padded = np.concatenate((codes, np.zeros(_DEPTH + 4, np.uint64)))
    n = len(codes)
    keys = (padded[:-3] << np.uint64(48)) | (padded[1:-2] << np.uint64(32)) | (padded[2:-1] << np.uint64(16)) | padded[3:]
    compare, width = keys[:n], 4
    while True:
        order = np.argsort(compare)
        if width == _DEPTH:
            return order, keys
        ordered = compare[order]
        rank = np.zeros(n + width, np.uint64)
        rank[order] = np.concatenate(([1], 1 + np.cumsum(ordered[1:] != ordered[:-1]))).astype(np.uint64)
        compare = (rank[:n] << np.uint64(32)) | rank[width:]
        width *= 2


def _search(order: np.ndarray, keys: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """For each wanted string, how many suffixes come before it (``after``: or equal it)."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order), np.int64)
    for _ in range(int(len(order)).bit_length()):
        middle = (low + high) // 2
        at = order[np.minimum(middle, len(order) - 1)]
        less, equal = np.zeros(len(wanted), bool), np.ones(len(wanted), bool)
        for k in range(_DEPTH // 4):
            have = keys[at + 4 * k]
            less |= equal & (have < wanted[:, k])
            equal &= have == wanted[:, k]
        move = (less | equal if after else less) & (low < high)
        low, high = np.where(move, middle + 1, low), np.where(move, high, middle)
    return low


def encode_units(units: list[str], vocab: Vocabulary) -> list[bytes]:
    """Serialized 32-bit ids of each unit, by matching all pieces against all units at once."""
    text = "\n".join(units) + "\n"
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    codes = vocab.code[chars]
    order, keys = suffix_array(codes)
    first, last = _search(order, keys, vocab.low, False), _search(order, keys, vocab.high, True)

    counts = last - first
    piece = np.repeat(np.arange(len(counts)), counts)
    start = order[np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)]
    end = start + vocab.lengths[piece]
    sizes = np.fromiter(map(len, units), np.int64, len(units)) + 1
    unit_starts = np.concatenate(([0], np.cumsum(sizes)))
    unit = np.repeat(np.arange(len(units)), sizes)[start]
    by = np.lexsort((start, (unit << 20) | vocab.priority[piece]))
    start, end, unit, piece = start[by], end[by], unit[by], piece[by]

    boundary = np.ones(len(chars) + 1, bool)
    token = vocab.single[codes.astype(np.int64)]
    while len(start):
        bounds = np.flatnonzero(boundary)
        place = np.cumsum(boundary)[start]  # index of the boundary after start, if start is one
        following = bounds[place]
        alive = boundary[start] & boundary[end] & (following < end)
        start, end, unit, piece, place, following = (x[alive] for x in (start, end, unit, piece, place, following))
        ready = np.flatnonzero(bounds[place + 1] == end)
        best = ready[np.concatenate(([True], np.diff(unit[ready]) != 0))[:len(ready)]]
        if not len(best):
            break
        boundary[following[best]] = False
        token[start[best]] = vocab.ids[piece[best]]

    at = np.flatnonzero(boundary[:-1])
    at = at[~np.isin(at, unit_starts[1:] - 1, assume_unique=True)]
    found = token[at]
    if (found >= 0).all():
        ids, bounds = found, np.searchsorted(at, unit_starts)
    else:  # characters outside the vocabulary become their UTF-8 bytes
        spelled = [[t] if t >= 0 else vocab.bytes[list(text[a].encode())].tolist() for a, t in zip(at.tolist(), found.tolist())]
        ids = np.array([t for ts in spelled for t in ts], np.int64)
        bounds = np.concatenate(([0], np.cumsum([len(ts) for ts in spelled])))[np.searchsorted(at, unit_starts)]
    data = ids.astype("<i4").tobytes()
    return [data[4 * a:4 * b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]


_cache: dict[str, dict[str, bytes]] = {}


def encode(texts: list[str], path: str) -> list[np.ndarray]:
    """Ids of each text."""
    vocab, known = vocabulary(path), _cache.setdefault(path, {})
    units = [_UNIT.findall(vocab.model.normalize(t)) if t else [] for t in texts]
    new = {u for us in units for u in us if u not in known}
    if "\n" in new:
        known["\n"] = vocab.bytes[10:11].astype("<i4").tobytes()
    for u in [u for u in new if len(u) > _LONG_UNIT]:
        # After a line break the library neither adds a word mark nor merges backwards.
        known[u] = np.array(vocab.model.encode("\n" + u.replace("▁", " "))[2:], "<i4").tobytes()
    rest = sorted(new - known.keys())
    if rest:
        known.update(zip(rest, encode_units(rest, vocab)))
    out = [np.frombuffer(b"".join(map(known.__getitem__, us)), "<i4") for us in units]
    if len(known) > _CACHED_UNITS:
        for u in new:
            del known[u]
    return out


def decode(ids: np.ndarray, path: str) -> str:
    """The text of a sequence of ids, without the space that encoding puts in front."""
    spelled = b"".join(map(vocabulary(path).spelling.__getitem__, ids.tolist()))
    return spelled.decode("utf-8", "replace").removeprefix(" ")


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives its text again.

    A null or empty text has no ids. Repeated rows are encoded alike.
    """
    path = vocabulary_path("piece_bpe_32k.model", model)

    def run(batches):
        for rows, texts in text_slices(batches, size=_SLICE_BYTES):
            texts = [t.decode("utf-8", "replace") for t in texts]
            ids = encode(texts, path)
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "n_tokens": counts,
                "ids": pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids])),
                "restored": [decode(i, path) == t for i, t in zip(ids, texts)]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids array<int>, restored boolean")


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in SentencePiece ids."""
    return encode_documents(read_table(spark, sf_dir, "documents"))
