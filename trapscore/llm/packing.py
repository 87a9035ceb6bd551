"""Best-fit packing of documents into training sequences of several permitted lengths.

Within a partition, pieces are placed from the longest to the shortest into the
open sequence that they fill best. When none has room, a new sequence is opened
at the length that promises the lowest cost per token, given the pieces that are
still to come. At the end every sequence shrinks to the smallest permitted length
that holds its contents.

Only lengths are kept in memory, never texts, and partitions are packed on their
own, so nothing is shuffled. Token ids, if they are wanted, wait in a scratch file of
the task until all its documents have their places.
"""

from __future__ import annotations

import tempfile
from bisect import bisect_left, insort
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from trapscore.llm.texts import text_slices
from trapscore.llm.vocab import byte_encoding, byte_ids, vocabulary_path
from trapscore.sources.tables import read_table

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
#: Fixed cost of a sequence, in tokens, whatever its length.
OVERHEAD = 32
_OUTPUT_PIECES = 1024


def best_fit(lengths: np.ndarray, sizes: tuple[int, ...], overhead: int = OVERHEAD
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces no longer than the largest size.

    Returns each piece's bin, its offset in the bin, and each bin's final size.
    """
    sizes = sorted(sizes)
    # Tokens in pieces of up to each length: what could still fill a gap of that length.
    filling = np.cumsum(np.bincount(lengths, minlength=sizes[-1] + 1) * np.arange(sizes[-1] + 1)).tolist()
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used: list[int] = []
    rooms: list[int] = []  # distinct free lengths of open bins, ascending
    with_room: dict[int, list[int]] = {}

    def cost(size: int, n: int) -> float:
        gap = size - n
        return (size + overhead) / (n + min(gap, filling[min(gap, n)]))

    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        k = bisect_left(rooms, n)
        if k < len(rooms):
            room = rooms[k]
            b = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], rooms[k]
        else:
            room = min((s for s in sizes if s >= n), key=lambda s: cost(s, n))
            b = len(used)
            used.append(0)
        bins[i], offsets[i] = b, used[b]
        used[b] += n
        if room > n:
            if room - n not in with_room:
                insort(rooms, room - n)
            with_room.setdefault(room - n, []).append(b)
    return bins, offsets, np.array(sizes, np.int64)[np.searchsorted(sizes, used)]


def pack(docs: DataFrame, sizes: tuple[int, ...] = SEQUENCE_LENGTHS, vocabulary: str | None = None,
         with_tokens: bool = False) -> DataFrame:
    """Where every token of every document goes.

    One row per piece: the document, the piece's first token and number of tokens,
    and the sequence, its length and the piece's offset in it. Every document ends
    with an end token, so an empty or null text has length one. A document longer
    than the largest sequence is cut into pieces that fill whole sequences, and a rest.
    ``with_tokens`` adds the ids of each piece as ``tokens``; the end token's id follows
    the last one of the vocabulary.
    """
    path, largest = vocabulary_path("byte_bpe_50k.tiktoken", vocabulary), max(sizes)

    def encode(batches, ids: list, scratch):
        """Number of tokens of each document; ``ids`` receives the documents and ``scratch`` the tokens."""
        encoding = byte_encoding(path)
        for rows, texts in text_slices(batches):
            ids.append(rows.column("doc_id"))
            for text in texts:
                tokens = byte_ids(encoding, text.decode("utf-8", "replace"))
                if scratch:
                    np.array([*tokens, encoding.max_token_value + 1], np.int32).tofile(scratch)
                yield len(tokens) + 1

    def run(batches):
        ids: list[pa.Array] = []
        with tempfile.TemporaryFile() if with_tokens else nullcontext() as scratch:
            tokens = np.fromiter(encode(batches, ids, scratch), np.int64)
            if not len(tokens):
                return
            pieces = -(-tokens // largest)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * largest
            lengths = np.minimum(tokens[doc] - start, largest)
            bins, offsets, final = best_fit(lengths, sizes)
            placed = pa.RecordBatch.from_pydict({
                "doc_id": pa.chunked_array(ids).combine_chunks().take(pa.array(doc)),
                "first_token": start, "n_tokens": lengths, "sequence_id": bins + (TaskContext.get().partitionId() << 33),
                "sequence_length": final[bins], "offset": offsets})
            if not scratch:
                yield placed
                return
            scratch.seek(0)  # pieces follow each other in the order in which their tokens were written
            for at in range(0, len(placed), _OUTPUT_PIECES):
                part = placed.slice(at, _OUTPUT_PIECES)
                ends = np.concatenate(([0], np.cumsum(lengths[at:at + _OUTPUT_PIECES]))).astype(np.int32)
                found = pa.ListArray.from_arrays(ends, np.fromfile(scratch, np.int32, int(ends[-1])))
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, first_token long, n_tokens long, sequence_id long, sequence_length long, offset long"
    return docs.select("doc_id", "text").mapInArrow(run, schema + (", tokens array<int>" if with_tokens else ""))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 512 to 4096 tokens."""
    return pack(read_table(spark, sf_dir, "documents"))
