"""Token files: the token ids of every document, compressed one by one with a shared dictionary.

Short documents compress badly alone and are slow to reach inside large frames.
Here every document is its own zstandard frame, and all frames share a
dictionary trained on serialized id arrays, so each stays small and can be read
without its neighbours.

A file set is a folder with two Parquet tables:

* ``dictionary``: the dictionary and its hash, one row;
* ``blocks``: runs of documents in ascending ``doc_id`` order. ``part`` and ``seq``
  order the blocks. Document ``i`` of a block has the id ``doc_ids[i]``,
  ``tokens[i]`` ids and the frame ``frames[offsets[i]:offsets[i + 1]]``, which holds
  little-endian unsigned 32-bit integers. ``dictionary`` names the dictionary used.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trapscore.llm.texts import Words, text_slices
from trapscore.llm.vocab import vocabulary_path, word_tokenizer
from trapscore.session import checkpoint_root
from trapscore.sources.tables import read_table

END_ID = 2
#: The dictionary is trained on so many documents at most; every document is encoded.
SAMPLE_ROWS = 1000
DICTIONARY_BYTES = 1 << 16
#: A special token of the vocabulary; between words it keeps their ids apart.
_BREAK = "<|endoftext|>"

#: Texts with these bytes keep their case and are cut at white space only. Special tokens are written with "<|". The
#: others begin combining marks (U+0300 to U+037F): some of these join a small letter but not its capital, and the
#: vocabulary joins before it lowers.
_WHOLE = (b"<|", b"\xcc", b"\xcd")

#: Kinds of bytes: 1 letter, 2 digit, 3 other. Words with a byte of kind 0 (not ASCII, or an apostrophe, behind which
#: the vocabulary knows endings such as 's) stay in one piece.
_KINDS = np.full(256, 3, np.int8)
_KINDS[[*range(65, 91), *range(97, 123)]] = 1
_KINDS[48:58] = 2
_KINDS[[39, *range(128, 256)]] = 0


class Pieces(Words):
    """Parts of words that the vocabulary encodes apart: runs of letters, single digits and runs of other signs."""

    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = super()._spans()
        kinds = _KINDS[self.data]
        cuts = 1 + np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == 2))
        word = np.searchsorted(starts, cuts, "right") - 1
        whole = np.zeros(len(starts) + 1, bool)
        whole[np.searchsorted(starts, np.flatnonzero(kinds == 0), "right") - 1] = True
        inner = (word >= 0) & ~whole[word]
        inner[inner] = (cuts[inner] > starts[word[inner]]) & (cuts[inner] < ends[word[inner]])
        cuts = cuts[inner]
        return np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))


class Known:
    """Ids of the pieces that a process met first, found by two places in a table of their hashes."""

    PLACES = 1 << 21
    MOST_IDS = 1 << 24

    def __init__(self):
        self.hashes = np.zeros(self.PLACES, np.uint64)
        self.at, self.n = np.zeros(self.PLACES, np.int64), np.zeros(self.PLACES, np.int64)
        self.ids = np.empty(0, "<u4")

    def _places(self, hashes: np.ndarray):
        for shift in (0, 32):
            yield ((hashes >> np.uint64(shift)) & np.uint64(self.PLACES - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece begin (-1: not known) and how many it has."""
        first, second = self._places(hashes)
        place = np.where(self.hashes[first] == hashes, first, second)
        found = self.hashes[place] == hashes
        return np.where(found, self.at[place], -1), self.n[place]

    def add(self, hashes: np.ndarray, ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Append the ids of new pieces, and remember the pieces whose places are free."""
        n = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        at = len(self.ids) + np.cumsum(n) - n
        self.ids = np.concatenate((self.ids, np.frombuffer(b"".join(ids), "<u4")))
        left = np.arange(len(hashes))
        for place in self._places(hashes):
            left = left[self.hashes[place[left]] == 0]
            self.hashes[place[left]], self.at[place[left]], self.n[place[left]] = hashes[left], at[left], n[left]
            left = left[self.hashes[place[left]] != hashes[left]]
        return at, n


_known: dict[str, Known] = {}


def _encode_words(words: list[bytes], tokenizer) -> list[bytes]:
    """Serialized ids of each word; sixteen words share a call."""
    texts = [w.decode("utf-8", "replace") for w in words]
    joined = [_BREAK.join(texts[i:i + 16]) + _BREAK for i in range(0, len(texts), 16)]
    found = [e.ids for e in tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
    ids = np.fromiter((i for part in found for i in part), "<u4", sum(map(len, found)))
    ends = np.flatnonzero(ids == tokenizer.token_to_id(_BREAK))
    data = ids.tobytes()
    return [data[4 * a:4 * b] for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist())]


def _encode_pieces(pieces: list[bytes], tokenizer) -> list[bytes]:
    """Serialized ids of each piece.

    Runs of small letters go straight to the merges: nothing in them is to be normalised or cut.
    Pieces that hold a special token are encoded alone.
    """
    out, plain, merge = [b""] * len(pieces), [], tokenizer.model.tokenize
    for i, piece in enumerate(pieces):
        if piece.isalpha() and piece.islower():
            out[i] = np.array([token.id for token in merge(piece.decode())], "<u4").tobytes()
        elif _BREAK.encode() in piece:
            found = tokenizer.encode(piece.decode("utf-8", "replace"), add_special_tokens=False).ids
            out[i] = np.array(found, "<u4").tobytes()
        else:
            plain.append(i)
    for i, ids in zip(plain, _encode_words([pieces[i] for i in plain], tokenizer) if plain else []):
        out[i] = ids
    return out


def _encode_run(texts: list[bytes], path: str, cut: type[Words]) -> list[bytes]:
    pieces = cut(texts)
    if path not in _known or len(_known[path].ids) > Known.MOST_IDS:
        _known[path] = Known()
    known = _known[path]
    at, n = known.find(pieces.hashes)
    new = np.flatnonzero(at < 0)
    if len(new):
        hashes, first, which = np.unique(pieces.hashes[new], return_index=True, return_inverse=True)
        data = pieces.data.tobytes()
        spans = zip(pieces.starts[new[first]].tolist(), pieces.ends[new[first]].tolist())
        new_at, new_n = known.add(hashes, _encode_pieces([data[a:b] for a, b in spans], word_tokenizer(path)))
        at[new], n[new] = new_at[which], new_n[which]
    ends = np.concatenate(([0], np.cumsum(n)))
    ids = known.ids[np.repeat(at - ends[:-1], n) + np.arange(ends[-1])].tobytes()
    bounds, end = (4 * ends[pieces.offsets]).tolist(), np.array([END_ID], "<u4").tobytes()
    return [ids[a:b] + end for a, b in zip(bounds, bounds[1:])]


def encode(texts: list[bytes], path: str) -> list[bytes]:
    """Serialized ids of each text, closed by the end id.

    The vocabulary ignores case, but for ``_WHOLE`` texts, and never joins characters across
    white space or between letters, digits and other signs. So every distinct piece is encoded
    once, and the texts are put together from its ids.
    """
    whole = [any(map(text.__contains__, _WHOLE)) for text in texts]
    apart = iter(_encode_run([t for t, w in zip(texts, whole) if w], path, Words) if any(whole) else [])
    rest = iter(_encode_run([t.lower() for t, w in zip(texts, whole) if not w], path, Pieces))
    return [next(apart if w else rest) for w in whole]


def train_dictionary(docs: DataFrame, path: str, sample_rows: int = SAMPLE_ROWS) -> bytes:
    """A dictionary from the id arrays of at most ``sample_rows`` documents; empty if they are too few."""
    def run(batches):
        for _, texts in text_slices(batches):
            yield pa.RecordBatch.from_pydict({"ids": encode(texts, path)})

    samples = [bytes(r["ids"]) for r in docs.select("text").limit(sample_rows).mapInArrow(run, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # raised when there is too little to learn from
        return b""


def _codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write(docs: DataFrame, folder: str, vocabulary: str | None = None) -> None:
    """Encode every whole text and write a file set to the new folder ``folder``.

    A null or empty text has the end id alone. Repeated ids keep all their rows,
    ordered by text.
    """
    path = vocabulary_path("word_bpe_49k.json", vocabulary)
    dictionary = train_dictionary(docs, path)
    name = hashlib.sha256(dictionary).hexdigest()
    spark = docs.sparkSession
    spark.createDataFrame([(name, bytearray(dictionary))], "name string, data binary").write.parquet(f"{folder}/dictionary")

    def run(batches):
        compress = zstandard.ZstdCompressor(level=1, **_codec(dictionary)).compress
        part = TaskContext.get().partitionId()
        for seq, (rows, texts) in enumerate(text_slices(batches)):
            ids = encode(texts, path)
            frames = [compress(x) for x in ids]
            yield pa.RecordBatch.from_pydict({
                "part": [part], "seq": [seq],
                "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(rows.schema.field("doc_id").type)),
                "tokens": [[len(x) // 4 for x in ids]],
                "offsets": [np.concatenate(([0], np.cumsum([len(x) for x in frames]))).tolist()],
                "frames": [b"".join(frames)], "dictionary": [name]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
         .mapInArrow(run, f"part long, seq long, doc_ids array<{kind}>, tokens array<long>, "
                          "offsets array<long>, frames binary, dictionary string")
         .write.parquet(f"{folder}/blocks"))


def _dictionary(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    name, data = spark.read.parquet(f"{folder}/dictionary").first()
    return name, bytes(data)


def _frames(batches, codec: dict):
    """Each block with the ids of its documents, decompressed frame by frame."""
    decompress = zstandard.ZstdDecompressor(**codec).decompress
    for batch in batches:
        for block in batch.to_pylist():
            data, at = memoryview(block["frames"]), block["offsets"]
            yield block, (decompress(data[a:b]) for a, b in zip(at, at[1:]))


def summarise(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a file set: where its ids start among all ids, how many it has, and their CRC-32."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    _, dictionary = _dictionary(spark, folder)

    def run(batches):
        for block, found in _frames(batches, _codec(dictionary)):
            tokens = np.array(block["tokens"], np.int64)
            yield pa.RecordBatch.from_pydict({
                "part": np.full(len(tokens), block["part"]), "seq": np.full(len(tokens), block["seq"]),
                "doc_id": pa.array(block["doc_ids"], kind), "before": np.cumsum(tokens) - tokens,
                "n_tokens": tokens, "ids_crc32": [zlib.crc32(x) for x in found]})

    spark_type = blocks.schema["doc_ids"].dataType.elementType
    kind = pa.int32() if spark_type.simpleString() == "int" else pa.int64()
    docs = blocks.drop("dictionary").mapInArrow(
        run, f"part long, seq long, doc_id {spark_type.simpleString()}, before long, n_tokens long, ids_crc32 long")
    # Starts come from block totals: running sums inside each part, and over the few parts.
    sizes = blocks.select("part", "seq", F.aggregate("tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    earlier = (sizes.groupBy("part").agg(F.sum("size").alias("all"))
                    .select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("parts_before")))
    inside = F.sum("size").over(Window.partitionBy("part").orderBy("seq")) - F.col("size")
    starts = sizes.withColumn("blocks_before", inside).join(earlier, "part")
    return docs.join(starts, ["part", "seq"]).select(
        "doc_id", (F.col("parts_before") + F.col("blocks_before") + F.col("before")).alias("start"),
        "n_tokens", "ids_crc32")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[int] | None:
    """The ids of one document: only its own frame is cut out and decompressed."""
    place = F.array_position("doc_ids", F.lit(doc_id)).cast("int")
    row = (spark.read.parquet(f"{folder}/blocks").filter(F.array_contains("doc_ids", doc_id))
                .withColumn("at", F.element_at("offsets", place))
                .withColumn("to", F.element_at("offsets", place + 1))
                .select(F.expr("substring(frames, int(at + 1), int(to - at))").alias("frame")).first())
    if row is None:
        return None
    codec = _codec(_dictionary(spark, folder)[1])
    return np.frombuffer(zstandard.ZstdDecompressor(**codec).decompress(bytes(row["frame"])), "<u4").tolist()


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of all documents to a new file set, and describe each document from what was written."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/token-files-{uuid.uuid4().hex[:12]}"
    write(read_table(spark, sf_dir, "documents"), folder)
    return summarise(spark, folder)
