"""Secret scans: credentials found by their form, and random strings found by how badly they tokenize.

Three patterns find assignments to credential names, cloud access keys and long
hexadecimal strings. Secrets without a telling form are found by token
efficiency: a byte-level vocabulary packs words and identifiers into few tokens,
but a random string needs a token for every character or two. A name or path in
front of it or behind it does not hide it, because every stretch of such a run is
looked at. Digests and identifiers of well-known shape are random too, and are
left out of that test.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trapscore.llm.texts import text_slices
from trapscore.llm.vocab import byte_encoding, vocabulary_path
from trapscore.sources.tables import read_table

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
MIN_VALUE = 12
MIN_RANDOM = 20
#: Fewer characters per token than this mark a string as random.
CHARS_PER_TOKEN = 1.9

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_NAMES = ("password", "passwd", "secret", "token", "api")
# A run that is too short cannot hold a longer one, so the limits stand in the patterns.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RANDOM},}}")
# Digests (MD5, SHA-1, SHA-2), UUIDs, and strings of digits and separators alone.
_DIGEST = (r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
           r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})")
_KNOWN = re.compile(_DIGEST + r"|[0-9+/_=-]+")
_KNOWN_PART = re.compile(rf"(?<![A-Za-z0-9]){_DIGEST}(?![A-Za-z0-9])")
_SEPARATORS = "+/_=-"
#: Tokens of so many characters are words, which do not belong to the random string beside them.
_WORD_CHARS = 4


def patterns(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of the three credential patterns, by kind; ends are exclusive."""
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= MIN_VALUE:
                yield "assign", m.start(), m.end()
    for m in _ACCESS.finditer(text):
        yield "access", m.start(), m.end()
    for m in _HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _random_stretches(run: str, encoding) -> Iterator[tuple[int, int]]:
    """Spans inside a run that need many tokens, from separator to separator.

    Tokens of separators alone do not count, or paths of short names would look random.
    """
    parts = [encoding.decode_single_token_bytes(t).decode() for t in encoding.encode_ordinary(run)]
    ends = list(accumulate(map(len, parts), initial=0))
    names = [len(part.strip(_SEPARATORS)) for part in parts]
    chars, tokens = list(accumulate(names, initial=0)), list(accumulate(map(bool, names), initial=0))
    stretches: list[list[int]] = []
    to = 0
    for at in range(len(parts)):
        while to < len(parts) and ends[to] - ends[at] < MIN_RANDOM:
            to += 1
        if ends[to] - ends[at] < MIN_RANDOM:
            break
        if (chars[to] - chars[at] < CHARS_PER_TOKEN * (tokens[to] - tokens[at])
                and not _KNOWN.fullmatch(run, ends[at], ends[to])):
            if stretches and at <= stretches[-1][1]:
                stretches[-1][1] = to
            else:
                stretches.append([at, to])
    for at, to in stretches:
        while not 0 < names[at] < _WORD_CHARS:
            at += 1
        while not 0 < names[to - 1] < _WORD_CHARS:
            to -= 1
        start, end = ends[at], ends[to]
        while start and run[start - 1] not in _SEPARATORS:
            start -= 1
        while end < len(run) and run[end] not in _SEPARATORS:
            end += 1
        yield start, end


def random_strings(text: str, encoding, found: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Spans of strings that need many tokens, unless they are known identifiers or touch ``found``."""
    # Candidates and found spans are both walked from left to right.
    ahead = sorted(((s, e) for _, s, e in found), reverse=True)
    touched: list[tuple[int, int]] = []
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        while ahead and ahead[-1][0] < end:
            touched.append(ahead.pop())
        touched = [span for span in touched if start < span[1]]
        if _KNOWN.fullmatch(m[0]):
            continue
        if not touched and end - start < CHARS_PER_TOKEN * len(encoding.encode_ordinary(m[0])):
            yield "random", start, end
            continue
        at = start
        for s, e in sorted([*touched, *(k.span() for k in _KNOWN_PART.finditer(text, start, end)), (end, end)]):
            if s - at >= MIN_RANDOM:
                for a, b in _random_stretches(text[at:s], encoding):
                    yield "random", at + a, at + b
            at = max(at, e)


def _in_order(spans: list[tuple[str, int, int]]) -> str:
    listed = sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in listed)


def find(text: str, encoding) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Spans by pattern, and the further spans found by token efficiency."""
    found = list(patterns(text))
    return found, list(random_strings(text, encoding, found))


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str:
    """The text with every run of overlapping spans replaced by ``mark``."""
    out, at = [], 0
    for _, start, end in sorted(spans, key=lambda x: x[1:]):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Number and places of the secrets in each document.

    Places are ``kind:start:end`` in characters, by start. A null or empty text has
    none; repeated rows are scanned alike.
    """
    path = vocabulary_path("byte_bpe_50k.tiktoken", vocabulary)

    def run(batches):
        encoding = byte_encoding(path)
        for rows, texts in text_slices(batches):
            out = {k: [] for k in ("n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans")}
            for text in texts:
                base, more = find(text.decode("utf-8", "replace"), encoding)
                kinds = [kind for kind, _, _ in base + more]
                for kind in KINDS:
                    out[f"n_{kind}"].append(kinds.count(kind))
                out["base_sha256"].append(hashlib.sha256(_in_order(base).encode()).hexdigest())
                out["spans"].append(_in_order(base + more))
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), **out})

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_assign long, n_access long, "
             "n_hex long, n_random long, base_sha256 string, spans string").select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")


def redact_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """All documents with their secrets masked in ``text`` and ``n_chars`` brought up to date."""
    path = vocabulary_path("byte_bpe_50k.tiktoken", vocabulary)

    def run(batches):
        encoding = byte_encoding(path)
        for rows, texts in text_slices(batches):
            known = rows.column("text").is_valid().to_pylist()
            clean = []
            for text in (t.decode("utf-8", "replace") for t in texts):
                base, more = find(text, encoding)
                clean.append(redact(text, base + more))
            new = {"text": [t if k else None for t, k in zip(clean, known)],
                   "n_chars": [len(t) if k else None for t, k in zip(clean, known)]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else rows.column(f.name) for f in rows.schema],
                schema=rows.schema)

    return docs.mapInArrow(run, docs.schema)


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document."""
    return scan(read_table(spark, sf_dir, "documents"))
