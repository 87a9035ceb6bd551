"""Public tokenizer files, loaded once per Python process.

Files are found in the folder named by the environment variable ``TOKENIZER_DIR``
unless a path is given; every executor must see them under the same path.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

#: How the byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer runs of white space overflow the stack of the byte-level encoder.
LONGEST_BLANK = 1 << 16


def vocabulary_path(name: str, path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def byte_encoding(path: str):
    """A tiktoken encoding from a file of base64 tokens and ranks, without special tokens."""
    import tiktoken
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def byte_ids(encoding, text: str) -> list[int]:
    """Ids of a whole text; runs of white space are encoded in parts of ``LONGEST_BLANK`` characters."""
    if len(text) <= LONGEST_BLANK:
        return encoding.encode_ordinary(text)
    # A part never ends with its run, whose last character may belong to the next word.
    cuts = [0, *(at for run in re.finditer(r"\s+", text)
                 for at in range(run.start() + LONGEST_BLANK, run.end(), LONGEST_BLANK)), len(text)]
    return [i for a, b in zip(cuts, cuts[1:]) for i in encoding.encode_ordinary(text[a:b])]


@lru_cache(maxsize=2)
def word_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def piece_model(path: str):
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=path)
