"""Byte-level BPE by prefix dynamic programming.

Every prefix of a byte string has exactly one token that can end its
encoding.  ``PrefixEncoding`` stores that token for each prefix, from left to
right.  A token fits after the one before it if BPE would leave the two apart
when they stand alone.  The encoding is read back from the last prefix.
Appending bytes only adds prefixes, and an edit only recomputes the prefixes
near it, so both are exact and cheap.

Text is first cut by the split pattern of the vocabulary; each match is
encoded separately and frequent matches are remembered.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from placeweave.llm.arrays import as_lists, parts
from placeweave.sources.tables import read_table

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Matches whose encoding a task remembers before it starts afresh.
REMEMBERED = 500_000

_NONE = 1 << 60


class Vocabulary:
    """Tokens by rank, and how BPE puts each together from two others."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.merged: dict[tuple[int, int], int] = {}
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.apart = _Apart(self)
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) > 1 and len(halves := self._merge(token, rank)) == 2:
                self.left[rank], self.right[rank] = halves
                self.merged[halves[0], halves[1]] = rank

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a rank file: one base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _merge(self, token: bytes, below: int) -> list[int]:
        """BPE by repeated merging, with the tokens under a rank only."""
        parts = [self.ranks[token[i : i + 1]] for i in range(len(token))]
        while len(parts) > 1:
            found = [self.merged.get(pair, _NONE) for pair in zip(parts, parts[1:])]
            best = min(found)
            if best >= below:
                break
            at = found.index(best)
            parts[at : at + 2] = [best]
        return parts


class _Apart(dict):
    """Whether BPE encodes the joined bytes of two tokens as just these two, by pair."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, pair: tuple[int, int]) -> bool:
        """Undo the merges of both tokens, latest first, and look whether the
        parts that touch would have merged with each other before that."""
        if len(self) > REMEMBERED:
            self.clear()
        merged, left, right = self.vocabulary.merged, self.vocabulary.left, self.vocabulary.right
        (first, second), limit, apart = pair, _NONE, False
        while merged.get((first, second), _NONE) >= limit:
            # Of equal tokens the left one was merged first.
            if (first > second and first in right) or second not in left:
                if first not in right:
                    apart = True
                    break
                limit, first = first, right[first]
            else:
                limit, second = second + 1, left[second]
        self[pair] = apart
        return apart


class PrefixEncoding:
    """The encoding of a byte string that can grow and be edited."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        #: The last token of the prefix of each length from 1 on.
        self.last: list[int] = []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end."""
        self.data += more
        self._extend(len(self.data))

    def _extend(self, size: int) -> None:
        """Find the last token of each further prefix of up to ``size`` bytes.

        Only one token fits, so the short ones, which are likelier, are tried first.
        """
        data, last, voc = self.data, self.last, self.vocabulary
        rank, apart, longest = voc.ranks.get, voc.apart, voc.longest
        for end in range(len(last) + 1, size + 1):
            for begin in range(end - 1, max(0, end - longest) - 1, -1):
                token = rank(data[begin:end])
                if token is not None and (apart[last[begin - 1], token] if begin else end == 1 or token in voc.left):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token can end the prefix of {end} bytes")

    def replace(self, begin: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``begin`` to ``end``.

        A prefix's last token depends on no more than the longest token's
        bytes and prefixes before it.  Once as many prefixes after the edit
        end as before, all later ones do too.
        """
        before = self.last[end:]
        self.data = self.data[:begin] + new + self.data[end:]
        del self.last[begin:]
        same = 0
        while len(self.last) < len(self.data) and same < self.vocabulary.longest:
            self._extend(len(self.last) + 1)
            old = len(self.last) - 1 - begin - len(new)
            same = same + 1 if old >= 0 and before[old] == self.last[-1] else 0
        self.last += before[len(self.last) - begin - len(new) :] if len(self.last) < len(self.data) else []

    def ids(self) -> list[int]:
        """The token ids of the whole string."""
        out, at = [], len(self.last)
        while at:
            token = self.last[at - 1]
            out.append(token)
            at -= len(self.vocabulary.tokens[token])
        return out[::-1]


class _Unsafe(Exception):
    """A text has white space that single spaces do not separate from its words."""


class _Pieces(dict):
    """Split matches and their ids as text, encoded when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> str:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = [whole] if whole is not None else PrefixEncoding(self.vocabulary, data).ids()
        self[piece] = text = " ".join(map(str, ids))
        return text


class _SpacedWords(dict):
    """The ids of a space with the word after it, for words with no white space at either end."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> str:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Unsafe
        self[word] = ids = self.encode(" " + word)
        return ids


class Codec:
    """Encodes texts to ids written as text, and decodes them."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern)
        self.pieces = _Pieces(vocabulary)
        self.spaced = _SpacedWords(self._encode_matches)
        self.tokens = {str(rank): token for token, rank in vocabulary.ranks.items()}

    def _encode_matches(self, text: str) -> str:
        return " ".join(map(self.pieces.__getitem__, self.split.findall(text)))

    def encode(self, text: str) -> str:
        """The ids of a text, joined by single spaces.

        A match never runs past a single space between two words, so a text
        of such words is looked up word by word.
        """
        for memory in (self.pieces, self.spaced):
            if len(memory) > REMEMBERED:
                memory.clear()
        first, *rest = text.split(" ")
        if not rest or not first or first[-1].isspace():
            return self._encode_matches(text)
        try:
            return " ".join([self._encode_matches(first), *map(self.spaced.__getitem__, rest)])
        except _Unsafe:
            return self._encode_matches(text)

    def forget(self) -> None:
        """Free all that was remembered; the vocabulary stays."""
        for memory in (self.pieces, self.spaced, self.vocabulary.apart):
            memory.clear()

    def decode(self, ids: str) -> bytes:
        """The bytes that ids joined by spaces stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.split()))


@lru_cache(maxsize=1)
def _codec(path: str) -> Codec:
    return Codec(Vocabulary.from_file(path))


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """The token ids of every text of ``docs``: ``doc_id, ids``.

    ``ids`` is an array of int.  ``rank_file`` lies on every machine.  A null
    or empty text has no ids; special strings are ordinary text.  Repeated
    rows are encoded each and other columns ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file)
        for batch in batches:
            for part in parts(batch):
                ids = [codec.encode(text.as_py() or "") for text in part["text"]]
                bounds = np.cumsum([0, *(x.count(" ") + 1 if x else 0 for x in ids)])
                every = np.fromstring(" ".join(filter(None, ids)), dtype=np.int32, sep=" ")
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), as_lists(every, bounds)], ["doc_id", "ids"])
        codec.forget()  # the process goes on to other tasks, which need the memory

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The bytes of every row of ``encoded`` (``doc_id, ids``) as ``doc_id, data``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _codec(rank_file).vocabulary.tokens
        for batch in batches:
            data = [b"".join(map(tokens.__getitem__, ids.as_py() or ())) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(data, pa.binary())], ["doc_id", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, data binary")


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token count and digests of the encoding and of what it decodes to, for every text.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and treats odd
    rows as :func:`encode_texts` does; only digests leave a task.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file)
        for batch in batches:
            counts, ids_digests, data_digests = [], [], []
            for text in batch["text"]:
                ids = codec.encode(text.as_py() or "")
                counts.append(ids.count(" ") + 1 if ids else 0)
                ids_digests.append(hashlib.sha256(ids.encode()).hexdigest())
                data_digests.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(data_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``root`` encoded and decoded again, as counts and digests."""
    return encoding_digests(
        read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )

