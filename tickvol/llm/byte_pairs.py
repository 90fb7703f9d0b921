"""Byte-level BPE by tree reduction, and back.

A long text is halved until its parts are short. Parts are encoded alone, and the tokens of
two neighbours are joined: a window around their border is encoded anew and grows until the
tokens on both sides of it are proven to be those of the whole. That is so at two kinds of
places:

* where a match of the split pattern ends whatever surrounds it, such as before white space;
* inside a run of letters, which is one match, where the tokens left and right of the place,
  encoded as one text, come out unchanged. A sequence of tokens is the encoding of its text
  exactly if that holds for all its neighbours, since the first merge across a border would
  also happen with these two tokens alone.

Both need a trained vocabulary, in which every token is the encoding of its own bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm.common import STEP_ROWS, bytes_of, schema_with, steps

#: Split pattern of the vocabulary files: contractions, words, numbers, marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 1024  # characters that are encoded at once
#: Latin, Cyrillic, Japanese, Chinese and Korean letters that every version of Unicode has.
LETTERS = r"A-Za-zÀ-ÖØ-öø-ɏА-яぁ-ゖァ-ヺ一-龥가-힣"
_ENDS = regex.compile(rf"(?<=\S)(?=\s)|(?<=[{LETTERS}])(?=[!-@、。，！？])")
_INSIDE = regex.compile(rf"(?<=[{LETTERS}]{{3}})(?=[{LETTERS}])")  # past any contraction


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a token in base64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


class TreeCoder:
    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF):
        self.leaf = leaf
        self.plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = {i: t for t, i in ranks.items()}
        # The characters that begin in a token, and whether it begins with one.
        self.chars = {i: sum(b & 0xC0 != 0x80 for b in t) for i, t in self.bytes.items()}
        self.whole = {i: t[0] & 0xC0 != 0x80 for i, t in self.bytes.items()}
        self.apart = lru_cache(1 << 16)(self._apart)

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self.plain.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        left, right = self._encode(text, start, middle), self._encode(text, middle, end)
        return self._join(text, middle, left, right)

    def _join(self, text: str, border: int, left: list[int], right: list[int]) -> list[int]:
        """Tokens of two neighbouring parts of ``text`` as one."""
        if _ENDS.match(text, border):
            return left + right
        i, a, left_proven = self._back(text, border, left, 1)
        j, b, right_proven = self._ahead(text, border, right, 1)
        while True:
            window = self.plain.encode_ordinary(text[a:b])
            left_stays = left_proven or self.apart(left[i - 1], window[0])
            right_stays = right_proven or self.apart(window[-1], right[j])
            if left_stays and right_stays:
                return left[:i] + window + right[j:]
            if not left_stays:
                i, a, left_proven = self._back(text, border, left, 2 * (len(left) - i))
            if not right_stays:
                j, b, right_proven = self._ahead(text, border, right, 2 * j)

    def _back(self, text: str, border: int, ids: list[int], least: int) -> tuple[int, int, bool]:
        """The last place at least so many tokens before the border where a window may begin:
        the number of tokens before it, its position, and whether these are proven to stay."""
        at = border
        for i in range(len(ids) - 1, 0, -1):
            at -= self.chars[ids[i]]
            if self.whole[ids[i]] and len(ids) - i >= least:
                if _ENDS.match(text, at):
                    return i, at, True
                if _INSIDE.match(text, at):
                    return i, at, False
        return 0, at - self.chars[ids[0]], True

    def _ahead(self, text: str, border: int, ids: list[int], least: int) -> tuple[int, int, bool]:
        """The same after the border; the number is that of the tokens before the place."""
        at = border
        for j in range(1, len(ids)):
            at += self.chars[ids[j - 1]]
            if self.whole[ids[j]] and j >= least:
                if _ENDS.match(text, at):
                    return j, at, True
                if _INSIDE.match(text, at):
                    return j, at, False
        return len(ids), at + self.chars[ids[-1]], True

    def _apart(self, a: int, b: int) -> bool:
        """Whether two tokens of one word stay as they are when they are encoded together."""
        try:
            return self.plain.encode_ordinary((self.bytes[a] + self.bytes[b]).decode()) == [a, b]
        except UnicodeDecodeError:  # a character is cut, which proves nothing
            return False


def decode(ids: Sequence[int], tokens: dict[int, bytes], leaf: int = LEAF) -> bytes:
    """The text of some ids: that of their halves, one after the other."""
    if len(ids) <= leaf:
        return b"".join(map(tokens.__getitem__, ids))
    half = len(ids) // 2
    return decode(ids[:half], tokens, leaf) + decode(ids[half:], tokens, leaf)


def _with_column(batch: pa.RecordBatch, source: str, name: str, values: pa.Array) -> pa.RecordBatch:
    """``values`` in the place of the column that they were made from."""
    at = batch.schema.get_field_index(source)
    columns = [values if i == at else c for i, c in enumerate(batch.columns)]
    return pa.RecordBatch.from_arrays(columns, [name if i == at else n for i, n in enumerate(batch.schema.names)])


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Id and ``token_ids`` (array of int) of every row's whole text.

    Null and empty texts have no tokens. Repeated rows each get a row; other columns are left
    out. A text of any length is encoded in time that hardly grows faster than the text; its
    task holds the text and its tokens. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(id_column, bytes_of(text_column).alias("_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = TreeCoder(shared.value)
        for batch in steps(batches, "_text"):
            # Arrays at once, since lists of numbers take nine times the memory.
            ids = [np.array(coder.encode(t.as_py().decode()), np.int32) for t in batch.column("_text")]
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(ids))
            yield _with_column(batch, "_text", "token_ids", lists)

    return rows.mapInArrow(encode, schema_with(rows, [id_column], "token_ids array<int>"))


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text of its ``token_ids`` in bytes, which are
    UTF-8 if the ids are those of a whole text. Null ids count as none."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    rows = encoded.withColumn("decoded", F.coalesce("token_ids", F.array().cast("array<int>")))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {i: t for t, i in shared.value.items()}
        for batch in batches:
            for start in range(0, len(batch), STEP_ROWS):
                part = batch.slice(start, STEP_ROWS)
                texts = [decode(ids.as_py(), tokens) for ids in part.column("decoded")]
                yield _with_column(part, "decoded", "decoded", pa.array(texts, pa.binary()))

    return rows.mapInArrow(decoded, schema_with(rows, encoded.columns, "decoded binary"))


def token_report(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Number and digests of every document's tokens and of the text decoded from them."""
    return decode_texts(encode_texts(docs, ranks), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
