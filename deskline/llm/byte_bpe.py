r"""Byte-pair encoding of whole texts by prefix dynamic programming.

A text is split by a pattern and every match is encoded on its own.  For each
byte prefix of a match there is exactly one token that ends its encoding, and
two tokens may stand next to each other exactly when no merge would have
crossed the line between them.  So one pass over the prefixes stores the last
token of each; walking back from the end gives the encoding.  Because a prefix
never depends on later bytes, appending continues the pass, and after an edit
only the prefixes near it change (:meth:`PrefixTokens.replace`).
"""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.session import ship_package

# Contractions, then letters, numbers or other signs with the space before
# them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NEVER = 1 << 40          # later than any merge
KEPT_MATCHES = 400_000  # encodings a worker remembers before it drops those not used for as long
LONG_MATCH = 64         # longer matches are hardly met twice and not remembered


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCodec:
    """Encodes and decodes by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.parts: dict[int, tuple[int, int] | None] = {}
        for token, rank in ranks.items():
            self.parts[rank] = None if len(token) == 1 else self._last_merge(token)
        # Tokens that merging never makes can only stand for a whole match.
        self.made = {t: r for t, r in ranks.items() if len(t) == 1 or self.parts[r]}
        self._reset()

    def _reset(self):
        self._split = regex.compile(self.pattern).findall
        self._known = _Matches(self)
        self._beside: dict[tuple[int, int], bool] = {}

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("_split", "_known", "_beside")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._reset()

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens whose merge completes ``token``, or None if merging its bytes never does."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merges = [(self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(merges)
            if rank == NEVER:
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves the line between two neighbouring tokens uncrossed.

        Goes back in time: the younger of the two is undone into its parts, and
        at each moment the pair then touching the line must not merge before
        one of them was used up.  Among equal ranks the leftmost merge is first.
        """
        key = (left, right)
        left_used, right_used = NEVER, NEVER
        answer = True
        names, ranks, parts = self.token_bytes, self.ranks, self.parts
        while True:
            crossing = ranks.get(names[left] + names[right], NEVER)
            if crossing < left_used and crossing <= right_used and crossing != NEVER:
                answer = False
                break
            left_parts, right_parts = parts[left], parts[right]
            if left_parts and (not right_parts or left > right):
                left_used, left = left, left_parts[1]
            elif right_parts:
                right_used, right = right, right_parts[0]
            else:
                break
        if len(self._beside) >= KEPT_MATCHES:
            self._beside.clear()
        self._beside[key] = answer
        return answer

    def last_tokens(self, data: bytes, last: list[int], upto: int | None = None) -> list[int]:
        """Extend ``last`` (last token of each non-empty prefix so far) to the prefixes of ``data``."""
        token_of, beside, longest = self.made.get, self._beside, self.longest
        for end in range(len(last) + 1, (len(data) if upto is None else upto) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = token_of(data[start:end])
                if token is None:
                    continue
                if start:
                    before = last[start - 1]
                    fits = beside.get((before, token))
                    if not (self.may_follow(before, token) if fits is None else fits):
                        continue
                last.append(token)
                break
            else:
                raise ValueError("the ranks lack a single byte of the text")
        return last

    def walk_back(self, last: list[int]) -> list[int]:
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.token_bytes[ids[-1]])
        return ids[::-1]

    def encode_match(self, match: bytes) -> list[int]:
        whole = self.ranks.get(match)
        return [whole] if whole is not None else self.walk_back(self.last_tokens(match, []))

    def encode_packed(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._known.__getitem__, self._split(text)))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), "<u4").tolist()

    def decode_packed(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Matches(dict):
    """Packed encodings by match, worked out when first asked for.

    Once it holds KEPT_MATCHES they become the older ones, which stay as long
    again; those in use by then have moved back.
    """

    def __init__(self, codec: BytePairCodec):
        self.codec, self.older = codec, {}

    def __missing__(self, match: str) -> bytes:
        packed = self.older.get(match)
        if packed is None:
            ids = self.codec.encode_match(match.encode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(match) <= LONG_MATCH:
            if len(self) >= KEPT_MATCHES:
                self.older = dict(self)
                self.clear()
            self[match] = packed
        return packed


class PrefixTokens:
    """The encoding of one byte string that may grow or be edited.

    No split pattern is applied; for split text keep one per match.
    """

    def __init__(self, codec: BytePairCodec, data: bytes = b""):
        self.codec, self.data, self.last = codec, data, codec.last_tokens(data, [])

    def ids(self) -> list[int]:
        return self.codec.walk_back(self.last)

    def append(self, more: bytes) -> None:
        self.data += more
        self.codec.last_tokens(self.data, self.last)

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of bytes start to end; return how many prefixes were worked out again.

        A prefix's last token depends on as many bytes and earlier prefixes as
        the longest token has, so once that many in a row are as before, all
        later ones are too.
        """
        before, after = self.last, end
        self.data = self.data[:start] + new + self.data[end:]
        self.last = before[:start]
        self.codec.last_tokens(self.data, self.last, start + len(new))
        same = 0
        while len(self.last) < len(self.data) and same < self.codec.longest:
            self.codec.last_tokens(self.data, self.last, len(self.last) + 1)
            same = same + 1 if self.last[-1] == before[after] else 0
            after += 1
        done = len(self.last) - start
        self.last += before[after:]
        return done


@lru_cache(maxsize=4)
def load_codec(path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
    return BytePairCodec(read_ranks(path), pattern)


def encode_texts(docs: DataFrame, ranks_path: str | None = None, text: str = "text", ids: str = "token_ids",
                 n_tokens: str = "n_tokens", decoded: str | None = None) -> DataFrame:
    """Add the packed token ids of every whole text and their number.

    Ids are packed as little-endian unsigned 32-bit integers.  Null and empty
    texts have no tokens (an empty value, not null).  With ``decoded``, a column
    of that name holds the bytes that the ids stand for.  Columns already named
    so are replaced; every row is kept, repeated ones too.
    The rank table (under 1 MB) is read once and sent to the workers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    codec = spark.sparkContext.broadcast(load_codec(ranks_path or default_ranks_path()))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([codec.value.encode_packed(t.as_py() or "") for t in texts], pa.binary())

    @F.arrow_udf("ids binary, decoded binary")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        packed = encode.func(texts)
        back = pa.array([codec.value.decode_packed(p.as_py()) for p in packed], pa.binary())
        return pa.StructArray.from_arrays([packed, back], ["ids", "decoded"])

    if decoded is None:
        encoded = docs.withColumn(ids, encode(F.col(text)))
    else:
        both = docs.withColumn("__both", encode_and_decode(F.col(text)))
        encoded = both.withColumns({ids: F.col("__both.ids"), decoded: F.col("__both.decoded")}).drop("__both")
    return encoded.withColumn(n_tokens, (F.octet_length(ids) / 4).cast("bigint"))


def decode_ids(encoded: DataFrame, ranks_path: str | None = None, ids: str = "token_ids",
               decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give empty bytes."""
    spark = encoded.sparkSession
    ship_package(spark)
    codec = spark.sparkContext.broadcast(load_codec(ranks_path or default_ranks_path()))

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        return pa.array([codec.value.decode_packed(p.as_py() or b"") for p in packed], pa.binary())

    return encoded.withColumn(decoded, decode(F.col(ids)))


def default_ranks_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
