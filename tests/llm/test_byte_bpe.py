from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from deskline.llm.byte_bpe import SPLIT_PATTERN, PrefixTokens, decode_ids, default_ranks_path, encode_texts, load_codec
from deskline.llm.byte_bpe import read_ranks


@pytest.fixture(scope="module")
def library():
    ranks = read_ranks(default_ranks_path())
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(stored_docs, strange_docs, no_docs, library):
    for docs in (stored_docs, strange_docs):
        rows = decode_ids(encode_texts(docs)).collect()
        assert len(rows) == docs.count()
        for r in rows:
            ids = library.encode_ordinary(r.text or "")
            assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
            assert bytes(r.decoded) == (r.text or "").encode()
        assert rows == encode_texts(docs, decoded="decoded").select(*rows[0].__fields__).collect()
    assert encode_texts(no_docs).count() == 0


def test_random_signs_equal_the_library(library):
    draw, codec = random.Random(3), load_codec(default_ranks_path())
    for _ in range(3000):
        text = "".join(draw.choices("abeinst  \n'ÄÖéñ日本0123.,#👧́", k=draw.randint(1, 40)))
        assert codec.encode(text) == library.encode_ordinary(text)


def test_appends_and_edits_equal_a_fresh_pass():
    draw, codec = random.Random(5), load_codec(default_ranks_path())
    kept = PrefixTokens(codec, b"the quick brown fox " * 30)
    for _ in range(200):
        new = bytes(draw.choices(b"thequickbrown fox", k=draw.randint(0, 6)))
        start = draw.randint(0, len(kept.data))
        end = min(len(kept.data), start + draw.randint(0, 6))
        kept.replace(start, end, new)
        kept.append(new)
        assert kept.last == codec.last_tokens(kept.data, [])
    assert kept.replace(5, 6, b"z") < len(kept.data)


def test_encodings_are_right_after_others_were_dropped(library, monkeypatch):
    monkeypatch.setattr("deskline.llm.byte_bpe.KEPT_MATCHES", 20)
    draw, codec = random.Random(9), load_codec(default_ranks_path())
    for _ in range(200):
        text = " ".join("".join(draw.choices("aeions", k=draw.randint(1, 3))) for _ in range(30)) + "x" * 100
        assert codec.encode(text) == library.encode_ordinary(text)
