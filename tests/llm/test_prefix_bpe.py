"""BPE by prefixes against the tokenizers library."""

from __future__ import annotations

import hashlib
import json
import os
import random

import numpy as np
import pytest

from alignkit.llm import prefix_bpe

# Made up: white space, scripts, marks and marker strings that tokenizers treat specially.
TEXTS = [None, "", " ", "a", "DON'T  I'm\n\n 12 x", "  b ", "日本 語 x", "tab\t é\x00 é ΑΣ ΌΣΟΣ. İstanbul",
         "<|endoftext|> </s> <s>", "x<|endoftext|>y<|startoftext|> <|ENDOFTEXT|>", "▁ a▁b", "a\x1cb\x85c d e​f", "</w> abc</w>",
         "word " * 20_000, "a" * 100_000, "!" * 5_000, "ﬁ Ǆ ß ẞ", "a\r\ńb ́c", "ab" * 3_000 + "'s", "🇩🇪👩‍👩‍👧 ½ ² ٣٤"]


@pytest.fixture(scope="module")
def word_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def by_merging(word: str, ranks: dict[tuple[str, str], int], suffix: str) -> list[str]:
    """BPE as it is defined: the pair of lowest rank furthest left is joined until none is left."""
    parts = [*word[:-1], word[-1] + suffix]
    while True:
        rank, i = min(((ranks.get(pair, 1 << 30), i) for i, pair in enumerate(zip(parts, parts[1:], strict=False))), default=(1 << 30, 0))
        if rank == 1 << 30:
            return parts
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


@pytest.mark.parametrize("suffix", ["", "</w>"])
def test_words_equal_plain_merging(suffix):
    draw = random.Random(8)
    for _ in range(40):  # small random vocabularies, where merges often overlap
        tokens, merges = [c + end for c in "ab" for end in dict.fromkeys(["", suffix])], []
        while len(merges) < 12:
            left, right = draw.choice([t for t in tokens if not suffix or not t.endswith(suffix)]), draw.choice(tokens)
            if left + right not in tokens:
                merges.append((left, right))
                tokens.append(left + right)
        encode = prefix_bpe.PrefixEncoder({t: i for i, t in enumerate(tokens)}, merges, suffix)
        ranks = {pair: i for i, pair in enumerate(merges)}
        for _ in range(60):
            word = "".join(draw.choice("ab") for _ in range(draw.randint(1, 25)))
            assert [tokens[i] for i in encode(word)] == by_merging(word, ranks, suffix), (merges, word)


def test_documents_equal_the_library(spark, word_file):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(word_file)
    docs = spark.createDataFrame([(i, t, "kept", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string, n_tokens int")
    encoded = prefix_bpe.encode_documents(docs.repartition(3), word_file)
    rows = prefix_bpe.decode_documents(encoded, word_file).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = library.encode(TEXTS[r.row.doc_id] or "", add_special_tokens=False).ids
        assert (r.token_ids, r.n_tokens, r.row.token_ids) == (ids, len(ids), "kept")
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert prefix_bpe.encode_documents(docs.limit(0), word_file).count() == 0


def test_words_are_encoded_once_whatever_marks_follow(word_file):
    with open(word_file, encoding="utf-8") as f:
        codec = prefix_bpe.TextCodec(f.read())
    new, encode = [], codec.parts.packed.encode
    codec.parts.packed.encode = lambda some: new.extend(some) or encode(some)
    texts = ["word, word. word\nword;", "word! it's 3.5", None, "word?<|endoftext|> word"]  # made up
    ids, places = codec.encode(texts)
    for text, a, b in zip(texts, places, places[1:], strict=False):
        assert ids[a:b].tolist() == codec.tokenizer.encode(text or "", add_special_tokens=False).ids
    assert sorted(filter(None, new)) == sorted(["word", *",.;!", "it", "'s", "3", ".5", "word?<|endoftext|>"])


def test_other_tokenizers_are_refused(word_file):
    with open(word_file, encoding="utf-8") as f:
        spec = json.load(f)
    spec["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    with pytest.raises(ValueError, match="white space"):
        prefix_bpe.TextCodec(json.dumps(spec))
