"""Web archives and token files: exact round trips."""

from __future__ import annotations

import gzip
import hashlib
import heapq
import io
import os
import random
import re
import zlib

import numpy as np
import pytest

from alignkit.llm import packed_ids, sentencepiece_ids, warc, word_ids
from alignkit.llm.files import filesystem

# Made up: white space, scripts and marker strings that tokenizers treat specially.
TEXTS = [None, "", " ", "a", "don't  I'm\n\n 12 x", "  b ", "日本 語 x", "tab\t é\x00", "<|endoftext|> </s> <s>", "a <|endoftext|>b\n<|endoftext|>", "▁ a▁b",
         "a \n b", "word " * 20_000, "a   b", "a  b", "x   y", "\r\n  \r\n q"]


@pytest.fixture(scope="module")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_archives_give_back_every_page(spark):
    body = "<p>" + "x" * 1000
    pages = [(1, "http://www.b.org/x", body, "c"), (2, "https://a.org/1?q=ä b", body, "c"), (9, None, body, "c"),
             (3, "http://b.org:8080/", "small", "c"), (4, "http://b.org/", "small", "c"), (5, "b", None, "c"),
             (6, "http://z.org/\r\nWARC-Type: x", "WARC/1.1\r\n\r\n" + "é" * 3000, "c"), (9, "http://b.org/", body, "c"),
             (None, "http://b.org/", body, "c"), (7, "http://b.org/", "y" * 999, "c"), (8, "http://b.org/", "y" * 999, "c")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, record_type string").repartition(3)
    archives = warc.write_archives(warc.plan_records(table))
    found = warc.merge_runs(warc.read_runs(archives)).orderBy("range", "place").collect()
    expected = []
    for page_id, _, html, _ in pages:
        data = (html or "").encode()
        revisit = html == body and page_id != 9
        expected.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None))
    assert sorted(map(str, expected)) == sorted(
        str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in found)
    keys = [(r.url_key or "", r.captured_at, r.page_id or 0) for r in found]
    assert keys == sorted(keys)
    row = next(r for r in found if r.page_id == 6)
    system, path = filesystem(row.archive)
    with system.open_input_file(path) as f:
        f.seek(row.offset)
        assert gzip.decompress(f.read(row.length)).rstrip().endswith("é".encode() * 3000)
    assert warc.merge_runs(warc.read_runs(warc.write_archives(warc.plan_records(table.limit(0))))).count() == 0


def test_url_keys_sort_by_site():
    # Invented addresses.
    assert warc.url_key("https://www.Example.org:443/a/B?c") == "org,example)/a/B?c"
    assert warc.url_key("http://me@sub.example.org:8080") == "org,example,sub:8080)/"


def test_loser_tree_merges_any_number_of_runs():
    own = random.Random(0)
    for count in (0, 1, 2, 3, 7, 16, 33):
        runs = [sorted((own.randint(0, 50), i, j) for j in range(own.randint(0, 9))) for i in range(count)]
        assert list(warc.LoserTree(runs)) == list(heapq.merge(*runs))


def test_packed_ids_give_back_any_range(tmp_path):
    own = np.random.default_rng(1)
    for bits in (1, 7, 16, 17, 32):
        ids = own.integers(0, 2 ** bits, 200_000, dtype=np.uint64).astype(np.uint32)
        cuts = [0, 0, 1, 70_000, 70_000, 199_999, 200_000]
        name = str(tmp_path / f"{bits}.ids")
        with open(name, "wb") as f:
            writer = packed_ids.PackedWriter(f, bits)
            for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                writer.add(None if i == 2 else i - 3, ids[a:b])
            writer.close()
        assert os.path.getsize(name) < 200_000 * bits / 8 + 400
        reader = packed_ids.PackedReader(name)
        for start, stop in ((0, 1), (65_535, 65_537), (3, 190_000), (199_999, 200_000), (5, 5)):
            assert np.array_equal(reader.ids(start, stop), ids[start:stop])
        found = list(reader.documents())
        assert [x[0] for x in found] == [-3, -2, None, 0, 1, 2]
        assert all(np.array_equal(x[2], ids[a:b]) for x, a, b in zip(found, cuts, cuts[1:], strict=False))


def test_texts_are_cut_at_single_blanks_between_visible_characters():
    # Made-up texts of letters and every kind of white space.
    spaces = [c for c in map(chr, range(0x110000)) if c.isspace()]
    assert sorted(word_ids.OTHER_SPACE + " ") == spaces
    own = random.Random(2)
    texts = [x or "" for x in TEXTS] + [f"a{c}b c" for c in spaces] + [f"a{c} b" for c in spaces] + [f"a b {c}c" for c in spaces]
    texts += ["".join(own.choices(["a", "b", " ", own.choice(spaces)], [4, 4, 3, 1], k=own.randint(0, 12))) for _ in range(3000)]
    assert all(word_ids.cut(text) == re.split(r"(?<=\S) (?=\S)", text) for text in texts)


def test_texts_are_divided_where_the_library_divides_them(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as f:
        encode = packed_ids.ByteLevelIds(f.read())
    # Made-up texts of letters, numbers, marks and white space.
    letters = [c for c in map(chr, range(0x110000)) if c.isalnum()]
    own = random.Random(4)
    texts = ["".join(c + own.choice(".,'#") for c in letters[i:i + 500]) for i in range(0, len(letters), 500)]
    texts += [" a".join(letters[i:i + 500]) for i in range(0, len(letters), 500)]
    texts += ["".join(own.choices(["a", "É", "7", "'s", ".", ",", " ", "\n", "\0", "\r", "\u3000", "<|endoftext|>"], [9, 3, 2, 2, 3, 2, 6, 2, .1, .2, .2, .2], k=own.randint(0, 30)))
              for _ in range(3000)]
    for text, ids in zip(texts, encode(texts), strict=True):
        assert ids.tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_encoded_once_whatever_marks_follow(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as f:
        encode = packed_ids.ByteLevelIds(f.read())
    new, pieces = [], encode.packed.packed.encode
    encode.packed.packed.encode = lambda some: new.extend(some) or pieces(some)
    encode(["x word, word. word\nword;", "x word! word", None])  # made up
    encode(["x word? word"])
    assert sorted(filter(None, new)) == sorted(["x", " word", "word", "\n", *",.;!?"])


def test_token_files_hold_the_librarys_ids_in_order(spark, tokenizers):
    from tokenizers import Tokenizer
    name = os.path.join(tokenizers, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(name)
    docs = spark.createDataFrame([(i * 7 % 17, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string")
    found = {r.doc_id: r for r in packed_ids.read_ids(packed_ids.write_ids(docs.repartition(4), name, 2)).collect()}
    start = 0
    for doc_id, text in sorted((r.doc_id, r.text) for r in docs.collect()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert packed_ids.read_ids(packed_ids.write_ids(docs.limit(0), name, 2)).count() == 0


def test_sentencepiece_ids_are_the_librarys_and_decode_to_the_text(spark, tokenizers):
    import sentencepiece
    name = os.path.join(tokenizers, "piece_bpe_32k.model")
    expected = sentencepiece.SentencePieceProcessor(model_file=name)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    encoded = sentencepiece_ids.encode_documents(docs, name)
    for r in sentencepiece_ids.decode_documents(encoded, name).collect():
        text = TEXTS[r.row.doc_id] or ""
        assert r.token_ids == expected.encode(text) and r.n_tokens == len(r.token_ids) and r.parity
        assert r.text == expected.decode(r.token_ids) == text.replace("▁", " ")
    assert sentencepiece_ids.encode_documents(docs.limit(0), name).count() == 0


def test_unigram_models_are_rebuilt_too():
    from sentencepiece import sentencepiece_model_pb2 as proto
    import sentencepiece
    model = proto.ModelProto()
    pieces = [("<unk>", 0, 2), ("▁a", -1, 1), ("▁", -3, 1), ("a", -2.5, 1), ("b", -2, 1), ("ab", -2.2, 1), ("▁ab", -3.5, 1), ("c", -4, 1)]
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type, model.trainer_spec.unk_id = 1, 0
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = False
    codec, expected = sentencepiece_ids.Codec(model.SerializeToString()), sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    for text in ("ab abc aab", "a  b", "", "cab bb a"):
        assert codec.encode(text).tolist() == expected.encode(text)
    assert not codec.differing


def test_sentencepiece_encodes_each_word_once_whatever_stands_beside_it(tokenizers):
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as f:
        codec = sentencepiece_ids.Codec(f.read())
    library, asked = codec.check, []

    class Counted:
        def encode(self, parts, **options):
            asked.extend([parts] if isinstance(parts, str) else parts)
            return library.encode(parts, **options)

    codec.check = Counted()
    for end in ("", ".", ",", "!", "\nnext", ".\nnext", ", next"):
        codec.encode(f"some word{end}")
    assert sum("word" in part for part in asked) == 1


def test_sentencepiece_models_that_change_texts_keep_their_ids():
    import sentencepiece
    # Made-up words.
    lines = ["ab  abc, a.b x1. \ufb01n", "b. abc ab, cab\u00a0b", "x1, ab. ab fin"] * 20
    texts = [*lines[:3], None, "", "  ", " ab  \n abc ", "\uff41b.\u3000abc", "ab\0 c", "\u2581 a\u2581\u2581b", "zz,zz"]
    for rule, suffix in (("nmt_nfkc", False), ("identity", False), ("identity", True)):
        for kind in ("bpe", "unigram"):
            model = io.BytesIO()
            sentencepiece.SentencePieceTrainer.train(
                sentence_iterator=iter(lines), model_writer=model, vocab_size=24, hard_vocab_limit=False, model_type=kind,
                normalization_rule_name=rule, treat_whitespace_as_suffix=suffix, minloglevel=2)
            expected = sentencepiece.SentencePieceProcessor(model_proto=model.getvalue())
            codec = sentencepiece_ids.Codec(model.getvalue())
            assert [ids.tolist() for ids in codec.encode_all(texts)[0]] == [expected.encode(text or "") for text in texts]
