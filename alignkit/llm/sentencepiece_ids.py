"""SentencePiece encoding and decoding on the tokenizers library.

The model file is parsed, and its normaliser, blank marker, pieces with scores and byte
fallback are rebuilt as a tokenizers pipeline (unigram and BPE models).  Every distinct
part of the texts is also encoded by the sentencepiece library; where the two differ, the
latter's ids are taken and the document is marked.

A null text is the empty text, which has no ids.  Extra columns stay as they are.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.llm.word_ids import BatchIds, runs

MARK = "▁"  # stands for a blank in pieces
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # piece types of the model file
BLANK = re.compile(f"(?<![ {MARK}])[ {MARK}]")  # the first of some blanks
RUN = 1 << 20  # bytes of text, or ids, that are taken at once


def merges_of(scores: dict[str, float]) -> list[tuple[str, str]]:
    """All pairs of pieces that join to a piece, those with the highest score first."""
    pairs = [(-score, i, piece[:cut], piece[cut:]) for i, (piece, score) in enumerate(scores.items())
             for cut in range(1, len(piece)) if piece[:cut] in scores and piece[cut:] in scores]
    return [(left, right) for _, _, left, right in sorted(pairs)]


def parsed(model: bytes):
    from sentencepiece import sentencepiece_model_pb2
    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(model)
    return spec


def build_tokenizer(spec):
    """The tokenizers pipeline of a parsed model."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers
    trainer, rules = spec.trainer_spec, spec.normalizer_spec
    unknown = spec.pieces[trainer.unk_id].piece
    if trainer.model_type == UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in spec.pieces], trainer.unk_id, trainer.byte_fallback)
    elif trainer.model_type == BPE:
        scores = {p.piece: p.score for p in spec.pieces if p.type == NORMAL}
        core = models.BPE({p.piece: i for i, p in enumerate(spec.pieces)}, merges_of(scores),
                          unk_token=unknown, fuse_unk=True, byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    steps = []
    if rules.precompiled_charsmap:
        steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    after = [decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *after])
    return tokenizer


class Codec:
    """Encodes texts.  `differing` holds the parts on which the two libraries differ.

    Texts are normalised first.  Then they are cut where no piece joins the characters: before
    blanks, around ends of lines, and between a letter or number and a mark.  Each different part
    is encoded once and remembered, by a model that leaves texts as they are."""

    def __init__(self, model: bytes):
        import sentencepiece
        spec = parsed(model)
        rules, trainer = spec.normalizer_spec, spec.trainer_spec
        self.prefix = rules.add_dummy_prefix
        self.normalisers = None  # of both libraries, for models that do more than to put a blank before a text
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or trainer.treat_whitespace_as_suffix:
            self.normalisers = (sentencepiece.SentencePieceProcessor(model_proto=model).normalize,
                                build_tokenizer(spec).normalizer.normalize_str)
        rules.precompiled_charsmap, rules.remove_extra_whitespaces, rules.add_dummy_prefix = b"", False, False
        tokenizer = build_tokenizer(spec)
        self.marked, self.core = tokenizer.normalizer.normalize_str, tokenizer.model
        self.check = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.differing: set[str] = set()

        names = [p.piece.replace(" ", MARK) for p in spec.pieces if p.type not in (UNKNOWN, CONTROL, BYTE)]
        joined = {name[i:i + 2] for name in names for i in range(len(name) - 1)}
        # Unknown characters side by side are one piece, unless they are written as bytes.
        self.by_word = (trainer.byte_fallback or MARK in names) and not any(b == MARK != a for a, b in joined)
        self.by_line = trainer.byte_fallback and not any("\n" in pair for pair in joined)
        before = "".join(sorted({a for a, b in joined if a.isalnum() and b in string.punctuation}))
        self.closing = re.compile(rf"[!-/:-@\[-`{{-~](?<=[^\W_{before}].)" if trainer.byte_fallback else "(?!)")
        self.parts = BatchIds(self._parts, keep=150_000)

    def _normal(self, text: str) -> str:
        if not self.normalisers:
            return f" {text}" if self.prefix and text else text
        normal, rebuilt = (normalise(text) for normalise in self.normalisers)
        if normal != rebuilt:
            self.differing.add(normal)
        return normal

    def _divided(self, text: str) -> str:
        """A normalised text with a null character wherever it is cut."""
        text = BLANK.sub("\0\\g<0>", text) if "  " in text or MARK in text else text.replace(" ", "\0 ")
        if self.by_line:
            text = text.replace("\n", "\0\n\0")
        return self.closing.sub("\0\\g<0>", text)

    def _checked(self, parts: list[str], marked: list[str]) -> list[bytes]:
        """The packed ids of parts, which are also given with their blanks marked."""
        expected = self.check.encode(parts, num_threads=1)  # every core has a task of its own
        for part, own, ids in zip(parts, marked, expected, strict=True):
            if [t.id for t in self.core.tokenize(own)] != ids:
                self.differing.add(part)
        return [array("I", ids).tobytes() for ids in expected]

    def _parts(self, new: list[str]) -> list[bytes]:
        return self._checked(new, self.marked("\0".join(new)).split("\0")) if new else []

    def _whole(self, text: str) -> np.ndarray:
        return np.frombuffer(self._checked([text], [self.marked(text)])[0], np.uint32)

    def encode_all(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[bool]]:
        """The ids of each text, none for null, and whether both libraries gave the same for all its parts."""
        normal = [self._normal(text or "") for text in texts]
        whole = [not self.by_word or "\0" in text for text in normal]
        divided = ["" if alone else self._divided(text) for text, alone in zip(normal, whole, strict=True)]
        ids, places = self.parts(pc.split_pattern(pa.array(divided, pa.string()), "\0"))
        found = [self._whole(text) if alone else ids[a:b]
                 for text, alone, a, b in zip(normal, whole, places[:-1].tolist(), places[1:].tolist(), strict=True)]
        return found, [not any(part in text for part in self.differing) for text in normal]

    def encode(self, text: str | None) -> np.ndarray:
        return self.encode_all([text])[0][0]


class Decoder:
    """Decodes ids.  It needs the pieces only, which takes less memory than to load both libraries."""

    def __init__(self, model: bytes):
        spec = parsed(model)
        self.prefix = spec.normalizer_spec.add_dummy_prefix
        self.pieces = pa.array([bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else p.piece.replace(MARK, " ").encode()
                                for p in spec.pieces], pa.binary())

    def __call__(self, ids: pa.ListArray) -> list[str]:
        """The text of the pieces of each list, bytes joined to characters; bytes that form none
        give the replacement character."""
        ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()]).astype(np.int32)
        data = pc.binary_join(pa.ListArray.from_arrays(ends, self.pieces.take(ids.flatten())), b"").to_pylist()
        return [(text[1:] if self.prefix and text[:1] == b" " else text).decode(errors="replace") for text in data]


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    return Codec(model)


@lru_cache(maxsize=2)
def decoder(model: bytes) -> Decoder:
    return Decoder(model)


def encode_documents(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """`docs` as `row` with token_ids, n_tokens and parity (both libraries agree)."""
    with open(model_file, "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            for first, after in runs(batch.column(1), RUN):
                some = batch.slice(first, after - first)
                ids, parity = own.encode_all(some.column(1).to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                flat = pa.array(np.concatenate(ids).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.ListArray.from_arrays(offsets, flat), pa.array(parity)],
                    ["row", "token_ids", "parity"])
            pa.default_memory_pool().release_unused()  # encoding and decoding workers stand side by side

    rows = docs.select(F.struct(*[c for c in docs.columns if c != text_col] or [F.lit(0).alias("_")]).alias("row"), text_col)
    kind = rows.schema["row"].dataType.simpleString()
    return (rows.mapInArrow(encode, f"row {kind}, token_ids array<int>, parity boolean")
            .withColumn("n_tokens", F.size("token_ids")))


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """`encoded` with the `text` of its token_ids."""
    with open(model_file, "rb") as f:
        model = f.read()
    place = encoded.columns.index("token_ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after in runs(batch.column(place), RUN):
                some = batch.slice(first, after - first)
                texts = pa.array(decoder(model)(some.column(place)), pa.string())
                yield pa.RecordBatch.from_arrays([*some.columns, texts], [*some.schema.names, "text"])
            pa.default_memory_pool().release_unused()

    return encoded.mapInArrow(decode, encoded.select("*", F.lit("").alias("text")).schema)
