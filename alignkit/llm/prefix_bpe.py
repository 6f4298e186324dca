"""BPE encoding by dynamic programming over prefixes, and decoding.

The encoding of every prefix of a word ends with one certain token.  So the last token of each
prefix is found from left to right: among the tokens that end there, it is the only one that may
follow the last token of the shorter prefix before it.  The ids follow from the last prefix back to
the front.  The time is linear in the length of a word, however long it is.

* The tokens that end at a place come from an automaton whose state is the longest suffix read so
  far that begins a token (Aho-Corasick); its suffix links lead to the shorter ones.
* Whether two tokens may stand side by side is tested once per pair: no merge across their border
  may come before the merges that build them.

The tokenizer's file gives the vocabulary, merges, normaliser and division into words.  A null text
is the empty text, which has no ids.  Extra columns stay as they are.
"""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.llm.word_ids import CLOSING, BatchIds, runs

END = "\0"  # stands for the mark that a vocabulary puts at the end of words
NEVER = float("inf")
RUN = 1 << 21  # bytes of text, or ids, that are taken at once


class PrefixEncoder:
    """Token ids of one word.  `merges` are (left, right) in order of rank, where the mark
    `suffix` ends a word's last character."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        def own(token: str) -> str:
            return token[:-len(suffix)] + END if suffix and token.endswith(suffix) else token

        self.end = END if suffix else ""
        ids = {own(token): i for token, i in vocabulary.items()}
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}  # rank of the merge that makes a token
        for rank, (left, right) in enumerate(merges):
            pair = ids[own(left)], ids[own(right)]
            whole = ids[own(left) + own(right)]
            if whole in self.parts or any(self.made.get(part, -1) >= rank for part in pair):
                raise ValueError("every token must have one merge, later than those of its parts")
            self.ranks[pair], self.parts[whole], self.made[whole] = rank, pair, rank
        self.compatible: dict[int, bool] = {}  # by both tokens in one number, which takes half the memory of a pair
        alone = {i for token, i in ids.items() if len(token.rstrip(END)) == 1}
        for token, (left, right) in self.parts.items():  # in order of rank
            if left in alone and right in alone and self._apart(left, right, self.made[token]):
                alone.add(token)  # its own text is encoded as this token
        self.automaton = ahocorasick.Automaton()
        for text, token in ids.items():
            if token in alone:
                self.automaton.add_word(text, (token, len(text)))
        self.automaton.make_automaton()

    def _border(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that reach the token's border at `side`, from its last character to itself,
        each with the rank of the merge that takes it."""
        pieces, until = [], NEVER
        while True:
            pieces.append((token, until))
            if token not in self.parts:
                return pieces[::-1]
            token, until = self.parts[token][side], self.made[token]

    def _apart(self, left: int, right: int, before: float = NEVER) -> bool:
        """Whether no merge of a rank under `before` joins pieces of both tokens.  Where the same merge
        could take a piece on either side, the one further left goes first."""
        here, there = self._border(left, 1), self._border(right, 0)
        i = j = 0
        while True:
            (a, a_taken), (b, b_taken) = here[i], there[j]
            rank = self.ranks.get((a, b), NEVER)
            if rank < before and rank < a_taken and rank <= b_taken:
                return False
            if a_taken == b_taken == NEVER:
                return True
            if a_taken <= b_taken:
                i += 1
            else:
                j += 1

    def __call__(self, word: str) -> list[int]:
        if not word:
            return []
        compatible, last = self.compatible, [None] * (len(word) + len(self.end) + 1)
        for at, (token, length) in self.automaton.iter(word + self.end):
            if last[at + 1] is not None:
                continue
            start = at + 1 - length
            if start:
                before = last[start]
                if before is None:
                    continue
                pair = before[0] << 32 | token
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self._apart(before[0], token)
                if not fits:
                    continue
            last[at + 1] = token, start
        ids, at = [], len(last) - 1
        while at:
            token, at = last[at]
            ids.append(token)
        return ids[::-1]


class TextCodec:
    """Whole texts, for tokenizers that drop white space: then the ids of a text are those of its
    parts between blanks.  Parts repeat very often, so each is encoded once and remembered."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer
        self.tokenizer, spec = Tokenizer.from_str(content), json.loads(content)
        self.plain = re.compile(r"(?!)").fullmatch  # words that the normaliser and division leave as they are
        model = spec["model"]
        unlike = [k for k in ("dropout", "continuing_subword_prefix", "ignore_merges", "byte_fallback") if model.get(k)]
        if model["type"] != "BPE" or unlike or [w for w, _ in self._words("b \n c")] != ["b", "c"]:
            raise ValueError("only plain BPE tokenizers that drop white space are supported")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.word = PrefixEncoder(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added = added
        self.divide = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})").split if added else lambda part: [part]
        letters = "abcdefghijklmnopqrstuvwxyz"
        if [w for w, _ in self._words(letters)] == [letters]:
            self.plain = re.compile("[a-z]+").fullmatch
        # Whether a mark after a letter or number always begins a word; then it is a part of its own.
        self.closing = all(self._words(f"{a}{mark}{b}")[0][1] == (0, 1) for a in "a1" for mark in string.punctuation for b in ("", "a", "s", "1", mark))
        self.parts = BatchIds(lambda new: [array("I", self._part(part)).tobytes() for part in new], keep=250_000)
        names = {i: token for token, i in (model["vocab"] | added).items()}
        self.names = pa.array(map(names.get, range(max(names) + 1)), pa.string())
        self.join = spec["decoder"] is None

    def _words(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        own = self.tokenizer
        text = own.normalizer.normalize_str(text) if own.normalizer else text
        if not own.pre_tokenizer or self.plain(text):
            return [(text, (0, len(text)))]
        return own.pre_tokenizer.pre_tokenize_str(text)

    def _part(self, part: str) -> list[int]:
        if self.plain(part):
            return self.word(part)
        ids = []
        for piece in self.divide(part):
            if piece in self.added:
                ids.append(self.added[piece])
            elif piece:
                ids += [i for word, _ in self._words(piece) for i in self.word(word)]
        return ids

    def _parted(self, text: str) -> str:
        """A text with a blank wherever parts meet."""
        text = text.replace("\n", " ")
        return text if not self.closing or any(token in text for token in self.added) else CLOSING.sub(r" \g<0>", text)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text begins in them (and the last ends)."""
        return self.parts(pc.split_pattern(pa.array([self._parted(text or "") for text in texts], pa.string()), " "))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids: their tokens with blanks between, or what the file's decoder makes of them."""
        if not self.join:
            return pa.array([self.tokenizer.decode(x or [], skip_special_tokens=False) for x in ids.to_pylist()], pa.string())
        tokens = self.names.take(ids.flatten())
        if tokens.null_count:
            raise KeyError("an id that the vocabulary does not have")
        ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(ends, tokens), " ")


@lru_cache(maxsize=2)
def codec(content: str) -> TextCodec:
    return TextCodec(content)


def _by_slices(content: str, column: int, names: list[str], work: Callable[[TextCodec, pa.Array], list[pa.Array]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after in runs(batch.column(column), RUN):
                some = batch.slice(first, after - first)
                yield pa.RecordBatch.from_arrays([*some.columns, *work(codec(content), some.column(column))],
                                                 [*some.schema.names, *names])
            pa.default_memory_pool().release_unused()  # encoding and decoding workers stand side by side
    return run


def encode_documents(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """`docs` as `row`, without its text, with token_ids, n_tokens and ids_sha256 (over the ids as
    little-endian unsigned 32-bit integers)."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()

    def encode(own: TextCodec, texts: pa.Array) -> list[pa.Array]:
        ids, ends = own.encode(texts.to_pylist())
        data = memoryview(ids.astype("<u4")).cast("B")
        return [pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids.astype(np.int32))),
                pa.array([sha256(data[4 * a:4 * b]).hexdigest() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.string())]

    rows = docs.select(F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c != text_col]).alias("row"), F.col(text_col).alias("text"))
    kind = f"row {rows.schema['row'].dataType.simpleString()}, text string, token_ids array<int>, ids_sha256 string"
    return (rows.mapInArrow(_by_slices(content, 1, ["token_ids", "ids_sha256"], encode), kind)
            .select("row", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "ids_sha256"))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """`encoded` with `decoded`, the text of its token_ids."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()

    def decode(own: TextCodec, ids: pa.Array) -> list[pa.Array]:
        return [own.decode(ids)]

    return encoded.mapInArrow(_by_slices(content, encoded.columns.index("token_ids"), ["decoded"], decode),
                              encoded.select("*", F.lit("").alias("decoded")).schema)
