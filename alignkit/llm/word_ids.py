"""Token ids of whole texts from the ids of their words.

Many tokenizers never join characters across a single blank between two visible
characters.  For those, the ids of a text are the ids of its parts between such blanks, in
order.  Parts repeat very often, so each is tokenized once per worker and remembered: `BatchIds`
looks up every different part of many texts once and has the new ones encoded together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CUT = re.compile(r" (?<=\S )(?=\S)")
CLOSING = re.compile(r"[!-/:-@\[-`{-~](?<=[^\W_].)")  # a mark after a letter or number
OTHER_SPACE = "\t\n\v\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"


def uneven(text: str) -> bool:
    """Whether some blank of a text does not stand between two visible characters."""
    return ("  " in text or text[:1] == " " or text[-1:] == " "
            or any(c in text and (f" {c}" in text or f"{c} " in text) for c in OTHER_SPACE))


def cut(text: str) -> list[str]:
    """The parts of a text between single blanks that follow and precede visible characters."""
    return CUT.split(text) if uneven(text) else text.split(" ")


def runs(column: pa.Array, size: int = 1 << 23) -> list[tuple[int, int]]:
    """Where to divide texts or lists into runs of about `size` bytes or items: the first of each and the one after its last."""
    sizes = pc.binary_length(column) if pa.types.is_string(column.type) else pc.list_value_length(column)
    before = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), len(column)]
    return [(a, b) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]


class RememberedTogether:
    """The packed ids of different strings, the new ones encoded together.  The last `keep` strings are held, and
    as many older ones until the next are full."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], keep: int):
        self.encode, self.keep = encode, keep
        self.held: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, parts: list[str]) -> list[bytes]:
        held, older = self.held, self.older
        new = []
        for part in parts:
            if part not in held:
                if part in older:
                    held[part] = older[part]
                else:
                    new.append(part)
        held.update(zip(new, self.encode(new), strict=True))
        found = list(map(held.__getitem__, parts))
        if len(held) >= self.keep:
            self.held, self.older = {}, held
        return found


class BatchIds:
    """`encode` gives the packed ids of each of many different parts."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], keep: int = 400_000):
        self.packed = RememberedTogether(encode, keep)

    def __call__(self, parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts given as lists of parts, text after text, and where each text begins in them
        (and the last ends)."""
        coded = parts.flatten().dictionary_encode()
        found, codes = self.packed(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), coded.indices.to_numpy()
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = np.cumsum(lengths) - lengths  # of each different part
        counts = lengths[codes]
        places = np.concatenate([[0], np.cumsum(counts)])
        ids = np.frombuffer(b"".join(found), np.uint32)[np.repeat(begins[codes] - places[:-1], counts) + np.arange(places[-1])]
        sizes = pc.list_value_length(parts).fill_null(0).to_numpy(zero_copy_only=False)
        return ids, places[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]
