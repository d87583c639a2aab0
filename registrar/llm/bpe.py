"""Byte-pair encoding with an automaton compiled from the merge list.

The merges of a tokenizer are compiled one by one into a deterministic automaton over
tokens.  At first one state loops on every base symbol.  Merging ``u`` and ``v`` gives the
state that ``u`` leads to a copy without its ``v`` arc, and lets every state with a ``u``
arc follow a new arc ``uv`` to where ``v`` leads.  The automaton then accepts exactly one
token sequence for each word: the one that applying the merges in order gives.

Each token leads to a state of its own, so the automaton could have billions of arcs.  ``Automaton`` keeps
the gadgets in flat arrays and compiles an arc into its transition table when a word first needs it.
Decoding emits the labels of the arcs.

A null text counts as empty: no ids, and an empty decoded text.
"""

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_END = "</w>"
#: White space as Unicode defines it; Python's own classes also count four control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACES, CONTROLS = re.compile(f"[{SPACE}]+"), re.compile("[\x1c-\x1f]")
#: A worker forgets its pieces or words beyond these numbers, so its memory stays bounded; it then works them out anew.
PIECES_KEPT, WORDS_KEPT = 200_000, 300_000
#: Entries of an automaton's transition table, of 8 bytes each.
TRANSITIONS = 1 << 20


def byte_symbols() -> dict[int, str]:
    """A printable symbol for each byte: its own character, or one from 256 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(own)]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class Automaton:
    """Token automaton of one merge list: a state for each token, which is where all arcs with its label lead.

    The gadgets lie in flat arrays by token id.  Whether a state has an arc follows from them and is worked out on
    the arc's first use; the answers go to a transition table of fixed size, where new ones replace old ones.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self.vocab, self.width = vocab, max(vocab.values(), default=0) + 1
        self.reach: dict[str, int] = {}  # most symbols of a token, by its first three
        for body in (token.removesuffix(WORD_END) for token in vocab):
            self.reach[body[:3]] = max(len(body), self.reach.get(body[:3], 2))
        # The merge that made each token, and the tokens it put together; -1 for base symbols.
        self.age, self.front, self.back = (array("i", [-1]) * self.width for _ in range(3))
        self.removed: dict[int, int] = {}  # which merge took away the arc from one token to another
        for k, (u, v) in enumerate(merges):
            left, right, made = vocab[u], vocab[v], vocab[u + v]
            self.age[made], self.front[made], self.back[made] = k, left, right
            self.removed[left * self.width + right] = k
        self.table = array("q", [-1]) * TRANSITIONS

    def has_arc(self, left: int, right: int) -> bool:
        """Whether the state of ``left`` has an arc labelled ``right``.

        An arc stems from the gadget of the younger token, so go back to the arc it was copied from
        until some merge turns out to have removed it, or two base symbols are left.
        """
        limit = len(self.removed)
        while self.removed.get(left * self.width + right, limit) >= limit:
            a, b = self.age[left], self.age[right]
            if a == b == -1:
                return True
            if a > b:
                limit, left = a, self.back[left]
            else:  # a merge of equal halves removes the arc before it adds its own
                limit, right = b + 1, self.front[right]
        return False

    def encode_word(self, word: str) -> list[int]:
        """Ids of one pre-split word, given as byte symbols: the labels of its only accepted path.

        Tries the longest arc first.  A place is reached by one path only, so a place that leads
        nowhere is never tried again.
        """
        size, whole, vocab, table, reach, width = len(word), word + WORD_END, self.vocab, self.table, self.reach, self.width
        path: list[int] = []
        places: list[int] = []
        dead: set[int] = set()
        at, before, end = 0, -1, size  # every arc leaves the start
        while at < size:
            far = at + reach.get(word[at : at + 3], 2)
            if far < end:
                end = far
            while end > at:
                token = vocab.get(whole[at:] if end == size else word[at:end])
                if token is not None and end not in dead:
                    if before < 0:
                        break
                    arc = before * width + token
                    slot = arc * 0x9E3779B1 % TRANSITIONS
                    known = table[slot]
                    if known >> 1 != arc:
                        known = table[slot] = arc << 1 | self.has_arc(before, token)
                    if known & 1:
                        break
                end -= 1
            if end > at:
                places.append(at)
                path.append(token)
                at, before, end = end, token, size
            else:  # back to the arc that led here, and on to shorter ones
                dead.add(at)
                end = at - 1
                at = places.pop()
                path.pop()
                before = path[-1] if path else -1
        return path


class Pieces(dict):
    """Number of each distinct piece between white space; its ids lie in flat arrays."""

    def __init__(self, automaton: Automaton, split: str):
        self.automaton = automaton
        self.split = regex.compile(split)
        self.byte_table = byte_symbols()
        self.words: dict[str, bytes] = {}
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.ids, self.starts = array("i"), array("q", [0])
        if len(self.words) > WORDS_KEPT:
            self.words.clear()

    def __missing__(self, piece: str) -> int:
        for word in self.split.findall(piece):
            ids = self.words.get(word)
            if ids is None:
                plain = word.isascii() and word.isprintable()
                ids = self.words[word] = array("i", self.automaton.encode_word(
                    word if plain else word.encode().decode("latin-1").translate(self.byte_table))).tobytes()
            self.ids.frombytes(ids)
        self[piece] = number = len(self.starts) - 1
        self.starts.append(len(self.ids))
        return number


class Tokenizer:
    """What a ``tokenizers`` JSON file says of a lower-casing BPE model with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if spec["model"].get("end_of_word_suffix") != WORD_END or len(splits) != 1:
            raise ValueError(f"{path} is not a BPE tokenizer with word ends and one split pattern")
        self.split = splits[0]
        #: The first id beyond those that a text can yield.
        self.end_id = max([*self.vocab.values(), *self.special.values()]) + 1

    def encode_column(self, text: Column, width: int | None = None) -> Column:
        """Token ids of a text column: an array of int, or little-endian bytes with ``width`` for each id."""
        vocab, merges, special, split = self.vocab, self.merges, self.special, self.split

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pieces = Pieces(Automaton(vocab, merges), split)
            for texts in batches:
                ids = encode_batch(texts, pieces, special)
                yield packed(ids, width) if width else ids

        return F.arrow_udf(encode, "binary" if width else "array<int>", F.ArrowUDFType.SCALAR_ITER)(text)

    def decode_column(self, ids: Column) -> Column:
        """The labels of the ids, joined by spaces; ids outside the vocabulary have none."""
        found = {i: t for t, i in (self.vocab | self.special).items()}
        labels = F.split(F.lit(" ".join(found.get(i, "") for i in range(max(found) + 1))), " ")  # no label has a space
        label = lambda i: F.nullif(F.get(labels, i), F.lit(""))
        return F.coalesce(F.array_join(F.transform(ids, label), " "), F.lit(""))


def normalise(text: str) -> str:
    """NFC and lower case, each character on its own (a final sigma is like any other)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def encode_batch(texts: pa.Array, pieces: Pieces, special: dict[str, int]) -> pa.Array:
    """Ids of each text; special tokens are found in the raw text, before anything else."""
    marks = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
    found, ends = array("i"), [0]
    for value in texts:
        text, at = value.as_py() or "", 0
        if len(pieces) > PIECES_KEPT:
            pieces.clear()
        for mark in marks.finditer(text) if marks else ():
            found.frombytes(ids_of(text[at : mark.start()], pieces))
            found.append(special[mark[0]])
            at = mark.end()
        found.frombytes(ids_of(text[at:], pieces))
        ends.append(len(found))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(found, np.int32)))


def packed(ids: pa.ListArray, width: int) -> pa.BinaryArray:
    """The ids of each row as little-endian bytes."""
    ends, data = ids.offsets.to_numpy() * np.int32(width), ids.values.to_numpy().astype(f"<u{width}")
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def ids_of(text: str, pieces: Pieces) -> bytes:
    text = normalise(text)
    split = SPACES.split(text) if CONTROLS.search(text) else text.split()
    if not split:
        return b""
    numbers = np.fromiter(map(pieces.__getitem__, split), np.int64, len(split))
    starts = np.frombuffer(pieces.starts, np.int64)
    first, size = starts[numbers], starts[numbers + 1] - starts[numbers]
    before = np.cumsum(size) - size
    return np.frombuffer(pieces.ids, np.int32)[np.repeat(first - before, size) + np.arange(size.sum())].tobytes() if size.any() else b""
