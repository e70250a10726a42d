"""Byte-pair encoding and decoding of whole corpora.

Distinct pieces of text are split into words by the tokenizer file's own rules.
The words' symbols then lie in one flat array, and every round merges the
lowest-ranked pair of each word at once; ranks are found by binary search over
the sorted pair keys.  A piece seen before is looked up, not encoded again.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm import arrays

# The letters that stand for the 256 bytes in byte-level vocabularies: visible
# Latin-1 characters for themselves, the others from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
BYTE_LETTERS = [chr(b if b in _VISIBLE else 256 + _HIDDEN.index(b)) for b in range(256)]
_BYTE_OF = np.zeros(512, np.uint8)
_BYTE_OF[[ord(x) for x in BYTE_LETTERS]] = range(256)

# Latin letters up to here need no composition and have one lower-case form.
LATIN_END = 0x250
SPACE, LETTER, NUMBER, OTHER = range(4)
_KIND = np.array([
    SPACE if c in (*range(0x09, 0x0E), 0x20, 0x85, 0xA0) else {"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER)
    for c in range(LATIN_END)
])

NO_MERGE = np.iinfo(np.int64).max
KNOWN_PIECES = 400_000
DECODED_ROWS = 500  # documents decoded at a time


class WordBpe:
    """The vocabulary of a ``tokenizers`` file of kind BPE with word ends."""

    def __init__(self, content: str) -> None:
        from tokenizers import Tokenizer

        rules = json.loads(content)
        model = rules["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or rules["decoder"] is not None:
            raise ValueError("not a BPE vocabulary with word ends and plain tokens")
        # The library only splits texts here and needs no vocabulary for it.
        bare = rules | {"added_tokens": [], "post_processor": None, "model": model | {"vocab": {}, "merges": [], "unk_token": None}}
        library = Tokenizer.from_str(json.dumps(bare))
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        # Ids of single bytes within a word and at its end.
        self.inner = np.array([vocabulary[x] for x in BYTE_LETTERS], np.int64)
        self.final = np.array([vocabulary[x + end] for x in BYTE_LETTERS], np.int64)
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, merged = (
            np.array([vocabulary[x] for x in column], np.int64)
            for column in zip(*((a, b, a + b) for a, b in merges), strict=True)
        )
        keys = left << 32 | right
        self.rank = np.argsort(keys)
        self.keys, self.merged = keys[self.rank], merged
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.pool = np.zeros(0, np.int32)
        self.first, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols of all words and the word of each, in order."""
        done = []
        rank = np.full(len(symbols), NO_MERGE)
        stale = np.arange(len(symbols) - 1)
        while len(symbols):
            pair = symbols[stale] << 32 | symbols[stale + 1]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank[stale] = np.where((self.keys[at] == pair) & (word[stale + 1] == word[stale]), self.rank[at], NO_MERGE)
            rank[-1] = NO_MERGE
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(word))))
            final = best == NO_MERGE
            if final.any():
                done.append((symbols[final], word[final]))
                symbols, word, rank, best = (x[~final] for x in (symbols, word, rank, best))
                if not len(symbols):
                    break
            join = rank == best
            # Of overlapping pairs (a a a) the first, third and so on merge.
            doubled = np.flatnonzero(join[1:] & join[:-1])
            for i in doubled.tolist():
                join[i + 1] &= not join[i]
            at = np.flatnonzero(join)
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(join), bool)
            keep[at + 1] = False
            symbols, word, rank, join = (x[keep] for x in (symbols, word, rank, join))
            stale = np.flatnonzero((join | np.append(join[1:], False))[:-1])
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def latin_words(self, pieces: list[str]) -> tuple[np.ndarray, ...]:
        """Bytes of all words, the word of each and the piece of each word,
        for lower-case pieces of Latin letters without apostrophes."""
        joined = " ".join(pieces)
        letters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kind = _KIND[letters]
        opens = (kind != np.append(SPACE, kind[:-1])) | (kind == NUMBER)
        opens &= kind != SPACE
        width = 1 + (letters >= 0x80)
        inside = np.repeat(kind != SPACE, width)
        word = np.repeat(np.cumsum(opens) - 1, width)[inside]
        return np.frombuffer(joined.encode(), np.uint8)[inside], word, np.cumsum(letters == 0x20)[opens]

    def other_words(self, pieces: list[str]) -> tuple[np.ndarray, ...]:
        """The same for any pieces, by the library's own rules."""
        words, owner = [], []
        for number, piece in enumerate(pieces):
            found = self.split(self.normalize(piece))
            words += [word for word, _ in found]
            owner += [number] * len(found)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        return _BYTE_OF[letters], np.repeat(np.arange(len(words)), [len(w) for w in words]), np.array(owner, np.int64)

    def learn(self, pieces: list[bytes]) -> None:
        """Encode pieces of text without white space and keep their ids."""
        texts = [piece.decode() for piece in pieces]
        if self.special_pattern:
            marked = [i for i, text in enumerate(texts) if "<" in text and self.special_pattern.search(text)]
        else:
            marked = []
        plain = [text.lower() for text in texts]
        simple = np.array(["'" not in t and (t.isascii() or max(t) < chr(LATIN_END)) for t in plain], bool)
        simple &= np.array([t.isascii() or max(t) < chr(LATIN_END) for t in texts], bool)
        simple[marked] = False
        hard = ~simple
        hard[marked] = False
        parts: list[str] = []
        owner: list[int] = []
        for i in marked:
            cut = [x for x in self.special_pattern.split(texts[i]) if x]
            parts += cut
            owner += [i] * len(cut)
        tokens = {n: self.special[x] for n, x in enumerate(parts) if x in self.special}
        ids, place = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for chosen, names, split in (
            (np.flatnonzero(simple), plain, self.latin_words),
            (np.flatnonzero(hard), texts, self.other_words),
            (np.array(owner, np.int64), None, self.other_words),
        ):
            if not len(chosen):
                continue
            given = [names[i] for i in chosen] if names else ["x" if n in tokens else x for n, x in enumerate(parts)]
            data, word, piece = split(given)
            symbols = self.inner[data]
            last = np.flatnonzero(np.append(word[1:] != word[:-1], True)) if len(word) else word
            symbols[last] = self.final[data[last]]
            made, word = self.merge(symbols, word)
            if not names and tokens:  # the x held the place of a special token
                made[np.searchsorted(piece[word], list(tokens))] = list(tokens.values())
            ids.append(made)
            place.append(chosen[piece[word]])
        where = np.concatenate(place)
        length = np.bincount(where, minlength=len(pieces))
        self.first = np.concatenate([self.first, len(self.pool) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.pool = np.concatenate([self.pool, np.concatenate(ids)[np.argsort(where, kind="stable")].astype(np.int32)])
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's begin."""
        starts, ends, bounds = arrays.words(data, offsets)
        _, one, which = np.unique(arrays.word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        pieces = [raw[i:j] for i, j in zip(starts[one].tolist(), ends[one].tolist(), strict=True)]
        if len(self.known) > KNOWN_PIECES:
            self.forget()
        if new := [piece for piece in pieces if piece not in self.known]:
            self.learn(new)
        number = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[which]
        length = self.length[number]
        total = np.append(0, np.cumsum(length))
        return self.pool[arrays.ranges(self.first[number], length)], total[bounds]


@lru_cache(2)
def _vocabulary(content: str) -> WordBpe:
    return WordBpe(content)


@lru_cache(2)
def _token_texts(content: str) -> np.ndarray:
    """The text of each token id; None for ids that have none."""
    rules = json.loads(content)
    names = rules["model"]["vocab"] | {t["content"]: t["id"] for t in rules["added_tokens"]}
    texts = np.empty(max(names.values()) + 1, object)
    texts[list(names.values())] = list(names)
    return texts


def _decoded(texts: np.ndarray, ids: np.ndarray) -> str:
    known = texts[ids[(ids >= 0) & (ids < len(texts))]]
    return " ".join([t for t in known.tolist() if t is not None])


def _with(batch: pa.RecordBatch, *values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, *values], [*batch.schema.names, *(f"made{i}" for i in range(len(values)))])


def _appended(df: DataFrame, source: str, run, kinds: dict[str, str]) -> DataFrame:
    """``df`` and the columns that ``run`` makes of ``source``, by name and
    type; older columns of these names are replaced."""
    new = [name.lower() for name in kinds]
    kept = [c for c in df.columns if c.lower() not in new]
    numbered = df.select(*[df[c].alias(f"c{i}") for i, c in enumerate(kept)], df[source].alias("source"))
    made = [f"made{i} {kind}" for i, kind in enumerate(kinds.values())]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema), *made])
    return numbered.mapInArrow(run, schema).select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)], *[F.col(f"made{i}").alias(name) for i, name in enumerate(kinds)]
    )


def encode_texts(
    docs: DataFrame, vocabulary_file: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None
) -> DataFrame:
    """``docs`` with the token ids of each whole text as ``array<int>``, and in
    ``decoded_col``, if named, the text that they decode to.

    The ids are those of the ``tokenizers`` library without added special
    tokens, truncation or padding; special tokens written out in a text are
    recognised.  Null and empty texts give an empty array.  The file is read
    where this is called and travels with the tasks.
    """
    content = Path(vocabulary_file).read_text(encoding="utf-8")

    def run(batches):
        bpe = _vocabulary(content)
        texts = _token_texts(content) if decoded_col else None
        for batch in batches:
            for a, b, data, offsets in arrays.chunks(batch.column("source")):
                ids, bounds = bpe.encode(data, offsets)
                made = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))]
                if decoded_col:
                    made.append(pa.array([_decoded(texts, ids[i:j]) for i, j in pairwise(bounds.tolist())], pa.string()))
                yield _with(batch.slice(a, b - a), *made)

    return _appended(docs, text_col, run, {ids_col: "array<int>"} | ({decoded_col: "string"} if decoded_col else {}))


def decode_ids(docs: DataFrame, vocabulary_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of each array of ids: its tokens, special ones
    included, joined by one space.  Null arrays give an empty text; ids outside
    the vocabulary are left out."""
    content = Path(vocabulary_file).read_text(encoding="utf-8")

    def run(batches):
        texts = _token_texts(content)
        for batch in batches:
            for first in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(first, DECODED_ROWS)
                found = [np.asarray(ids.values.drop_null(), np.int64) if ids.is_valid else np.zeros(0, np.int64) for ids in part.column("source")]
                yield _with(part, pa.array([_decoded(texts, ids) for ids in found], pa.string()))

    return _appended(docs, ids_col, run, {text_col: "string"})
