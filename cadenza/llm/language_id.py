"""Language identification of whole texts, with spans for mixed ones.

The script of a word narrows the languages it may be in.  Each candidate scores
the word by its letter triples, and a Viterbi path with a penalty for every
switch labels the words, so single odd words don't break a span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm import arrays

UNKNOWN = "und"
SWITCH_PENALTY = 20.0

# Scripts by the first byte of a letter in UTF-8.
SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [0xD0, 0xD1, 0xD2, 0xD3],
    "armenian and hebrew": [0xD4, 0xD5, 0xD6, 0xD7],
    "arabic": [0xD8, 0xD9, 0xDA, 0xDB],
    "indic and thai": [0xE0],
    "east asian": [0xE3, 0xE4, 0xE5, 0xE6, 0xE7, 0xE8, 0xE9],
    "hangul": [0xEA, 0xEB, 0xEC, 0xED],
}
_SCRIPT = np.zeros(256, np.uint8)
for _bit, _leads in enumerate(SCRIPTS.values()):
    _SCRIPT[_leads] = 1 << _bit
_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])  # without those of four bytes
_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[0x09:0x0E] = 0x20


@dataclass(frozen=True)
class LanguageModel:
    """``scores``: for each language a log-likelihood per hashed letter triple;
    ``scripts``: the scripts each language is written in, as bits."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _scripts(data: np.ndarray) -> np.ndarray:
    """The script of the letter that begins at each byte, as a bit; 0 for none.
    Signs and digits that share a first byte with letters have none."""
    scripts = _SCRIPT[data]
    at = np.flatnonzero((scripts > 0) & (data >= 0xC0))
    ahead = np.append(data, [0, 0]).astype(np.int64) & 0x3F
    lead = data[at].astype(np.int64)
    code = np.where(lead < 0xE0, (lead & 0x1F) << 6 | ahead[at + 1], (lead & 0x0F) << 12 | ahead[at + 1] << 6 | ahead[at + 2])
    scripts[at[~_LETTER[code]]] = 0
    return scripts


def _triples(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A number below 65,536 for each byte with the two before it."""
    plain = _PLAIN[data]
    before, second = np.roll(plain, 1), np.roll(plain, 2)
    first = offsets[:-1][np.diff(offsets) > 0]
    before[first] = second[first] = 0x20
    second[np.minimum(first + 1, len(data) - 1)] = 0x20
    return ((second << 16 | before << 8 | plain) * np.uint32(2654435761)) >> 16


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every text whose language is known.  Each task counts its own
    letter triples by language, so only these counts are gathered."""
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())

    def count(batches):
        found: dict[str, np.ndarray] = {}  # triples, then the letters of each script
        for batch in batches:
            for a, b, data, offsets in arrays.chunks(batch.column("text")):
                langs = batch.column("lang").slice(a, b - a).dictionary_encode()
                lang = np.repeat(np.asarray(langs.indices, np.int64), np.diff(offsets))
                keys, script, names = _triples(data, offsets) if len(data) else data, _scripts(data), langs.dictionary.to_pylist()
                letters, written = np.flatnonzero(_PLAIN[data] != 0x20), np.flatnonzero(script)
                triples = np.bincount(lang[letters] << 16 | keys[letters], minlength=len(names) << 16).reshape(-1, 1 << 16)
                scripts = np.bincount(lang[written] << 8 | script[written], minlength=len(names) << 8).reshape(-1, 1 << 8)
                for k, name in enumerate(names):
                    made = np.append(triples[k], scripts[k, 1 << np.arange(8)])
                    found[name] = found[name] + made if name in found else made
        for name, made in found.items():
            # All scripts are named, so that a language without letters stays in the list.
            where = np.append(np.flatnonzero(made[: 1 << 16]), (1 << 16) + np.arange(8))
            key = np.where(where < 1 << 16, where, (1 << 16) - 1 - where)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(where)), pa.array(key, pa.int32()), pa.array(made[where], pa.int64())], ["lang", "key", "n"])

    counts = (
        known.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
        .mapInArrow(count, "lang string, key int, n long")
        .groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas()
    )
    if not len(counts):
        return LanguageModel([], np.zeros((0, 1 << 16), np.float32), np.zeros(0, np.uint8))
    languages = sorted(counts["lang"].unique())
    row = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    key, n = counts["key"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
    table, scripts = np.full((len(languages), 1 << 16), 0.5), np.zeros((len(languages), 8))
    table[row[key >= 0], key[key >= 0]] += n[key >= 0]
    scripts[row[key < 0], -1 - key[key < 0]] = n[key < 0]
    used = scripts > 0.01 * scripts.sum(axis=1, keepdims=True)
    scores = np.log(table / table.sum(axis=1, keepdims=True))
    return LanguageModel(languages, (scores - scores.mean(axis=0)).astype(np.float32), (used * (1 << np.arange(8))).sum(axis=1).astype(np.uint8))


def _viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word of one text."""
    steps, languages = scores.shape
    came = np.zeros((steps, languages), np.int16)
    best, stay = scores[0].astype(np.float64), np.arange(languages)
    for t in range(1, steps):
        top = int(best.argmax())
        moves = best[top] - penalty > best
        came[t] = np.where(moves, top, stay)
        best = np.where(moves, best[top] - penalty, best) + scores[t]
    path = np.empty(steps, np.int64)
    path[-1] = best.argmax()
    for t in range(steps - 1, 0, -1):
        path[t - 1] = came[t, path[t]]
    return path


def label_words(
    model: LanguageModel, data: np.ndarray, offsets: np.ndarray, penalty: float = SWITCH_PENALTY
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The language number of each word, which words have letters, which of
    them a learned language can write, and each text's first word with one
    bound more."""
    starts, _, bounds = arrays.words(data, offsets)
    if not len(starts) or not model.languages:
        none = np.zeros(len(starts), bool)
        return np.zeros(len(starts), np.int64), none, none, bounds
    keys = _triples(data, offsets)
    keys_in_gaps = _PLAIN[data] == 0x20
    scripts = np.bitwise_or.reduceat(_scripts(data), starts)
    scores = np.empty((len(starts), len(model.languages)), np.float32)
    for k, table in enumerate(model.scores):
        values = table[keys]
        values[keys_in_gaps] = 0
        scores[:, k] = np.add.reduceat(values, starts)
    fits = (scripts[:, None] & ~model.scripts[None, :]) == 0
    possible = fits.any(axis=1)
    scores[~fits & possible[:, None]] = -SWITCH_PENALTY
    scores[(scripts == 0) | ~possible] = 0
    # One language is the best path of a text if no run of words gains another
    # language more than one switch costs.
    sums = np.zeros((len(starts) + 1, len(model.languages)))
    np.cumsum(scores, axis=0, dtype=np.float64, out=sums[1:])
    totals = sums[bounds[1:]] - sums[bounds[:-1]]
    main = totals.argmax(axis=1)
    text = np.repeat(np.arange(len(main)), np.diff(bounds))
    path = main[text]
    gain = np.zeros(len(main))
    for k in range(len(model.languages)):
        lead = np.cumsum(scores[:, k] - scores[np.arange(len(path)), path], dtype=np.float64)
        before = np.append(0, lead[:-1])
        level = text * (2 * np.abs(lead).max() + 1)  # keeps earlier texts out of the running least
        rise = lead - (np.minimum.accumulate(before - level) + level)
        has = np.flatnonzero(np.diff(bounds))
        gain[has] = np.maximum(gain[has], np.maximum.reduceat(rise, bounds[:-1][has]))
    for i in np.flatnonzero(gain > penalty):
        path[bounds[i] : bounds[i + 1]] = _viterbi(scores[bounds[i] : bounds[i + 1]], penalty)
    return path, scripts > 0, (scripts > 0) & possible, bounds


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the language of most words, ``lang_score``,
    that language's share of the words with letters, and ``lang_spans``, the
    runs of words in one language (language, first word, words).

    Null texts and texts without a letter get ``und``, the score 0 and no
    spans.  Words in a script of no learned language count for none, so a text
    of such words alone also has the score 0 and no spans.  Columns of these
    names are replaced; rows are kept as they are.
    """
    made = ["lang_pred", "lang_score", "lang_spans"]
    kept = [c for c in docs.columns if c.lower() not in made]

    def run(batches):
        names = [*model.languages, UNKNOWN]
        for batch in batches:
            for a, b, data, offsets in arrays.chunks(batch.column("source")):
                path, lettered, writable, bounds = label_words(model, data, offsets)
                count = np.diff(bounds)
                text = np.repeat(np.arange(b - a), count)
                votes = np.bincount(text[writable] * len(names) + path[writable], minlength=(b - a) * len(names)).reshape(b - a, -1)
                total = np.bincount(text[lettered], minlength=b - a)
                best = np.where(total > 0, votes.argmax(axis=1), len(names) - 1)
                score = np.where(total > 0, votes.max(axis=1) / np.maximum(total, 1), 0.0)
                for i in np.flatnonzero((total == 0) & (np.diff(offsets) > 0)):
                    # Letters of scripts that the table doesn't list.
                    if model.languages and any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode())):
                        best[i] = 0
                opens = np.flatnonzero((np.diff(path, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
                opens = opens[votes.any(axis=1)[text[opens]]]
                ends = np.minimum(np.append(opens[1:], len(path)), bounds[text[opens] + 1])
                spans = pa.StructArray.from_arrays(
                    [pa.array([names[i] for i in path[opens]], pa.string()), pa.array(opens - bounds[text[opens]], pa.int32()),
                     pa.array(ends - opens, pa.int32())],
                    ["lang", "start", "n"],
                )
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[opens], np.arange(b - a + 1)), pa.int32()), spans)
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([names[i] for i in best]), pa.array(score), lists], [*part.schema.names, *made]
                )

    numbered = docs.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(kept)], docs[text_col].alias("source"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema)
    spans = "array<struct<lang:string,start:int,n:int>>"
    out = numbered.mapInArrow(run, f"{schema}, lang_pred string, lang_score double, lang_spans {spans}")
    return out.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)], *made)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
