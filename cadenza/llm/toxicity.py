"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings; filters of several widths slide over a text and
keep their strongest response, so one insult in a long text counts in full.
The network learns from all labelled texts, which stay where Spark put them: each
task adds up how its texts would change the network, and only these sums are
gathered.  Its threshold is calibrated for each language, which is told from the
text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm import arrays, language_id
from cadenza.operators.ranking import lookup
from cadenza.session import save_shared

BUCKETS = 1 << 22
KNOWN_FROM = 4  # training texts that must hold a word before it is learned
TELLING = 0.4  # least log ratio of a word's shares in the two classes, beyond its standard error
DIMENSIONS = 8
FILTERS = 6
WIDTHS = (1, 2, 3)
PAD = max(WIDTHS) - 1  # empty words after each text
ROUNDS = 16  # times that all training texts are gone through
STEP = 0.03
CALIBRATION = 4  # one training text in so many only sets thresholds
FINE = 100  # thresholds are told apart to one part in so many of a logit

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_GAPS = np.ones(256, bool)  # words are runs of ASCII letters and bytes beyond ASCII
_GAPS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


@dataclass
class ToxicityModel:
    """``known``: buckets of the learned words; ``filters``: for each width and
    place in it, the response to no learned word and then to each of them."""

    known: np.ndarray
    filters: list[list[np.ndarray]]
    weights: np.ndarray
    bias: float
    languages: language_id.LanguageModel
    thresholds: np.ndarray


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word, with two empty words after each text, and the
    place of each text's first word with one bound more."""
    lower = _LOWER[data]
    starts, ends, bounds = arrays.words(lower, offsets, _GAPS)
    words = (arrays.word_hashes(lower, starts, ends) >> np.uint64(42)).astype(np.int64)
    words = np.insert(words, np.repeat(bounds[1:], PAD), BUCKETS)
    return words, bounds + PAD * np.arange(len(bounds))


def _numbers(known: np.ndarray) -> np.ndarray:
    """The number of the learned word in each bucket, 0 for none."""
    table = np.zeros(BUCKETS + 1, np.int32)
    table[known] = np.arange(1, len(known) + 1)
    return table


def _slide(parts: list[np.ndarray], bounds: np.ndarray) -> np.ndarray:
    """The response of filters at each word, given those of each place in the
    filters to each word.  No window begins in the empty words after a text,
    since it would reach into the next one."""
    made = parts[0]
    for place, part in enumerate(parts[1:], 1):
        made[:-place] += part[place:]
    for k in range(1, PAD + 1):
        made[bounds[1:] - k] = 0
    return made


def _responses(filters: list[list[np.ndarray]], words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each filter's strongest response in each text, at least zero."""
    if len(bounds) < 2 or not filters:
        return np.zeros((len(bounds) - 1, sum(f[0].shape[1] for f in filters)), np.float32)
    return np.hstack([np.maximum.reduceat(_slide([table[words] for table in parts], bounds), bounds[:-1]) for parts in filters])


def _main_language(model: language_id.LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of each text's most likely language."""
    best = np.zeros(len(offsets) - 1, np.int64)
    has = np.flatnonzero(np.diff(offsets))
    if len(has) and len(model.languages) > 1:
        keys = language_id._triples(data, offsets)
        best[has] = np.argmax([np.add.reduceat(table[keys], offsets[:-1][has]) for table in model.scores], axis=0)
    return best


def _parts(values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Views of the network's values, which lie in rows of ``DIMENSIONS``: the
    embeddings, the filters of each width by place, the output weights, the bias."""
    outputs = FILTERS * len(WIDTHS)
    last = -(-(outputs + 1) // DIMENSIONS)
    filters = values[-last - sum(WIDTHS) * FILTERS : -last].reshape(-1, FILTERS, DIMENSIONS)
    flat = values[-last:].reshape(-1)
    return (
        values[: -last - sum(WIDTHS) * FILTERS], np.split(filters, np.cumsum(WIDTHS)[:-1]), flat[:outputs], flat[outputs : outputs + 1]
    )


def _first_values(surely: np.ndarray) -> np.ndarray:
    """A network that begins with how surely each word tells the classes apart,
    in the first dimension of its embedding; the rest is random."""
    rng = np.random.default_rng(1)
    outputs = FILTERS * len(WIDTHS)
    rows = len(surely) + 1 + sum(WIDTHS) * FILTERS - (-(outputs + 1) // DIMENSIONS)
    values = np.zeros((rows, DIMENSIONS))
    embedding, filters, weights, bias = _parts(values)
    embedding[1:] = rng.normal(0, 0.05, (len(surely), DIMENSIONS))
    embedding[1:, 0] = np.clip(surely / 2, -1, 4)
    for kernel in filters:
        kernel[:] = rng.normal(0, 0.1, kernel.shape)
        kernel[0, :, 0] += 0.5
    weights[:], bias[:] = 0.2, -1.0
    return values


def _slopes(values: np.ndarray, words: np.ndarray, bounds: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How the error changes with each value, over texts that weigh ``clean``
    and ``toxic`` in the two classes."""
    slopes = np.zeros_like(values)
    embedding, filters, weights, bias = _parts(values)
    pull, turn, outputs, level = _parts(slopes)
    text, vectors = np.repeat(np.arange(len(clean)), np.diff(bounds)), embedding[words]
    hidden, places = [], []
    for kernel in filters:
        made = _slide([vectors @ part.T for part in kernel], bounds)
        best = np.maximum.reduceat(made, bounds[:-1])
        at = np.zeros(best.shape, np.int64)
        for f in range(FILTERS):
            found = np.flatnonzero(made[:, f] == best[text, f])[::-1]
            at[text[found], f] = found  # the first of several is written last
        hidden.append(best)
        places.append(at)
    hidden = np.hstack(hidden)
    error = (clean + toxic) / (1 + np.exp(-(hidden @ weights + bias))) - toxic
    outputs[:], level[:] = hidden.T @ error, error.sum()
    back = np.split(np.outer(error, weights) * (hidden > 0), len(WIDTHS), axis=1)
    for kernel, change, part, at in zip(filters, turn, back, places, strict=True):
        for place in range(len(kernel)):
            word = words[np.minimum(at + place, len(words) - 1)]
            change[place] = np.einsum("tf,tfd->fd", part, embedding[word])
            np.add.at(pull, word.ravel(), (part[:, :, None] * kernel[place][None]).reshape(-1, DIMENSIONS))
    pull[0] = 0
    return slopes


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of saved texts and the place of each text's first word
    with one bound more."""
    texts = batch.column("words")
    bounds = np.append(0, np.cumsum(np.asarray(pc.binary_length(texts), np.int64))) // 4
    return np.frombuffer(b"".join(texts.to_pylist()), np.int32), bounds


def _learn(texts: DataFrame, surely: np.ndarray, sizes: tuple[int, int]) -> tuple[list[list[np.ndarray]], np.ndarray, float]:
    """Train the network by Adam, each step from all texts, in which both
    classes weigh the same."""
    values = _first_values(surely)
    first, second = np.zeros_like(values), np.zeros_like(values)
    columns = [f"s{i}" for i in range(DIMENSIONS)]
    for step in range(1, ROUNDS + 1):

        def run(batches, values=values):
            slopes = np.zeros_like(values)
            for batch in batches:
                if batch.num_rows:
                    words, bounds = _read(batch)
                    weigh = [np.asarray(batch.column(c)) * 0.5 / n for c, n in zip(("clean", "toxic"), sizes, strict=True)]
                    slopes += _slopes(values, words, bounds, *weigh)
            rows = np.flatnonzero(slopes.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *[pa.array(c) for c in slopes[rows].T]], ["row", *columns])

        sums = texts.mapInArrow(run, ", ".join(["row long", *[f"{c} double" for c in columns]]))
        found = sums.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
        slopes = np.zeros_like(values)
        slopes[np.asarray(found.column("row"), np.int64)] = np.column_stack([np.asarray(found.column(c)) for c in columns])
        first = 0.9 * first + 0.1 * slopes
        second = 0.999 * second + 0.001 * slopes**2
        values = values - STEP * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    embedding, filters, weights, bias = _parts(values)
    return [[(embedding @ part.T).astype(np.float32) for part in kernel] for kernel in filters], weights.copy(), float(bias[0])


def _threshold(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap that splits the classes with the fewest errors,
    given how many texts of each class have each logit."""
    order = np.argsort(logits)
    values, clean, toxic = logits[order], clean[order], toxic[order]
    wrong = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
    best = np.flatnonzero(wrong == wrong.min())
    edges = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
    return float(edges[best[len(best) // 2]])


def _word_sets(batches):
    """The different words of each text, as buckets of three bytes each."""
    for batch in batches:
        for a, b, data, offsets in arrays.chunks(batch.column("text")):
            words, bounds = _buckets(data, offsets)
            text = np.repeat(np.arange(b - a), np.diff(bounds))
            found = np.unique(text[words < BUCKETS] << 22 | words[words < BUCKETS])
            made = (found & (BUCKETS - 1)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
            ends = 3 * np.searchsorted(found, np.arange(b - a + 1) << 22)
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), _binary(made, ends)], ["id", "words"])


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Slices of the bytes of ``values``."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(values.tobytes())])


def _count_words(batches):
    """In how many clean and toxic texts each bucket occurs; the bucket -1
    counts all of them."""
    counts = np.zeros((2, BUCKETS), np.int64)
    sizes = np.zeros(2, np.int64)
    for batch in batches:
        for toxic in (0, 1):
            texts = batch.column("words").filter(pc.equal(batch.column("toxic"), toxic))
            sizes[toxic] += len(texts)
            made = np.frombuffer(b"".join(texts.to_pylist()), np.uint8).reshape(-1, 3).astype(np.int64) @ (1, 1 << 8, 1 << 16)
            np.add.at(counts[toxic], made, 1)
    rows = np.flatnonzero(counts.any(axis=0))
    for i in range(0, len(rows) + 1, 100_000):
        part = rows[i : i + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[0, part]), pa.array(counts[1, part])], ["bucket", "clean", "toxic"])
    yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array(sizes[:1]), pa.array(sizes[1:])], ["bucket", "clean", "toxic"])


def _training_texts(known: np.ndarray, languages: language_id.LanguageModel):
    """Each text as the numbers of its learned words.  Of other words in a row
    two stay, since no filter can tell more of them apart."""

    def run(batches):
        numbers = _numbers(known)
        for batch in batches:
            for a, b, data, offsets in arrays.chunks(batch.column("text")):
                words, bounds = _buckets(data, offsets)
                words, place = numbers[words], np.arange(len(words))
                last = np.where(words > 0, place, -1)
                last[bounds[:-1]] = np.maximum(last[bounds[:-1]], bounds[:-1] - 1)
                stays = place - np.maximum.accumulate(last) <= PAD
                ends = 4 * np.append(0, np.cumsum(stays))[bounds]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), _binary(words[stays].astype(np.int32), ends),
                     pa.array(_main_language(languages, data, offsets), pa.int32())],
                    ["id", "words", "language"],
                )

    return run


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", lang_col: str = "lang"
) -> ToxicityModel:
    """Learn from all labelled texts.  ``lang_col`` only teaches how to tell
    languages apart.

    If all labelled texts are of one class, every text gets its score, 0 or 1;
    without labelled texts every score is 0."""
    languages = language_id.train(docs, id_col, text_col, lang_col)
    known = lookup(labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    aside = F.pmod(F.xxhash64("id"), F.lit(CALIBRATION)) == 0
    sums = [F.sum(c).alias(c) for c in ("clean", "toxic")]

    sets = texts.mapInArrow(_word_sets, f"id {kind}, words binary").join(known, "id").select("words", "toxic")
    counts = save_shared(sets.mapInArrow(_count_words, "bucket long, clean long, toxic long").groupBy("bucket").agg(*sums), "word-counts")
    sizes = counts.where("bucket = -1").select("clean", "toxic").first() or (0, 0)
    if not all(sizes):
        certain = 1000.0 if sizes[1] else -1000.0
        return ToxicityModel(np.zeros(0, np.int64), [], np.zeros(0), certain, languages, np.zeros(max(1, len(languages.languages))))
    rate = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[0] + 1))
    unsure = F.sqrt(1 / (F.col("clean") + 0.5) + 1 / (F.col("toxic") + 0.5))
    telling = (
        counts.where((F.col("bucket") >= 0) & (F.col("clean") + F.col("toxic") >= KNOWN_FROM) & (F.abs(rate) - unsure >= TELLING))
        .select("bucket", (rate / unsure).alias("surely")).orderBy("bucket").toArrow()
    )
    buckets = np.asarray(telling.column("bucket"), np.int64)

    learned = save_shared(
        texts.mapInArrow(_training_texts(buckets, languages), f"id {kind}, words binary, language int").join(known, "id")
        .groupBy("words", "language", aside.alias("aside")).agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")),
        "toxicity-texts",
    )
    parts = {r.aside: (r.clean, r.toxic) for r in learned.groupBy("aside").agg(*sums).collect()}
    apart = len(parts) == 2 and all(map(all, parts.values()))  # else all texts serve both ends
    filters, weights, bias = _learn(learned.where("not aside") if apart else learned, np.asarray(telling.column("surely")), parts[False] if apart else tuple(sizes))

    def logits(batches):
        for batch in batches:
            if batch.num_rows:
                made = np.clip(_responses(filters, *_read(batch)) @ weights + bias, -500, 500)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("language"), pa.array(np.round(made * FINE).astype(np.int64)), batch.column("clean"), batch.column("toxic")],
                    ["language", "logit", "clean", "toxic"],
                )

    held = (learned.where("aside") if apart else learned).mapInArrow(logits, "language int, logit long, clean long, toxic long")
    held = held.groupBy("language", "logit").agg(*sums).toPandas()  # bounded by the range and fineness of logits
    cut = lambda rows: _threshold(rows["logit"].to_numpy() / FINE, rows["clean"].to_numpy(), rows["toxic"].to_numpy())
    thresholds = np.full(max(1, len(languages.languages)), cut(held.groupby("logit", as_index=False).sum()))
    for k, own in held.groupby("language"):
        if min(own["clean"].sum(), own["toxic"].sum()) >= 20:  # else too few to calibrate by
            thresholds[k] = cut(own)
    return ToxicityModel(buckets, filters, weights, bias, languages, thresholds)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every document; 0.5 is the
    threshold of its language.  Null and empty texts are scored as texts
    without words; repeated rows are kept."""

    def run(batches):
        numbers = _numbers(model.known)
        for batch in batches:
            for a, b, data, offsets in arrays.chunks(batch.column("text")):
                words, bounds = _buckets(data, offsets)
                logit = _responses(model.filters, numbers[words], bounds) @ model.weights + model.bias
                logit -= model.thresholds[_main_language(model.languages, data, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), pa.array(1 / (1 + np.exp(-np.clip(logit, -500, 500))))], ["id", "score"]
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
