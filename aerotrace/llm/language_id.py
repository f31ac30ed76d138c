"""Language of words and documents by a linear-chain conditional random field.

Each word of a text is labelled with a language. A word's prefixes, suffixes,
letter n-grams and, if it is a known frequent word, the word itself vote for
languages; learned transitions make neighbouring words agree unless the text
changes its language. The forward-backward algorithm gives the probability of
every language at every word, from all words of the text. Their mean over the
words is the text's share of each language.

The model is fitted on a sample of labelled documents of a stated size, with
sequences put together from runs of several languages. All texts are then
labelled in full. Long texts are cut into blocks whose transfer matrices are
multiplied, which is the same computation in fewer steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.llm.text_batches import running_hash, span_hash, spread, text_slices

UNKNOWN = "und"
BUCKETS = 1 << 17
BLOCK = 32
#: Texts whose words are found at once when fitting.
FIT_TEXTS = 64
#: A word speaks at most e^12 times more for one language than for another.
MOST = 12.0

LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


@dataclass(frozen=True)
class Fit:
    """How the model is fitted.

    At most about ``docs_per_language`` labelled documents of each language
    are used, of long ones the first ``most_chars`` characters.
    """

    docs_per_language: int = 400
    most_chars: int = 20_000
    steps: int = 150
    sequences: int = 192
    length: int = 48
    rate: float = 0.5
    seed: int = 17


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray      # BUCKETS + known words, languages
    transitions: np.ndarray  # languages, languages
    known: np.ndarray        # sorted hashes of frequent words


def _word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of runs of letters; texts must be kept apart by another sign."""
    letter = np.concatenate(([False], LETTERS[data], [False]))
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    return edges[::2], edges[1::2]


def _features(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray,
              known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words in a row, and where each word's begin."""
    lengths = ends - starts
    row = np.arange(len(starts), dtype=np.int32)
    rows, numbers = [], []

    def add(where: np.ndarray, a: np.ndarray, b: np.ndarray, salt: int) -> None:
        rows.append(where)
        numbers.append(((span_hash(sums, a, b) + np.uint64(salt)) % np.uint64(BUCKETS)).astype(np.int32))

    for n in (1, 2, 3, 4):
        fits = lengths >= n
        a, b = starts[fits], ends[fits]
        add(row[fits], a, a + n, 1000 * n)
        add(row[fits], b - n, b, 2000 * n)
        if n > 1:
            inner = spread(a, lengths[fits] - n + 1)
            add(np.repeat(row[fits], lengths[fits] - n + 1), inner, inner + n, 3000 * n)
    if len(known):
        word = span_hash(sums, starts, ends)
        at = np.minimum(np.searchsorted(known, word), len(known) - 1)
        hit = known[at] == word
        rows.append(row[hit])
        numbers.append((BUCKETS + at[hit]).astype(np.int32))
    where = np.concatenate(rows)
    order = np.argsort(where, kind="stable")
    return np.concatenate(numbers)[order], np.searchsorted(where[order], row)


def _votes(model: Model, features: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Log votes of every word for each language, the highest being 0."""
    if not len(begins):
        return np.zeros((0, len(model.languages)))
    votes = np.add.reduceat(model.weights[features], begins, axis=0)
    return np.maximum(votes - votes.max(axis=1, keepdims=True), -MOST)


def _marginals(votes: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over sequences of equal length.

    ``votes`` has the axes step, sequence, language. Returns the probability
    of each language at each place, and the expected number of transitions.
    """
    move = np.exp(transitions)
    seen = np.exp(votes)
    forward = np.empty_like(seen)
    backward = np.ones_like(seen)
    state = backward[0]
    for t in range(len(seen)):
        state = (state @ move) * seen[t]
        forward[t] = state = state / state.sum(axis=1, keepdims=True)
    pairs = np.zeros_like(move)
    for t in range(len(seen) - 2, -1, -1):
        after = seen[t + 1] * backward[t + 1]
        state = after @ move.T
        pairs += move * (forward[t] / (forward[t] * state).sum(axis=1, keepdims=True)).T.dot(after)
        backward[t] = state / state.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), pairs


def _labelled_words(rows: list[tuple[str, str]], number: dict[str, int]) -> tuple[np.ndarray, np.ndarray, dict[int, bytes]]:
    """Hash and language of every word in a row, and how each different word is spelt.

    Works on a few texts at a time, as running sums take many times their size.
    """
    hashes, labels, spelt = [], [], {}
    for at in range(0, len(rows), FIT_TEXTS):
        part = rows[at:at + FIT_TEXTS]
        lower = [text.lower().encode() for text, _ in part]
        raw = b"\n".join(lower) + b"\n"
        data = np.frombuffer(raw, np.uint8)
        starts, ends = _word_spans(data)
        found = span_hash(running_hash(data), starts, ends)
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in lower]), starts, "right")
        hashes.append(found)
        labels.append(np.array([number[lang] for _, lang in part], np.int32)[text])
        different, first = np.unique(found, return_index=True)
        for word, a, b in zip(different.tolist(), starts[first].tolist(), ends[first].tolist()):
            if word not in spelt:
                spelt[word] = raw[a:b]
    return np.concatenate(hashes), np.concatenate(labels), spelt


def fit_model(rows: list[tuple[str, str]], fit: Fit = Fit()) -> Model:
    """Fit the field on (text, language) rows by stochastic gradient steps."""
    if not rows:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0)), np.zeros(0, np.uint64))
    rng = np.random.default_rng(fit.seed)
    rows = sorted(rows)
    languages = sorted({lang for _, lang in rows})
    found, label, spelt = _labelled_words(rows, {lang: i for i, lang in enumerate(languages)})
    hashes, which, counts = np.unique(found, return_inverse=True, return_counts=True)
    known = hashes[counts >= 3]
    different = [spelt[word] for word in hashes.tolist()]
    ends = np.cumsum([len(word) for word in different], dtype=np.int64)
    starts = np.append(0, ends)[:-1]
    features, begins = _features(running_hash(np.frombuffer(b"".join(different), np.uint8)), starts, ends, known)
    sizes = np.diff(np.append(begins, len(features)))
    model = Model(languages, np.zeros((BUCKETS + len(known), len(languages)), np.float32),
                  np.zeros((len(languages), len(languages))), known)
    by_language = [np.flatnonzero(label == i) for i in range(len(languages))]
    by_language = [places for places in by_language if len(places)]
    grown, grown_moves = np.full_like(model.weights, 1e-4), np.full_like(model.transitions, 1e-4)
    for _ in range(fit.steps if by_language else 0):
        # A sequence is a row of runs, each from one place of a random language.
        changes = rng.random((fit.length, fit.sequences)) < 1.5 / fit.length
        changes[0] = True
        places = np.zeros(changes.shape, np.int64)
        pick = rng.integers(0, len(by_language), changes.sum())
        places[changes] = [by_language[p][int(u * len(by_language[p]))]
                           for p, u in zip(pick.tolist(), rng.random(len(pick)).tolist())]
        for t in range(1, fit.length):
            places[t] = np.where(changes[t], places[t], (places[t - 1] + 1) % len(label))
        gold = np.eye(len(languages))[label[places]]
        words, back = np.unique(which[places], return_inverse=True)
        used = features[spread(begins[words], sizes[words])]
        votes = _votes(model, used, np.cumsum(sizes[words]) - sizes[words])[back.reshape(places.shape)]
        chance, pairs = _marginals(votes, model.transitions)
        scale = 1 / fit.sequences
        off = (chance - gold).reshape(-1, len(languages)) * scale
        per_word = np.stack([np.bincount(back.ravel(), off[:, k], len(words))
                             for k in range(len(languages))], axis=1)
        touched, at = np.unique(used, return_inverse=True)
        wide = np.repeat(per_word, sizes[words], axis=0)
        slope = np.stack([np.bincount(at, wide[:, k], len(touched)) for k in range(len(languages))], axis=1)
        grown[touched] += slope ** 2
        model.weights[touched] -= fit.rate * slope / np.sqrt(grown[touched])
        slope = (pairs - np.einsum("tsi,tsj->ij", gold[:-1], gold[1:])) * scale
        grown_moves += slope ** 2
        model.transitions -= fit.rate * slope / np.sqrt(grown_moves)
    model.transitions -= model.transitions.max()
    return model


def _language_shares(votes: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Mean probability of every language over the words of each text.

    ``votes`` holds the words of all texts in a row, ``counts`` how many each
    text has. Texts are cut into blocks; the transfer matrix of each block
    carries the forward and backward messages across it, so that all blocks
    can be worked on side by side.
    """
    size = votes.shape[1]
    move = np.exp(np.maximum(transitions, -MOST))
    blocks = -(-counts // BLOCK)
    total = int(blocks.sum())
    text = np.repeat(np.arange(len(counts)), blocks)
    turn = np.arange(total) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = (np.cumsum(counts) - counts)[text] + turn * BLOCK
    inside = np.minimum(counts[text] - turn * BLOCK, BLOCK)
    seen = np.ones((BLOCK, total, size))
    for t in range(BLOCK):
        full = inside > t
        seen[t, full] = np.exp(votes[start[full] + t])

    carry = np.broadcast_to(np.eye(size), (total, size, size)).copy()
    for t in range(BLOCK):
        step = (carry.reshape(-1, size) @ move).reshape(carry.shape) * seen[t][:, None, :]
        carry = np.where((inside > t)[:, None, None], step, carry)
        if t % 8 == 7:
            carry /= carry.max(axis=(1, 2), keepdims=True)

    ahead, behind = np.ones((total, size)), np.ones((total, size))
    first = np.cumsum(blocks) - blocks
    order = np.argsort(-blocks, kind="stable")
    left = np.searchsorted(-blocks[order], -np.arange(1, blocks.max(initial=0)), "right")
    for turn_, n in enumerate(left.tolist()):
        at = first[order[:n]] + turn_
        at = at[turn_ + 1 < blocks[order[:n]]]
        message = np.einsum("ni,nij->nj", ahead[at], carry[at])
        ahead[at + 1] = message / message.sum(axis=1, keepdims=True)
        at = (first + blocks)[order[:n]] - 1 - turn_
        at = at[at > first[order[:n]]] if turn_ else at[blocks[order[:n]] > 1]
        message = np.einsum("nij,nj->ni", carry[at], behind[at])
        behind[at - 1] = message / message.sum(axis=1, keepdims=True)

    forward = np.empty_like(seen)
    for t in range(BLOCK):
        ahead = (ahead @ move) * seen[t]
        ahead /= ahead.sum(axis=1, keepdims=True)
        forward[t] = ahead
    shares = np.zeros((total, size))
    for t in range(BLOCK - 1, -1, -1):
        full = (inside > t)[:, None]
        both = forward[t] * behind
        shares += np.where(full, both / both.sum(axis=1, keepdims=True), 0)
        back = (seen[t] * behind) @ move.T
        behind = np.where(full, back / back.sum(axis=1, keepdims=True), behind)
    filled = np.flatnonzero(counts)
    out = np.zeros((len(counts), size))
    if len(filled):
        out[filled] = np.add.reduceat(shares, first[filled], axis=0) / counts[filled][:, None]
    return out


def _judge(text: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Predicted language of every text, and its share of the words."""
    if not model.languages:
        return np.full(len(text), UNKNOWN, object), np.zeros(len(text))
    texts = pc.fill_null(text, "")
    some = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
    lower = [t.encode() for t in pc.utf8_lower(texts).to_pylist()]
    data = np.frombuffer(b"\n".join(lower) + b"\n", np.uint8)
    starts, ends = _word_spans(data)
    sums = running_hash(data)
    _, first, which = np.unique(span_hash(sums, starts, ends), return_index=True, return_inverse=True)
    votes = _votes(model, *_features(sums, starts[first], ends[first], model.known))[which]
    counts = np.diff(np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in lower)])))
    shares = _language_shares(votes, counts, model.transitions)
    best = np.where(some, shares.argmax(axis=1), len(model.languages))
    return (np.array([*model.languages, UNKNOWN], object)[best],
            np.where(some, np.clip(shares.max(axis=1), 0, 1), 0.0))


def held_out():
    """Whether a document is kept from fitting: a quarter, by the hash of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))


def sample_for_fit(docs: DataFrame, fit: Fit = Fit()) -> list[tuple[str, str]]:
    """Labelled texts for fitting, about as many of each language.

    A text is taken if its hash lies below the share of its language's
    different texts that is needed, so the same table always gives the same
    sample. Copies of a text count once.
    """
    usable = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
              .select(F.substring("text", 1, fit.most_chars).alias("text"), "lang"))
    counts = {r.lang: r.texts for r in usable.groupBy("lang")
              .agg(F.count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    wanted = F.lit(False)
    for lang, count in sorted(counts.items()):
        wanted |= (F.col("lang") == lang) & (chance < fit.docs_per_language / count)
    return [(r.text, r.lang) for r in usable.where(wanted).distinct().collect()]


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score of every document, from its text alone.

    ``score`` is the predicted language's share of the words, 0 to 1. A null
    text or one without letters gives ``und`` with score 0, and so does every
    text if the model knows no language. Each row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_slices(batches):
            language, share = _judge(batch.column("text"), shared.value)
            yield pa.record_batch([batch.column("doc_id"), pa.array(language, pa.string()), pa.array(share)],
                                  ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "lang_pred string, score double")


def in_known_language(docs: DataFrame, model: Model, least_share: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the model knows.

    Dropped are null texts, texts without letters, and those where no
    language has ``least_share`` of the words. Columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_slices(batches):
            language, share = _judge(batch.column("text"), shared.value)
            yield batch.filter(pa.array((language != UNKNOWN) & (share >= least_share)))

    return docs.mapInArrow(run, docs.schema)
