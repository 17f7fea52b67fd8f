"""Language identification by unigram models over the pieces of a public vocabulary.

A word's probability in a language is the sum over all ways to cut it into
vocabulary pieces, each way weighted by the product of its pieces'
probabilities. A forward pass over the word adds them up. The pieces'
probabilities are fitted by expectation maximisation to a bounded sample of
labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from churnwise.llm.slices import by_text_size

#: Words of the sample that the pieces are fitted to are cut here; words of the texts to score never are.
LONGEST_FITTED_WORD = 24
SLICE_BYTES = 2 << 20
#: Sums over segmentations are brought back to 1 after so many letters, before they get too small for a double.
RESCALED = 16
NOT_LETTERS = r"[^\p{L}]+"
BASE = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> list[str]:
    """Lower-case letter strings among the pieces of a ``sentencepiece`` model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    found = (model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size()))
    return sorted({p for p in found if p.isalpha()})


class Segmenter:
    """Finds the pieces at every place of many words at once, by rolling hashes of their characters."""

    def __init__(self, pieces: list[str]):
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.sorted = hashes[self.order]
        self.size = len(pieces)
        self.longest = max(map(len, pieces), default=1)

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(BASE) + ord(c)) % (1 << 64)
        return h

    def pieces_at(self, words: np.ndarray) -> list[np.ndarray]:
        """For each length from 1, the piece number at each start; ``size`` where there is none.

        ``words`` is a matrix of code points, 0 behind a word's end. A single
        character outside the vocabulary gets the number ``size + 1``.
        """
        found, h = [], np.zeros(words.shape, np.uint64)
        for n in range(1, min(self.longest, words.shape[1]) + 1):
            last = words[:, n - 1:]
            h = h[:, :last.shape[1]] * BASE + last
            at = np.minimum(np.searchsorted(self.sorted, h), self.size - 1)
            hit = (self.sorted[at] == h) & (last > 0)
            found.append(np.where(hit, self.order[at], self.size))
        found[0] = np.where((found[0] == self.size) & (words > 0), self.size + 1, found[0])
        return found


def word_matrix(words: list[str]) -> np.ndarray:
    """Code points of words, padded with 0."""
    longest = max(1, max(map(len, words), default=1))
    return np.array(words, dtype=f"<U{longest}").view(np.uint32).reshape(len(words), longest).astype(np.uint64)


def forward(found: list[np.ndarray], table: np.ndarray) -> np.ndarray:
    """Sums over the segmentations of each word's beginnings: words x (length + 1) x languages."""
    rows, longest = found[0].shape
    sums = np.zeros((rows, longest + 1, table.shape[1]))
    sums[:, 0] = 1
    for end in range(1, longest + 1):
        for n in range(1, min(end, len(found)) + 1):
            sums[:, end] += sums[:, end - n] * table[found[n - 1][:, end - n]]
    return sums


def log_probabilities(found: list[np.ndarray], table: np.ndarray) -> np.ndarray:
    """Log of the sum over all segmentations of words of one length, of any length: words x languages."""
    rows, length = found[0].shape
    sums = [np.ones((rows, table.shape[1]))]  # of the beginnings that the next piece can follow, the latest last
    scale = np.zeros((rows, table.shape[1]))
    for end in range(1, length + 1):
        sums.append(sum(sums[-n] * table[found[n - 1][:, end - n]] for n in range(1, min(end, len(found)) + 1)))
        sums = sums[-len(found):]
        if end % RESCALED == 0:
            most = np.max(sums, axis=0)
            sums = [s / most for s in sums]
            scale += np.log(most)
    return np.log(sums[-1]) + scale


def fit_pieces(segmenter: Segmenter, words: list[str], counts: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Piece probabilities of one language from its words and their counts."""
    matrix = word_matrix(words)
    lengths = (matrix > 0).sum(axis=1)
    found = segmenter.pieces_at(matrix)
    rows = np.arange(len(words))
    weights = sum(np.bincount(f.ravel(), np.repeat(counts, f.shape[1]) * n, segmenter.size + 2)
                  for n, f in enumerate(found, 1))
    for _ in range(rounds + 1):
        weights[segmenter.size] = 0
        table = (weights + 0.01) / (weights + 0.01).sum()
        table[segmenter.size] = 0
        ahead = forward(found, table[:, None])[:, :, 0]
        total = ahead[rows, lengths]
        behind = np.zeros_like(ahead)
        behind[rows, lengths] = 1
        for start in range(matrix.shape[1] - 1, -1, -1):
            for n in range(1, min(len(found), matrix.shape[1] - start) + 1):
                behind[:, start] += table[found[n - 1][:, start]] * behind[:, start + n]
        weights = np.zeros(segmenter.size + 2)
        for n, f in enumerate(found, 1):
            share = ahead[:, :f.shape[1]] * table[f] * behind[:, n:n + f.shape[1]] * (counts / total)[:, None]
            weights += np.bincount(f.ravel(), share.ravel(), segmenter.size + 2)
    return table


def letter_words(text: Column) -> Column:
    """Lower-case runs of letters, long ones cut at :data:`LONGEST_FITTED_WORD`."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{1,%d}" % LONGEST_FITTED_WORD), 0)


class LanguageModel:
    """Piece probabilities for each language; small enough to go to every task."""

    def __init__(self, pieces: list[str], languages: list[str], table: np.ndarray):
        self.pieces, self.languages, self.table = pieces, languages, table

    @classmethod
    def fit(cls, labelled: DataFrame, pieces: list[str], texts_per_language: int = 200) -> LanguageModel:
        """Learn from about ``texts_per_language`` whole texts of each ``lang``, chosen by a hash of ``doc_id``."""
        labelled = labelled.where("lang is not null and text is not null")
        sizes = labelled.groupBy("lang").count()
        place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
        # One row per language, as many as the model has columns, so texts of a common language stay in their tasks.
        sample = labelled.join(F.broadcast(sizes), "lang").where(place * F.col("count") < texts_per_language)
        counts = (sample.select("lang", F.explode(letter_words(F.col("text"))).alias("word"))
                  .groupBy("lang", "word").count().toPandas())
        segmenter = Segmenter(pieces)
        languages = sorted(counts["lang"].unique())
        tables = []
        for language in languages:
            own = counts[counts["lang"] == language].sort_values("word")
            tables.append(fit_pieces(segmenter, own["word"].tolist(), own["count"].to_numpy(float)))
        return cls(pieces, languages, np.array(tables).T.copy())

    def score_words(self, segmenter: Segmenter, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, 0 for an empty one."""
        out = np.zeros((len(words), len(self.languages)))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for n in np.unique(lengths[lengths > 0]):  # words of one length need no padding
            at = np.flatnonzero(lengths == n)
            for part in np.array_split(at, len(at) * n // 100_000 + 1):
                if len(part):
                    out[part] = log_probabilities(segmenter.pieces_at(word_matrix([words[k] for k in part])), self.table)
        return out


def _score_batch(model: LanguageModel, segmenter: Segmenter, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Best language and its probability for each text. Every different word of the batch is scored once."""
    words = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), NOT_LETTERS)
    flat = words.flatten().dictionary_encode()
    distinct = flat.dictionary.to_pylist()
    scores = model.score_words(segmenter, distinct)
    numbers = flat.indices.to_numpy()
    letters = np.fromiter(map(len, distinct), np.int64, len(distinct))
    ends = np.cumsum(pc.list_value_length(words).to_numpy())
    names, best = [], np.zeros(len(texts))
    for k, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
        own = numbers[start:end]
        if not len(own) or not letters[own].any():
            names.append("und")
            continue
        total = scores[own].sum(axis=0)
        top = int(total.argmax())
        names.append(model.languages[top])
        best[k] = 1 / np.exp(total - total[top]).sum()
    return names, best


def identify_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",),
                       names: Sequence[str] = ("lang_pred", "score")) -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score`` (the language's probability, 0 to 1) for each row of ``docs``.

    ``names`` gives the two other names, for tables that have such columns.

    ``docs`` needs ``text`` and the columns ``keep``; others are ignored. Texts that
    are null or have no letter, and all texts if the model knows no language, are
    ``und`` with score 0. Of languages that fit equally, the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        segmenter = Segmenter(model.pieces)
        for batch in by_text_size(batches, "text", SLICE_BYTES):
            if model.languages:
                found, best = _score_batch(model, segmenter, batch.column("text"))
            else:
                found, best = ["und"] * len(batch), np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(found, pa.string()), pa.array(best)],
                                             [*keep, *names])

    chosen = docs.select(*keep, *([] if "text" in keep else ["text"]))
    schema = StructType([*chosen.schema.fields[:len(keep)], StructField(names[0], StringType()), StructField(names[1], DoubleType())])
    return chosen.mapInArrow(score, schema)
