"""Language identification for texts that may mix languages.

Candidate languages for a word are first filtered by its script. Each candidate assigns the word a
naive Bayes cost from character trigram and whole-word features. The Viterbi algorithm then finds
the minimum-cost labelling of all words, with a penalty for each language switch. A document's
language is the one whose spans contain the most letters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct

from pointframe.functions.values import quoted
from pointframe.llm.arrays import (
    BATCH_BYTES,
    split_batches_by_size,
    to_list_array,
    run_start_indices,
    scan,
    to_struct_array,
)
from pointframe.llm.frames import annotate, limit_arrow_batch_size
from pointframe.llm.words import Vocabulary, Words, WordSplitter
from pointframe.plans.execution import collect_at_most

UNDETERMINED = "und"

# The Unicode blocks of the major scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_N_SCRIPTS = len(SCRIPT_RANGES) + 1
# A language uses a script if more than this fraction of its words are written in it.
_SCRIPT_SHARE = 0.02

# Cap the size of the cost matrix, regardless of corpus size.
_MODEL_CELLS = 1 << 24
_MOST_BUCKETS = 1 << 18
_FEWEST_BUCKETS = 1 << 10
_SMOOTHING = 0.02
# Down-weight trigrams: each letter appears in three, so they are strongly correlated.
_TRIGRAM_WEIGHT = 0.5
# Costs are quantized to integer multiples of this fraction of a nat, so ties are exact.
_COST_UNIT = 1 / 64
_MOST_NATS_PER_WORD, _RULED_OUT = 10, 1 << 24

_RESULT_SCHEMA = "lang_pred string, lang_score double, lang_spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters per language: scripts used, prior cost, and the cost of each hashed feature."""

    languages: list[str]
    uses_script: np.ndarray
    priors: np.ndarray
    costs: np.ndarray


def train_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Train a model from feature counts over labelled texts. Rows with a null in either column add no features."""
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(
        *(col(quoted(name)).cast("string") for name in (text_col, lang_col))
    )
    labelled = labelled.toDF("text", "lang").filter(isnotnull("lang"))
    doc_counts = dict(
        collect_at_most(
            labelled.groupBy("lang").count(),
            _MODEL_CELLS // _FEWEST_BUCKETS // 2,
            "languages",
        )
    )
    languages = sorted(doc_counts)
    n_buckets = min(_MODEL_CELLS // max(len(languages), 1) // 2, _MOST_BUCKETS)
    shape = (len(languages), 2 * n_buckets + _N_SCRIPTS)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, counts = WordSplitter(), np.zeros(shape)
        for batch in split_batches_by_size(batches, 2 * BATCH_BYTES):
            words = splitter(batch["text"])
            word_labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()[
                words.owners
            ]
            trigrams, unigrams, scripts = _extract_features(words.vocabulary, n_buckets)
            features = np.concatenate([trigrams, unigrams, 2 * n_buckets + scripts])
            for language in np.flatnonzero(np.bincount(word_labels)):
                word_counts = np.bincount(
                    words.entries[word_labels == language], minlength=len(unigrams)
                ).astype(float)
                weights = np.concatenate(
                    [
                        np.repeat(word_counts, words.vocabulary.lengths),
                        word_counts,
                        word_counts,
                    ]
                )
                counts[language] += np.bincount(features, weights, shape[1])
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    sparse_counts = (
        labelled.mapInArrow(count_features, "cell bigint, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    trigrams, unigrams, scripts = np.split(counts, [n_buckets, 2 * n_buckets], axis=1)
    return LanguageModel(
        languages,
        uses_script=scripts > _SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True),
        priors=np.log(
            [max(doc_counts.values()) / doc_counts[language] for language in languages]
        ),
        costs=np.hstack(
            [
                _TRIGRAM_WEIGHT * _smoothed_neg_log_probs(trigrams),
                _smoothed_neg_log_probs(unigrams),
            ]
        ).astype(np.float32),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``lang_pred``, ``lang_score`` and ``lang_spans`` (``start``, ``end`` in characters, ``lang``).

    The score, from 0 to 1, is the fraction of letters in spans of the predicted language, times
    the probability of that language for those spans. Letters in an unknown script do not count
    toward any language. ``switch_penalty`` is in nats; a word's cost is capped at ten nats, unless
    its script forces a switch. Ties go to the language that sorts first.

    A text that is null or has no letters is ``und`` with score 0, as is every text if the model
    has no languages. Each row is classified independently and without truncation, so ids and
    duplicate rows do not affect the result. Empty input returns no rows.
    """
    penalty = min(round(switch_penalty / _COST_UNIT), _RULED_OUT // 4)
    batch_bytes = BATCH_BYTES // (len(model.languages) // 8 + 1)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        splitter = WordSplitter()
        for batch in split_batches_by_size(batches, batch_bytes):
            yield _predict_languages(
                splitter(batch["text"]), batch.num_rows, model, penalty
            )

    return annotate(docs, text_col, predict_batches, _RESULT_SCHEMA)


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows for which ``identify_languages`` predicts a language with a score of at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col(quoted(text_col)).rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), col(quoted(text_col)).alias("text")),
        model,
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("lang_score") >= min_score)
    ).select("row.*")


def _extract_features(
    vocabulary: Vocabulary, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each letter's trigram hash bucket, each word's hash bucket, and the script of each word's first letter."""
    initials = vocabulary.letters[vocabulary.firsts]
    scripts = np.zeros(len(vocabulary.firsts), np.int64)
    for script, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            scripts[(initials >= first) & (initials <= last)] = script
    trigrams, unigrams = (
        ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
            np.int64
        )
        for hashes in (vocabulary.trigram_hashes(), vocabulary.prefix_hashes([])[0])
    )
    return trigrams, n_buckets + unigrams, scripts


def _smoothed_neg_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return negative log-probabilities, smoothed toward the mean of all languages so unseen features are neutral."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = frequencies.sum(axis=0) / max(len(counts), 1) + 1 / (counts.sum() + 1)
    return -np.log(frequencies / background + _SMOOTHING)


def _word_costs(words: Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Return the language-by-word cost matrix, and a mask of the words whose script is known to the model."""
    trigrams, unigrams, scripts = _extract_features(
        words.vocabulary, model.costs.shape[1] // 2
    )
    word_starts = words.vocabulary.firsts
    nats = np.array(
        [
            np.add.reduceat(row.take(trigrams), word_starts) + row[unigrams]
            for row in model.costs
        ]
    )
    is_known = model.uses_script.any(axis=0)[scripts]
    is_candidate = model.uses_script[:, scripts] | ~is_known
    nats -= nats.min(axis=0, where=is_candidate, initial=np.inf)
    costs = np.where(
        is_candidate, np.minimum(nats, _MOST_NATS_PER_WORD) / _COST_UNIT, _RULED_OUT
    ).astype(np.int32)
    costs = costs.take(words.entries, axis=1)
    costs[:, run_start_indices(words.owners)] += (
        model.priors[:, None] / _COST_UNIT
    ).astype(np.int32)
    return costs, is_known[words.entries]


def viterbi_decode(
    costs: np.ndarray, is_continuation: np.ndarray, penalty: int
) -> np.ndarray:
    """Return each word's label (a row index of ``costs``) on the minimum-cost path, penalizing switches within a text."""

    def forward(
        prev_costs: np.ndarray, emission_cost: np.ndarray, switch_cost: np.ndarray
    ) -> np.ndarray:
        totals = np.minimum(prev_costs, switch_cost) + emission_cost
        return totals - totals.min(axis=0)

    def backward(
        label: np.ndarray, path_costs: np.ndarray, switch_cost: np.ndarray
    ) -> np.ndarray:
        label = label.copy()
        switch_indices = np.flatnonzero(
            path_costs[label, np.arange(len(label))] >= switch_cost
        )
        label[switch_indices] = path_costs[:, switch_indices].argmin(axis=0)
        return label

    switch_costs = is_continuation * np.int32(penalty)
    relative_costs = scan(forward, np.zeros(len(costs), np.int32), costs, switch_costs)
    return scan(
        backward,
        np.zeros((), np.int64),
        relative_costs[:, ::-1],
        np.roll(switch_costs, -1)[::-1],
    )[::-1]


def _predict_languages(
    words: Words, n_texts: int, model: LanguageModel, penalty: int
) -> pa.StructArray:
    names = pa.array([*model.languages, UNDETERMINED])
    n_languages = len(model.languages)
    predicted = np.full(n_texts, n_languages)
    scores = np.zeros(n_texts)
    first_word_indices = last_word_indices = labels = np.empty(0, np.int64)
    if n_languages and len(words.owners):
        costs, is_known = _word_costs(words, model)
        labels = viterbi_decode(costs, words.continues(), penalty)
        first_word_indices = run_start_indices(words.owners, labels)
        last_word_indices = np.append(first_word_indices[1:], len(labels)) - 1

        lengths = words.ends - words.starts
        text_starts = run_start_indices(words.owners)
        nonempty_rows = words.owners[text_starts]
        letter_counts = np.bincount(
            words.owners * n_languages + labels, lengths, n_texts * n_languages
        )
        predicted[nonempty_rows] = letter_counts.reshape(n_texts, n_languages).argmax(
            axis=1
        )[nonempty_rows]
        matches_prediction = labels == predicted[words.owners]
        coverage = np.add.reduceat(
            lengths * (matches_prediction & is_known), text_starts
        ) / np.add.reduceat(lengths, text_starts)
        total_costs = np.array(
            [
                np.add.reduceat(row * matches_prediction, text_starts, dtype=np.int64)
                for row in costs
            ]
        )
        odds = np.exp((total_costs.min(axis=0) - total_costs) * _COST_UNIT)
        scores[nonempty_rows] = (
            coverage
            * odds[predicted[nonempty_rows], np.arange(len(nonempty_rows))]
            / odds.sum(axis=0)
        )
    spans = to_struct_array(
        start=words.starts[first_word_indices],
        end=words.ends[last_word_indices],
        lang=names.take(labels[first_word_indices]),
    )
    return to_struct_array(
        lang_pred=names.take(predicted),
        lang_score=scores,
        lang_spans=to_list_array(spans, words.owners[first_word_indices], n_texts),
    )
