"""Document toxicity scoring and toxic span detection.

A conditional random field (see ``crf``) predicts each word's probability of being in a toxic span.
A document's *mass* is the sum of these marginals squared; logistic calibration maps it to a score.

The CRF is trained on word-level labels. When only document-level labels are available, word labels
are inferred first from *cues*: spellings or prefixes significantly associated with toxic documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from pointframe.functions.values import quoted, lookup_values
from pointframe.llm.arrays import (
    split_batches_by_size,
    to_list_array,
    run_start_indices,
    to_struct_array,
)
from pointframe.llm.crf import PREFIX_SIZES, SpanTagger, fit_tagger
from pointframe.llm.frames import annotate
from pointframe.llm.words import Words, WordSplitter

# A cue must be at least this many times more frequent in toxic text than in clean text.
_CUE_LIFT = 25
_USES_PER_TEXT = 4
_STRETCH_WORDS, _TAGGER_WORDS = 8, 200_000
_CALIBRATION_RIDGE = 0.05

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = "toxicity double, toxic_spans array<struct<start: bigint, end: bigint, probability: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic calibration that maps a document's log mass to its score."""

    tagger: SpanTagger
    intercept: float
    slope: float


def train_toxicity_model(
    examples: DataFrame,
    max_sample_bytes: int = 12 << 20,
    text_col: str = "text",
    label_col: str = "toxic",
    spans_col: str | None = None,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_sample_bytes`` of labelled text.

    A third of the budget is reserved for toxic texts (label 1). ``spans_col`` optionally names an
    array column of toxic spans (``start`` and ``end`` character offsets); otherwise toxic words are
    inferred. Rows with a null text or label are dropped, and repeated texts are deduplicated. A
    model trained without toxic examples flags nothing as toxic.
    """
    spans = col(quoted(spans_col)) if spans_col else lit(None)
    columns = (
        col(quoted(text_col)).cast("string"),
        col(quoted(label_col)).cast("int") == 1,
        spans.cast(_SPANS_TYPE),
    )
    labelled_df = (
        examples.select(*columns)
        .toDF("text", "toxic", "spans")
        .dropna(subset=["text", "toxic"])
    )
    sample = _sample_within_byte_limit(labelled_df, max_sample_bytes)
    words = WordSplitter()(sample["text"].combine_chunks())
    is_toxic = sample["toxic"].to_numpy()

    is_candidate = (
        _span_membership_mask(words, sample["spans"].to_pylist())
        if spans_col
        else _has_toxic_cue(words, is_toxic)
    )
    tagger = fit_tagger(
        words,
        is_candidate & is_toxic[words.owners],
        _sample_training_spans(is_candidate),
    )
    return ToxicityModel(
        tagger,
        *_calibrate(
            _log_masses(words, tagger.marginals(words), len(is_toxic)), is_toxic
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``toxicity`` (0 to 1) and ``toxic_spans`` columns.

    A span is a run of words whose toxic probabilities all exceed 0.5. It has ``start`` and ``end``
    character offsets and the mean ``probability`` of its words. Text that is null or has no words
    gets no spans and the model's minimum score. Rows are scored independently and without truncation,
    so ids and duplicates do not affect the result. Empty input produces no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        splitter = WordSplitter()
        for batch in split_batches_by_size(batches):
            yield _predict_toxicity(splitter(batch["text"]), batch.num_rows, model)

    return annotate(docs, text_col, score_batches, _RESULT_SCHEMA)


def _predict_toxicity(
    words: Words, n_texts: int, model: ToxicityModel
) -> pa.StructArray:
    marginals = model.tagger.marginals(words)
    run_starts = run_start_indices(words.owners, marginals > 0.5)
    run_lengths = np.diff(run_starts, append=len(marginals))
    mean_probs = np.add.reduceat(marginals, run_starts) / run_lengths
    run_starts, run_lengths, mean_probs = (
        column[mean_probs > 0.5] for column in (run_starts, run_lengths, mean_probs)
    )
    spans = to_struct_array(
        start=words.starts[run_starts],
        end=words.ends[run_starts + run_lengths - 1],
        probability=mean_probs,
    )
    return to_struct_array(
        toxicity=_logistic(
            model.intercept + model.slope * _log_masses(words, marginals, n_texts)
        ),
        toxic_spans=to_list_array(spans, words.owners[run_starts], n_texts),
    )


def _log_masses(words: Words, marginals: np.ndarray, n_texts: int) -> np.ndarray:
    """Return ``log(1 + mass)`` per text. Squaring keeps small marginals from accumulating in long texts."""
    return np.log1p(np.bincount(words.owners, marginals**2, n_texts))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(log_masses: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method. A synthetic zero-mass negative keeps the intercept low."""
    design_matrix = np.column_stack(
        [np.ones(len(is_toxic) + 1), np.append(log_masses, 0)]
    )
    labels = np.append(is_toxic, False)
    coefs = np.zeros(2)
    for _ in range(30):
        scores = _logistic(design_matrix @ coefs)
        hessian = design_matrix.T * (
            scores * (1 - scores)
        ) @ design_matrix + _CALIBRATION_RIDGE * np.eye(2)
        coefs += np.linalg.solve(
            hessian, design_matrix.T @ (labels - scores) - _CALIBRATION_RIDGE * coefs
        )
    return float(coefs[0]), max(float(coefs[1]), 0.0)


def _sample_within_byte_limit(labelled_df: DataFrame, max_bytes: int) -> pa.Table:
    """Take a stratified, hash-based sample of distinct texts, up to each label's byte budget."""
    text_bytes = octet_length("text") + 1
    budgets = {True: max_bytes // 3, False: max_bytes - max_bytes // 3}
    budget = lookup_values("toxic", budgets)
    eligible_df = labelled_df.where(text_bytes <= budget / 4)
    fractions = {
        label: 2 * budgets[label] / total
        for label, total in eligible_df.groupBy("toxic")
        .agg(F.sum(text_bytes))
        .collect()
    }
    uniform_hash = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    sampled_df = eligible_df.where(
        uniform_hash < lookup_values("toxic", fractions)
    ).distinct()
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("toxic").orderBy(uniform_hash)
    )
    return (
        sampled_df.withColumn("filled", cumulative_bytes)
        .where(col("filled") <= budget)
        .toArrow()
        .sort_by("text")
    )


def _span_membership_mask(words: Words, spans: list[list[dict] | None]) -> np.ndarray:
    in_span = np.zeros(len(words.owners), bool)
    offsets = np.searchsorted(words.owners, np.arange(len(spans) + 1))
    for start, end, text_spans in zip(offsets, offsets[1:], spans):
        for span in text_spans or ():
            if span and None not in span.values():
                in_span[start:end] |= (words.starts[start:end] < span["end"]) & (
                    words.ends[start:end] > span["start"]
                )
    return in_span


def _has_toxic_cue(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of words whose spelling or prefix is a toxic cue, selecting cues greedily by score.

    A cue's support excludes words covered by a stronger cue and counts only independent occurrences,
    so near-duplicates of one toxic text do not inflate it. To correct for multiple testing, its
    log-likelihood ratio must reach the log of the number of features tested, or twice that if all
    of its texts already contain another cue.
    """
    hashes = words.vocabulary.prefix_hashes(PREFIX_SIZES)
    features, vocab_size = pd.factorize(hashes.ravel())[0], hashes.shape[1]
    in_toxic_text = is_toxic[words.owners]
    toxic_prior = (np.count_nonzero(in_toxic_text) + 1) / (len(in_toxic_text) + 2)
    n_toxic, n_clean = (
        np.bincount(
            features,
            np.tile(
                np.bincount(words.entries[mask], minlength=vocab_size), len(hashes)
            ),
        )
        for mask in (in_toxic_text, ~in_toxic_text)
    )

    def compute_llr(toxic_count: np.ndarray, clean_count: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio against the class priors, or 0 if the lift is below ``_CUE_LIFT``."""
        classes = ((toxic_count, toxic_prior), (clean_count, 1 - toxic_prior))
        llr = sum(
            n
            * np.log(
                np.maximum(n, 1) / np.maximum(toxic_count + clean_count, 1) / prior
            )
            for n, prior in classes
        )
        return llr * (
            toxic_count * (1 - toxic_prior) >= _CUE_LIFT * clean_count * toxic_prior
        )

    base_threshold = math.log(np.count_nonzero(n_toxic + n_clean > 1) + 2)
    scores = compute_llr(n_toxic, n_clean)
    candidate_cues = np.flatnonzero(scores >= base_threshold)
    features = features.reshape(hashes.shape)
    uncovered_words = np.flatnonzero(
        np.isin(features, candidate_cues).any(axis=0)[words.entries] & in_toxic_text
    )
    selected_cues = []
    is_text_covered = np.zeros(len(is_toxic), bool)
    for cue in candidate_cues[np.argsort(-scores[candidate_cues], kind="stable")]:
        has_cue = (features[:, words.entries[uncovered_words]] == cue).any(axis=0)
        matched_words = uncovered_words[has_cue]
        text_indices = words.owners[matched_words]
        support = _count_independent_occurrences(words, matched_words)
        threshold = (
            2 * base_threshold
            if is_text_covered[text_indices].all()
            else base_threshold
        )
        if (
            support > _USES_PER_TEXT
            and compute_llr(support, n_clean[cue] * support / n_toxic[cue]) >= threshold
        ):
            selected_cues.append(cue)
            is_text_covered[text_indices], uncovered_words = (
                True,
                uncovered_words[~has_cue],
            )
    return np.isin(features, selected_cues).any(axis=0)[words.entries]


def _count_independent_occurrences(words: Words, word_indices: np.ndarray) -> int:
    """Count occurrences whose left and right neighbours are both new, capped at ``_USES_PER_TEXT`` per text."""
    first_seen = (
        np.unique(
            words.entries.take(word_indices + shift, mode="clip"), return_index=True
        )[1]
        for shift in (-1, 1)
    )
    return np.minimum(
        np.bincount(words.owners[word_indices[np.intersect1d(*first_seen)]]),
        _USES_PER_TEXT,
    ).sum()


def _sample_training_spans(is_candidate: np.ndarray) -> np.ndarray:
    """Return a mask of training words: all chunks with a candidate toxic word, plus a bounded sample of the rest."""
    chunk_ids = np.arange(len(is_candidate)) // _STRETCH_WORDS
    has_candidate = np.bincount(chunk_ids, is_candidate) > 0
    is_sampled = (
        np.random.default_rng(0).random(len(has_candidate)) * len(is_candidate)
        < _TAGGER_WORDS
    )
    return (has_candidate | is_sampled)[chunk_ids]
