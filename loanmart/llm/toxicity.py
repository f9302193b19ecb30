"""Deobfuscate texts and score them for toxicity.

Each text is first normalized by `deobfuscation.py`, then scored by a logistic regression over the
counts of cue stems. A stem is the first four to eight bytes of a word, so inflected forms share
features. The cues are learnt from labelled documents; there is no predefined word list.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log,
    xxhash64,
)

from loanmart.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_list_array,
)
from loanmart.llm.char_model import fit_char_model
from loanmart.llm.deobfuscation import deobfuscate
from loanmart.llm.documents import (
    doc_id,
    deduplicate_by_doc_id,
    unwrap_rows,
    sanitized_text,
    wrap_rows,
)
from loanmart.llm.sparse_logistic import sigmoid, fit_logistic
from loanmart.llm.tasks import Columns, map_slices, map_texts
from loanmart.llm.words import ALPHANUMERIC, BYTE_MASKS, Words
from loanmart.runtime import materialize

THRESHOLD = 0.5

_STEM_LENGTHS = range(4, 9)

# G-test critical values for a stem's association with the label, at p = 1e-3 and p = 1e-7. A stem
# between the two is penalized, and must improve the fit enough to offset the penalty.
_MIN_ASSOCIATION = 10.8
_STRONG_ASSOCIATION = 28.4

# Prior weights for the intercept and the length feature: most texts aren't toxic.
_PRIOR = np.array([-3.0, 0.0])
_TYPICAL_WORD_COUNT = 500


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters for toxicity scoring; a few megabytes regardless of corpus size.

    Attributes:
        surprise: the character language model.
        cues, weights: the selected stems, as little-endian integers, and their weights.
        base: the intercept and the weight of the text length feature.
    """

    surprise: np.ndarray
    cues: np.ndarray
    weights: np.ndarray
    base: np.ndarray

    def cue_weights(self) -> dict[str, float]:
        """Map each decoded cue to its weight, for review. A trailing space marks a whole word."""
        stems = (
            cue.tobytes().rstrip(b"\0").decode(errors="replace") for cue in self.cues
        )
        return dict(zip(stems, self.weights.tolist()))

    def score(self, texts: pa.Array) -> Columns:
        """Return the toxicity `score` of each text."""
        words = Words(deobfuscate(self.surprise, texts), ALPHANUMERIC)
        text_indices, cue_indices, values = _compute_sparse_features(self.cues, words)
        cue_logits = np.bincount(
            text_indices, values * self.weights[cue_indices], len(texts)
        )
        return {
            "score": sigmoid(
                _compute_dense_features(words.counts) @ self.base + cue_logits
            )
        }


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_cues: int = 10_000,
) -> ToxicityModel:
    """Fit the language model on all `docs`, and the cue weights on `labels` (`doc_id`, `toxic`).

    Null labels and ids are ignored. Each label applies to one text, chosen by
    `deduplicate_by_doc_id` if rows share the id. Identical texts count once, as toxic if any of
    their labels is. Without labels every text gets the same low score.

    Args:
        max_examples: the maximum number of labels to train on, sampled by a hash of the id.
        max_cues: the maximum number of candidate stems, ranked by association with the label.
    """
    char_model = fit_char_model(docs)
    labelled = _sample_labelled_texts(docs, labels, max_examples)
    examples = materialize(labelled.withColumn("text", deobfuscated_text(char_model)))

    cues, g_statistics = _select_candidate_stems(examples, max_cues)
    penalties = np.maximum(_STRONG_ASSOCIATION - g_statistics, 0) / 2
    schema = "toxic boolean, n_words long, cues array<int>, values array<float>"
    table = map_slices(
        examples, "text", partial(_extract_features, cues), schema
    ).toArrow()
    cue_indices, offsets = from_list_array(table["cues"].combine_chunks())
    values, _ = from_list_array(table["values"].combine_chunks())
    dense = _compute_dense_features(table["n_words"].to_numpy())
    sparse = offsets_to_parent_indices(offsets), cue_indices.astype(np.intp), values
    base_weights, weights = fit_logistic(
        table["toxic"].to_numpy(), dense, _PRIOR, sparse, penalties
    )
    return ToxicityModel(
        char_model, cues[weights > 0], weights[weights > 0], base_weights
    )


def deobfuscated_text(char_model: np.ndarray) -> Column:
    """Return `text` lowercased and deobfuscated. Null becomes an empty string."""
    deobfuscated = map_texts(
        lambda texts: {"text": deobfuscate(char_model, texts)},
        "text string",
        sanitized_text(),
    )
    return deobfuscated["text"]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 to each row, computed solely from its full `text`.

    Null text is scored as an empty string. Duplicate rows and other columns are preserved, except
    that an existing `score` column is replaced.
    """
    return docs.withColumn("score", _toxicity_score(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return unwrap_rows(
        wrap_rows(docs, score=_toxicity_score(model)).where(col("score") < threshold)
    )


def _toxicity_score(model: ToxicityModel) -> Column:
    return map_texts(model.score, "score double", sanitized_text())["score"]


def _sample_labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` distinct texts with their `toxic` label, even if ids are duplicated."""
    valid_labels = labels.select(
        doc_id(), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    any_toxic = F.max("toxic").alias("toxic")
    doc_labels = valid_labels.groupBy("doc_id").agg(any_toxic)
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    labelled = docs.select(doc_id(), "text").join(broadcast(sample), "doc_id")
    return (
        unwrap_rows(deduplicate_by_doc_id(labelled))
        .groupBy(sanitized_text())
        .agg(any_toxic)
    )


def _select_candidate_stems(
    examples: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stems most significantly overrepresented in toxic texts, with their G statistics."""
    n_toxic, n_total = examples.agg(count_if("toxic"), count("*")).first()
    toxic_rate = (n_toxic + 0.5) / (n_total + 1)
    batch_counts = map_slices(
        examples, "text", _count_stem_documents, "stem long, toxic long, clean long"
    )
    counts = batch_counts.groupBy("stem").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    toxic, clean = col("toxic"), col("clean")
    g_statistic = 2 * sum(
        observed * log(greatest(observed, lit(1)) / (class_rate * (toxic + clean)))
        for observed, class_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    significant = counts.where(
        (toxic > toxic_rate * (toxic + clean)) & (g_statistic >= _MIN_ASSOCIATION)
    )
    top_stems = significant.orderBy(g_statistic.desc(), desc("stem")).limit(limit)
    stems, g_statistics = top_stems.select("stem", g_statistic).toArrow().columns
    return stems.to_numpy(), g_statistics.to_numpy()


def _extract_stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return all word stems and their text indices. A stem may include the trailing space."""
    prefixes = words.eight_bytes(words.starts)
    lengths = words.ends - words.starts
    word_indices = [np.flatnonzero(lengths + 1 >= length) for length in _STEM_LENGTHS]
    stems = [
        prefixes[idx] & BYTE_MASKS[length]
        for idx, length in zip(word_indices, _STEM_LENGTHS)
    ]
    return (
        np.concatenate(stems).view(np.int64),
        words.owners[np.concatenate(word_indices)],
    )


def _count_stem_documents(examples: pa.RecordBatch) -> Columns:
    stems, text_indices = _extract_stems(Words(examples["text"], ALPHANUMERIC))
    codes, unique_stems = pd.factorize(stems)
    codes, text_indices = np.divmod(
        pd.unique(codes * len(examples) + text_indices), len(examples)
    )
    is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)[text_indices]
    return {
        "stem": unique_stems,
        "toxic": np.bincount(codes[is_toxic], minlength=len(unique_stems)),
        "clean": np.bincount(codes[~is_toxic], minlength=len(unique_stems)),
    }


def _compute_sparse_features(
    cues: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log-scaled cue counts in COO format: (text indices, cue indices, values)."""
    stems, text_indices = _extract_stems(words)
    cue_indices = pd.Index(cues).get_indexer(stems)
    matched = np.flatnonzero(cue_indices >= 0)
    pairs, counts = np.unique(
        text_indices[matched] * len(cues) + cue_indices[matched], return_counts=True
    )
    return *np.divmod(pairs, len(cues)), np.log1p(counts)


def _extract_features(cues: np.ndarray, examples: pa.RecordBatch) -> Columns:
    words = Words(examples["text"], ALPHANUMERIC)
    text_indices, cue_indices, values = _compute_sparse_features(cues, words)
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(examples)))
    return {
        "toxic": examples["toxic"],
        "n_words": words.counts,
        "cues": to_list_array(cue_indices.astype(np.int32), offsets),
        "values": to_list_array(values.astype(np.float32), offsets),
    }


def _compute_dense_features(n_words: np.ndarray) -> np.ndarray:
    """Return the intercept and a length feature, since long texts contain a few cues by chance."""
    return np.column_stack(
        (np.ones(len(n_words)), np.log1p(n_words / _TYPICAL_WORD_COUNT))
    )
