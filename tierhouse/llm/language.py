"""Word-based language identification with character n-gram backoff (based on Jauhiainen et al., 2016).

A word seen in any training language is scored by its log frequency in each language. An out-of-vocabulary word gets
the mean score of its known character n-grams, using the longest n-gram length that has a match. The predicted
language is the one with the highest total score over all words in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
    split_words,
    spread,
)
from tierhouse.llm.runtime import prepare_python_tasks, working_steps
from tierhouse.operators.joins import lookup
from tierhouse.session import materialize

UNDETERMINED = "und"
SAMPLE_BYTES = 8 << 20
MAX_NGRAM_LENGTH = 5

_WORD_TABLE_INDEX = 0
# A feature unseen in a language is scored as if it had this count in the language with the most training data.
_SMOOTHING_PSEUDOCOUNT = 0.1
# Minimum n-gram size that counts toward coverage. Shorter n-grams still help to rank languages, but any string in
# the right script matches some of them.
_INFORMATIVE_BYTES = 4


@dataclass(frozen=True)
class FeatureTable:
    """Maps each word or n-gram to the `languages` that use it and their log-frequency `gains` over unseen features."""

    features: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table, languages: pa.Array) -> FeatureTable:
        counts = counts.sort_by("feature")
        features = (
            counts["feature"]
            .combine_chunks()
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        lang_indices = pc.index_in(counts["lang"], languages).to_numpy()
        feature_counts = counts["count"].to_numpy()
        totals = np.bincount(lang_indices, feature_counts)
        gains = np.log(feature_counts / totals[lang_indices]) - np.log(
            _SMOOTHING_PSEUDOCOUNT / totals.max(initial=1)
        )
        return cls(
            features.dictionary,
            lengths_to_offsets(np.bincount(features.indices.to_numpy())),
            lang_indices,
            gains,
        )

    def add_mean_gains(
        self, totals: np.ndarray, features: pa.Array, word_indices: np.ndarray
    ) -> np.ndarray:
        """Add the mean gain of each word's known features to `totals[language, word]` in place.

        Returns a mask of the words with at least one known feature.
        """
        feature_indices = pc.index_in(features, self.features).fill_null(-1).to_numpy()
        word_indices = word_indices[feature_indices >= 0]
        feature_indices = feature_indices[feature_indices >= 0]
        known_counts = np.bincount(word_indices, minlength=totals.shape[1])
        lang_counts = self.offsets[feature_indices + 1] - self.offsets[feature_indices]
        entries = spread(self.offsets[feature_indices], lang_counts)
        word_indices = np.repeat(word_indices, lang_counts)
        np.add.at(
            totals,
            (self.languages[entries], word_indices),
            self.gains[entries] / known_counts[word_indices],
        )
        return known_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """Sorted `languages` and their feature tables: `tables[0]` holds whole words and `tables[n]` holds n-grams."""

    languages: list[str]
    tables: list[FeatureTable]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a (`lang_pred`, `score`) struct for each text."""
        words = split_words(texts, digits=False)
        gains, is_recognised = self._score_words(words.vocabulary)
        word_counts = np.diff(words.offsets)
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            rows = np.flatnonzero(word_counts)
            starts = words.offsets[:-1][word_counts > 0]
            logits = np.array(
                [
                    np.add.reduceat(lang_gains[words.codes], starts)
                    for lang_gains in gains
                ]
            )
            coverage = (
                np.add.reduceat(is_recognised[words.codes], starts, dtype=np.int64)
                / word_counts[rows]
            )
            label_indices[rows], scores[rows] = logits.argmax(
                axis=0
            ), coverage / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        labels = pc.if_else(
            has_letter,
            pa.array([*self.languages, UNDETERMINED]).take(label_indices),
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [labels, pc.if_else(has_letter, scores, 0.0)], ["lang_pred", "score"]
        )

    def _score_words(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        gains = np.zeros((len(self.languages), len(vocabulary)))
        is_scored = self.tables[_WORD_TABLE_INDEX].add_mean_gains(
            gains, vocabulary, np.arange(len(vocabulary))
        )
        is_recognised = is_scored.copy()
        bytes_per_char = np.divide(
            pc.binary_length(vocabulary),
            pc.utf8_length(vocabulary.cast(pa.large_string())),
        )
        for length in range(len(self.tables) - 1, 0, -1):
            unscored_indices = np.flatnonzero(~is_scored)
            ngrams, word_indices = _extract_char_ngrams(
                vocabulary.take(unscored_indices), length
            )
            is_scored |= self.tables[length].add_mean_gains(
                gains, ngrams, unscored_indices[word_indices]
            )
            is_recognised |= is_scored & (length * bytes_per_char >= _INFORMATIVE_BYTES)
        return gains, is_recognised


def train_language_model(
    labelled_docs: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    longest_gram: int = MAX_NGRAM_LENGTH,
) -> LanguageModel:
    """Train a language identification model on the rows that have both `text` and `lang`.

    Distinct, untruncated texts are sampled deterministically until each language reaches an equal share of
    `sample_bytes`. No words or n-grams are pruned, so `sample_bytes` is what bounds the size of the broadcast model.
    """
    prepare_python_tasks(labelled_docs.sparkSession)
    total_count = F.sum("count").alias("count")
    with working_steps(labelled_docs.sparkSession):
        word_counts = _sample_training_texts(labelled_docs, sample_bytes).mapInArrow(
            _count_words, "lang string, word binary, count long"
        )
        features = (
            word_counts.groupBy("lang", "word")
            .agg(total_count)
            .mapInArrow(
                partial(_count_features, longest_gram=longest_gram),
                "lang string, length long, feature binary, count long",
            )
        )
        feature_counts = (
            features.groupBy("lang", "length", "feature").agg(total_count).toArrow()
        )
    languages = feature_counts["lang"].unique().sort()
    counts_by_length = [
        feature_counts.filter(pc.field("length") == length)
        for length in range(longest_gram + 1)
    ]
    return LanguageModel(
        languages.to_pylist(),
        [FeatureTable.of(counts, languages) for counts in counts_by_length],
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, based on the full `text`. No other column is read.

    The score is the predicted language's probability among the trained languages, multiplied by the fraction of words
    recognised in full or by an n-gram of roughly four bytes or more. It is therefore low for gibberish and 0 for an
    unknown script. Ties go to the first language in code point order. Null text and text without letters get `und`
    with score 0, as does every text if the model is empty.
    """
    prepare_python_tasks(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    # Mark the UDF nondeterministic so that a filter on its result doesn't run the model a second time.
    predict_udf = F.arrow_udf(
        predict, "lang_pred string, score double"
    ).asNondeterministic()
    predictions = docs.withColumn("lang_pred", predict_udf(F.make_valid_utf8("text")))
    return predictions.withColumns(
        {"lang_pred": F.col("lang_pred.lang_pred"), "score": F.col("lang_pred.score")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text contains a letter and scores at least `min_score`, preserving the input columns.

    An empty model cannot score text, so it keeps every row whose text contains a letter.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored = identify_language(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _sample_training_texts(labelled_docs: DataFrame, sample_bytes: int) -> DataFrame:
    texts = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        F.col("lang").cast("string"),
        "text",
        F.octet_length("text").alias("bytes"),
        (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw"),
    )
    lang_stats = materialize(
        texts.drop("text")
        .distinct()
        .groupBy("lang")
        .agg(F.sum("bytes").alias("total"), F.min("draw").alias("least"))
    )
    bytes_per_lang = sample_bytes / max(1, lang_stats.count())
    # Prefilter so that the task applying a language's exact cutoff receives only about twice its byte budget.
    candidates = lookup(texts, lang_stats, ["lang"], "inner").filter(
        F.col("draw") <= F.col("least") + 2 * bytes_per_lang / F.col("total")
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("lang").orderBy("draw", "text")
    ) - F.col("bytes")
    sample = (
        candidates.distinct()
        .withColumn("before", preceding_bytes)
        .filter(F.col("before") < bytes_per_lang)
    )
    return sample.select("lang", F.make_valid_utf8("text").alias("text"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            words = split_words(
                batch["text"].filter(pc.equal(batch["lang"], lang)), digits=False
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(words.vocabulary)),
                    "word": words.vocabulary.cast(pa.binary()),
                    "count": np.bincount(words.codes),
                }
            )


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length in range(longest_gram + 1):
            features, row_indices = (
                _extract_char_ngrams(batch["word"], length)
                if length
                else (batch["word"], np.arange(batch.num_rows))
            )
            counts = pa.table(
                {
                    "lang": batch["lang"].take(row_indices),
                    "length": np.full(len(row_indices), length),
                    "feature": features.cast(pa.binary()),
                    "count": batch["count"].take(row_indices),
                }
            )
            totals = counts.group_by(
                ["lang", "length", "feature"], use_threads=False
            ).aggregate([("count", "sum")])
            yield from totals.rename_columns({"count_sum": "count"}).select(
                counts.column_names
            ).to_batches()


def _extract_char_ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return all character n-grams and their source word indices. Words are space-padded when `length` > 1."""
    padding = b" " if length > 1 else b""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(padding, words.cast(pa.binary()), padding, b"")
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_starts = np.searchsorted(char_offsets, offsets)
    ngram_counts = np.maximum(np.diff(word_starts) - length + 1, 0)
    ngram_starts = spread(word_starts[:-1], ngram_counts)
    byte_lengths = char_offsets[ngram_starts + length] - char_offsets[ngram_starts]
    return to_binary_array(
        data[spread(char_offsets[ngram_starts], byte_lengths)],
        lengths_to_offsets(byte_lengths),
    ), lengths_to_row_indices(ngram_counts)
