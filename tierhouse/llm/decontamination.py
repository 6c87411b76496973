"""Benchmark contamination detection for training documents, using a positional inverted index.

The index is a materialized table of (term, text, position) postings. Phrase search starts with the rarest term:
subtracting its offset in the phrase from its positions gives the candidate start positions. These are intersected
with the postings of the next rarest terms. The few remaining candidates are verified against the document's words,
which avoids shuffling the long posting lists of common terms. Verification also makes it safe to store terms and
texts as 64-bit hashes: a collision can add a candidate, but never a false match.

This module uses only DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import evaluate_once
from tierhouse.llm.keys import left_join_results, total_span_length, digest, merge_spans
from tierhouse.llm.runtime import broadcast_if_small, prefilter_for_join, working_steps
from tierhouse.operators.joins import lookup
from tierhouse.session import materialize

# A word is a run of ASCII alphanumeric or non-ASCII characters. Java matches this pattern several times faster
# than the equivalent negated class of separators.
WORD = r"[\p{Alnum}\P{ASCII}]+"
PROBED_TERMS = 3


def tokenize_words(text: Column | str) -> Column:
    """Split text into words, lowercasing only A-Z. Null text yields an empty array."""
    text = F.coalesce(text, F.lit(""))
    ascii_lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        ascii_lowered
    )
    return F.regexp_extract_all(lowered, F.lit(WORD), 0)


def build_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Materialize one posting (`term_hash`, `text_hash`, zero-based `position`) per word of each `text`.

    For a single search, pass its words in the `term` column of `terms` to index only those words.
    """
    words = docs.select(F.xxhash64("text").alias("text_hash"), "text").select(
        "text_hash", F.posexplode(tokenize_words("text")).alias("position", "term")
    )
    postings = _hashed(words).select("term_hash", "text_hash", "position")
    with working_steps(docs.sparkSession) as persist_result:
        return persist_result(
            postings
            if terms is None
            else _join_postings_to_terms(postings, _hashed(terms))
        )


def find_phrases(
    docs: DataFrame, index: DataFrame, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Find all occurrences of `phrases` (unique `phrase_id`, `words`) in the indexed `docs`.

    Returns `doc_id`, the text's content `key`, `phrase_id`, and the word positions `start` and `end` (exclusive).
    `slop` is the total number of extra words allowed between the phrase's words, which must appear in order. The
    shortest match at each start position is returned. Empty phrases never match.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")
    with working_steps(docs.sparkSession) as persist_result:
        starts = lookup(
            _find_candidate_starts(index, phrases, slop),
            phrases,
            ["phrase_id"],
            "inner",
        )
        candidate_list = F.collect_list(F.struct("phrase_id", "words", "start")).alias(
            "candidates"
        )
        candidates = persist_result(starts.groupBy("text_hash").agg(candidate_list))
    texts = prefilter_for_join(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")),
        candidates,
        "text_hash",
    )

    def match_candidates(words: Column) -> Column:
        def verify_candidate(candidate: Column) -> Column:
            start = candidate["start"]
            phrase = candidate["words"]
            end = start + _match_length(
                F.slice(words, start + 1, F.size(phrase) + slop), phrase
            )
            return F.struct(
                candidate["phrase_id"].alias("phrase_id"),
                start.alias("start"),
                end.alias("end"),
            )

        return F.transform("candidates", verify_candidate)

    return (
        lookup(texts, candidates, ["text_hash"], "inner")
        .select(
            "doc_id",
            digest("text").alias("key"),
            evaluate_once(tokenize_words("text"), match_candidates).alias("matches"),
        )
        .select(
            "doc_id",
            "key",
            F.inline(F.filter("matches", lambda match: match["end"].isNotNull())),
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Flag documents whose `text` contains `window` consecutive words of a benchmark item (`item_id`, `text`).

    A non-empty item shorter than `window` counts as one window. Adds `n_words`, `hit_spans` (matched word ranges),
    `n_hit` (their total length), `item_ids` (distinct matched items) and `contaminated`. Null text has no words.
    Items with a null id count as hits but are omitted from `item_ids`. Duplicate rows get the same result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    with working_steps(docs.sparkSession) as persist_result:
        windows = materialize(_build_benchmark_windows(benchmark, window))
        phrases = materialize(windows.select("phrase_id", "words").distinct())
        index = build_index(docs, phrases.select(F.explode("words").alias("term")))
        matches = materialize(
            find_phrases(docs, index, phrases, slop).drop("doc_id").distinct()
        )
        matched_items = lookup(
            matches.select("key", "phrase_id").distinct(),
            windows,
            ["phrase_id"],
            "inner",
        )
        matched_items = matched_items.groupBy("key").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        hits = persist_result(
            merge_spans(matches)
            .withColumnRenamed("spans", "hit_spans")
            .join(matched_items, "key")
        )
    docs_with_counts = docs.withColumn(
        "n_words", F.zeroifnull(F.regexp_count("text", F.lit(WORD))).cast("long")
    )
    return (
        left_join_results(docs_with_counts, digest("text"), hits)
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")}
        )
        .withColumn("n_hit", total_span_length("hit_spans"))
        .withColumn("contaminated", F.size("hit_spans") > 0)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows flagged by `flag_contamination`, preserving the input columns."""
    flagged = flag_contamination(
        docs.select("doc_id", "text", F.struct("*").alias("row")),
        benchmark,
        window,
        slop,
    )
    return flagged.filter("NOT contaminated").select("row.*")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    window_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))
    )
    return (
        benchmark.select("item_id", tokenize_words("text").alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("first", F.explode(window_starts))
        .select("item_id", F.slice("words", F.col("first"), window).alias("words"))
        .withColumn("phrase_id", digest(F.array_join("words", " ")))
        .distinct()
    )


def _hashed(terms: DataFrame) -> DataFrame:
    return terms.withColumn("term_hash", F.xxhash64("term")).drop("term")


def _join_postings_to_terms(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Filter postings to the given terms with a semi join.

    An equi-join on one numeric key uses Spark's fastest hash table. The terms are materialized so that a skewed
    key can be split across tasks.
    """
    return postings.join(
        broadcast_if_small(terms.select("term_hash").distinct()),
        "term_hash",
        "left_semi",
    )


def _find_candidate_starts(
    index: DataFrame, phrases: DataFrame, slop: int
) -> DataFrame:
    """Find start positions where each of a phrase's rarest terms occurs at its offset, or up to `slop` words later."""
    terms = _hashed(
        phrases.select("phrase_id", F.posexplode("words").alias("offset", "term"))
    )
    term_counts = lookup(terms, index.groupBy("term_hash").count(), ["term_hash"])
    by_rarity = F.sort_array(
        F.collect_list(
            F.struct(F.zeroifnull("count").alias("count"), "offset", "term_hash")
        )
    )
    rarest_terms = materialize(
        term_counts.groupBy("phrase_id").agg(
            F.slice(by_rarity, 1, PROBED_TERMS).alias("terms")
        )
    )

    def build_probes(rank: int) -> DataFrame:
        """Return each phrase's term at `rank` for every allowed offset. Shorter phrases use their most common term."""
        probe = F.element_at("terms", F.least(F.lit(rank), F.size("terms")))
        offsets = F.explode(F.sequence(probe["offset"], probe["offset"] + slop))
        return rarest_terms.select(
            "phrase_id", probe["term_hash"].alias("term_hash"), offsets.alias("offset")
        )

    starts = index.join(broadcast_if_small(build_probes(1)), "term_hash")
    starts = (
        starts.selectExpr("phrase_id", "text_hash", "position - offset AS start")
        .filter("start >= 0")
        .distinct()
    )
    for rank in range(2, PROBED_TERMS + 1):
        postings = _join_postings_to_terms(index, build_probes(rank))
        # Prefilter only after two probes: most texts contain some phrase's rarest term, but few contain two terms
        # at the right distance.
        if rank > 2:
            starts = materialize(starts)
            postings = prefilter_for_join(postings, starts, "text_hash")
        expected = lookup(starts, broadcast_if_small(build_probes(rank)), ["phrase_id"])
        expected = expected.withColumn("position", F.col("start") + F.col("offset"))
        # Duplicate texts have identical postings. Spark can split that skew in an inner join, but not in a semi join.
        matched = lookup(
            expected, postings, ["text_hash", "position", "term_hash"], "inner"
        )
        starts = matched.select(*starts.columns).distinct()
    return starts


def _match_length(words: Column, phrase: Column) -> Column:
    """Return the length of the shortest phrase match anchored at the start of `words`, or null if there is none."""

    def step(state: Column, word: Column) -> Column:
        matched = state["matched"]
        consumed = state["used"]
        is_match = (word == F.get(phrase, matched)) & ((matched > 0) | (consumed == 0))
        next_state = F.struct(
            (matched + is_match.cast("int")).alias("matched"),
            (consumed + 1).alias("used"),
        )
        return F.when(matched < F.size(phrase), next_state).otherwise(state)

    initial_state = F.struct(F.lit(0).alias("matched"), F.lit(0).alias("used"))
    return F.aggregate(
        words,
        initial_state,
        step,
        lambda state: F.when(state["matched"] == F.size(phrase), state["used"]),
    )
