"""Remove boilerplate lines whose template recurs across documents.

Lines are parsed like log messages, using a fixed-depth parse tree (after He et al., 2017). Tokens containing a digit,
an email address or a URL are masked first. Token count and leading tokens then assign each line to a leaf, where it is
clustered with lines that match it in enough positions. The positions in which they differ also become wildcards.

The standard parser scans each leaf sequentially, so it is order-dependent and puts a large leaf in a single task. Here
a leaf's distinct lines are compared in tiles, which yields the same templates regardless of partitioning. Small leaves
compare all pairs. Large leaves use prefix filtering: candidates must share one of their rarest *fields*, where a field
is a (position, token) pair. Each prefix has one more field than the allowed mismatches, so no similar pair is missed.
Each connected component of similar lines has one template.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import evaluate_once
from tierhouse.llm.arrays import lengths_to_row_indices, spread
from tierhouse.llm.keys import left_join_results, digest
from tierhouse.llm.runtime import (
    prefilter_for_join,
    prepare_python_tasks,
    working_steps,
)
from tierhouse.llm.tiles import BLOCK_ROWS, Tile, find_connections
from tierhouse.operators.graphs import connected_components
from tierhouse.operators.joins import lookup, matching
from tierhouse.session import materialize

WILDCARD = "<*>"
VARIABLE_TOKEN = r"\S*(?:\d|@|://)\S*"

_FIELDS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings. Lines in a leaf are similar if the fraction of matching positions is at least `similarity`."""

    leading_tokens: int = 2
    similarity: float = 0.7


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_tokens: int = 30,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
    long_line_tokens: int = 8,
) -> DataFrame:
    """Add `kept_text` (`text` without lines of recurring templates) and `dropped_lines` (their zero-based indices).

    A template is recurring if it appears in at least `min_documents` documents. Lines shorter than `long_line_tokens`
    can match by chance, so their token counts, taken once per document, must also sum to at least `min_tokens`.
    With `keep_first`, a template is retained in the document with the smallest `doc_id` (nulls first).

    Text is split on line feeds. Blank lines are preserved, and null text stays null. Rows with the same `doc_id` and
    `text` count as one document.
    """
    with working_steps(docs.sparkSession) as keep:
        lines = _parse(docs, tree)
        lines = _with_templates(lines, _cluster_patterns(lines, tree)).select(
            "key", "doc_id", "line", "tokens", "template"
        )
        has_enough_tokens = (F.min("tokens") >= long_line_tokens) | (
            F.sum("tokens") >= min_tokens
        )
        recurring_templates = (
            lines.drop("line")
            .distinct()
            .groupBy("template")
            .agg(
                ((F.count("*") >= min_documents) & has_enough_tokens).alias("recurs"),
                F.min(F.struct("doc_id", "key"))["key"].alias("first"),
            )
            .filter("recurs")
        )
        drop_condition = (F.col("key") != F.col("first")) if keep_first else None
        dropped = lookup(
            lines, recurring_templates, ["template"], "left_semi", where=drop_condition
        )
        dropped = keep(
            dropped.groupBy("key").agg(
                F.sort_array(F.collect_set("line")).alias("dropped_lines")
            )
        )
    return (
        left_join_results(docs, _document_key(), dropped)
        .withColumn("kept_text", _remove_lines(F.col("text"), F.col("dropped_lines")))
        .withColumn("dropped_lines", F.coalesce("dropped_lines", F.array()))
    )


def mine_templates(
    docs: DataFrame, min_documents: int = 2, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each `template` found in at least `min_documents` documents, with its `documents` count.

    Variable fields are rendered as `<*>`.
    """
    with working_steps(docs.sparkSession) as keep:
        lines = _parse(docs, tree)
        clusters = _cluster_patterns(lines, tree)
        doc_counts = (
            _with_templates(lines, clusters)
            .groupBy("template")
            .agg(F.count_distinct("key").alias("documents"))
        )
        pattern_texts = lines.groupBy(F.col("pattern").alias("template")).agg(
            F.first("wording").alias("wording")
        )
        pattern_texts = materialize(pattern_texts)
        variable_positions = _find_variable_positions(clusters, pattern_texts)
        tokens = F.transform(
            F.split("wording", " "),
            lambda token, pos: F.when(
                F.array_contains("varying", pos), WILDCARD
            ).otherwise(token),
        )
        return keep(
            doc_counts.filter(F.col("documents") >= min_documents)
            .join(pattern_texts, "template")
            .join(variable_positions, "template", "left")
            .select(F.array_join(tokens, " ").alias("template"), "documents")
        )


def _document_key() -> Column:
    return digest(F.concat_ws(":", F.sha2("text", 256), "doc_id"))


def _parse(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each non-blank line with its masked text (`wording`), that text's digest (`pattern`) and `leaf` hash."""
    prepare_python_tasks(docs.sparkSession)
    texts = docs.select(
        _document_key().alias("key"), "doc_id", F.make_valid_utf8("text").alias("text")
    )
    lines = texts.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        _split_lines, "key binary, doc_id long, line int, tokens int, wording string"
    )
    leaf_hash = F.xxhash64(
        "tokens", F.substring_index("wording", " ", tree.leading_tokens)
    )
    return materialize(
        lines.withColumns({"pattern": digest("wording"), "leaf": leaf_hash})
    )


def _cluster_patterns(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Map each `pattern` that is similar to another to its `template`, the smallest pattern in its component."""
    links = find_connections(
        _find_candidates(lines, tree), partial(_verify_pairs, tree=tree), BLOCK_ROWS
    )
    return connected_components(links.select("key", "root")).toDF("pattern", "template")


def _find_candidates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return candidate patterns as items for tiled comparison. Every similar pair shares at least one group."""
    pattern_hash = F.xxhash64("pattern")
    leaves = lines.groupBy("leaf").agg(
        (F.min(pattern_hash) < F.max(pattern_hash)).alias("mixed"),
        (F.count("*") > BLOCK_ROWS).alias("busy"),
    )
    leaves = materialize(leaves.filter("mixed").drop("mixed"))
    patterns = prefilter_for_join(
        lines.selectExpr("pattern AS key", "leaf", "tokens", "wording"), leaves, "leaf"
    )
    patterns = materialize(lookup(patterns.distinct(), leaves, ["leaf"], "inner"))
    items = lookup(
        patterns, _group_by_rare_fields(patterns.filter("busy"), tree), ["key"]
    ).select(
        "key",
        "wording",
        "centrality",
        F.when(F.col("busy"), F.col("groups"))
        .otherwise(F.array("leaf"))
        .alias("groups"),
        F.octet_length("wording").alias("bytes"),
        F.lit(1).alias("copies"),
        F.lit(None).cast("binary").alias("core"),
    )
    return materialize(items.filter("groups IS NOT NULL"))


def _group_by_rare_fields(patterns: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return `groups` and `centrality` for each `key` that shares one of its rarest fields.

    `centrality` is the total frequency of the key's shared fields. Grouping uses prefix filtering: if two lines match
    in `needed` fields, the rarest of those cannot be among the `needed - 1` most frequent fields of either line.
    Fields with the same minimum key hash are merged into one group, so near-duplicates aren't compared once per field.
    """
    # Subtract an epsilon so floating-point error can't push an integer product up to the next integer.
    min_matches = (
        F.ceil(F.col("tokens") * tree.similarity - 1e-6).cast("int").alias("needed")
    )
    fields = patterns.select(
        "key",
        "leaf",
        min_matches,
        F.posexplode(F.split("wording", " ")).alias("place", "token"),
    )
    fields = fields.select(
        "key", "needed", F.xxhash64("leaf", "place", "token").alias("field")
    )
    shared_fields = (
        fields.groupBy("field").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    fields_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "field")))[
        "field"
    ]
    prefix_fields = materialize(
        lookup(fields, shared_fields, ["field"], "inner")
        .groupBy("key", "needed")
        .agg(fields_by_frequency.alias("fields"), F.sum("holders").alias("centrality"))
        .filter("size(fields) >= needed")
        .selectExpr(
            "key",
            "centrality",
            "explode(slice(fields, 1, size(fields) - needed + 1)) AS field",
        )
    )
    groups = prefix_fields.groupBy("field").agg(
        F.min(F.xxhash64("key")).alias("group"), F.count("*").alias("holders")
    )
    return (
        lookup(prefix_fields, groups.filter("holders > 1"), ["field"], "inner")
        .groupBy("key", "centrality")
        .agg(F.collect_set("group").alias("groups"))
    )


def _verify_pairs(tile: Tile, tree: TemplateTree) -> np.ndarray:
    """Return a mask of the similar pairs in a tile. Leaves are rechecked to guard against hash collisions."""
    tokens = pc.split_pattern(tile.members["wording"], " ")
    lengths = np.diff(tokens.offsets.to_numpy())
    codes = np.full((len(lengths), lengths.max()), -1, np.int32)
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = (
        tokens.values.dictionary_encode().indices.to_numpy()
    )
    right_codes = codes[tile.right]
    right_lengths = lengths[tile.right]
    match_masks = []
    batch_size = max(1, _FIELDS_PER_BATCH // right_codes.size)
    for start in range(0, len(tile.left), batch_size):
        left_rows = tile.left[start : start + batch_size, None]
        mismatches = codes[left_rows] != right_codes
        same_leaf = (lengths[left_rows] == right_lengths) & ~mismatches[
            :, :, : tree.leading_tokens
        ].any(axis=2)
        match_masks.append(
            same_leaf
            & (
                (right_lengths - mismatches.sum(axis=2)) / right_lengths
                >= tree.similarity
            )
        )
    return tile.undecided & np.concatenate(match_masks)


def _find_variable_positions(
    clusters: DataFrame, pattern_texts: DataFrame
) -> DataFrame:
    """Return the token positions (`varying`) at which each `template` differs from any pattern in its cluster."""
    tokens = pattern_texts.select("template", F.split("wording", " "))
    pairs = lookup(clusters, tokens.toDF("pattern", "own"), ["pattern"], "inner")
    pairs = lookup(pairs, tokens.toDF("template", "leading"), ["template"], "inner")
    mismatches = F.transform(
        "own", lambda token, pos: F.when(token != F.col("leading")[pos], pos)
    )
    positions = pairs.select(
        "template", F.explode(F.array_compact(mismatches)).alias("place")
    )
    return positions.groupBy("template").agg(F.collect_set("place").alias("varying"))


def _with_templates(lines: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = lookup(lines, clusters.select("pattern", "template"), ["pattern"])
    return joined.withColumn("template", F.coalesce("template", "pattern"))


def _split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split texts into non-blank lines. `wording` holds each line's masked tokens, joined by single spaces."""
    for batch in batches:
        lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        line_counts = lines.value_lengths().to_numpy()
        normalized = pc.ascii_trim_whitespace(
            pc.replace_substring_regex(lines.flatten(), r"\s{2,}|[^\S ]", " ")
        )
        non_blank_indices = np.flatnonzero(pc.binary_length(normalized).to_numpy())
        normalized = normalized.take(non_blank_indices).cast(pa.string())
        masked = pc.replace_substring_regex(normalized, VARIABLE_TOKEN, WILDCARD)
        # Lines with no letters after masking are data rather than templates, so leave them unmasked.
        pattern_texts = pc.if_else(
            pc.match_substring_regex(masked, r"\pL"), masked, normalized
        )

        row_indices = lengths_to_row_indices(line_counts)[non_blank_indices]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "doc_id": batch["doc_id"].take(row_indices),
                "line": spread(0, line_counts)[non_blank_indices].astype(np.int32),
                "tokens": pc.add(pc.count_substring(pattern_texts, " "), 1).cast(
                    pa.int32()
                ),
                "wording": pattern_texts,
            }
        )


def _remove_lines(text: Column, dropped_lines: Column) -> Column:
    def slice_remaining_lines(lines: Column) -> Column:
        lower_bounds = F.array_prepend(dropped_lines, -1)
        upper_bounds = F.array_append(dropped_lines, F.size(lines))
        return F.flatten(
            F.zip_with(
                lower_bounds,
                upper_bounds,
                lambda lo, hi: F.slice(lines, lo + 2, hi - lo - 1),
            )
        )

    cleaned_text = F.array_join(
        evaluate_once(F.split(text, "\n"), slice_remaining_lines), "\n"
    )
    return F.when(dropped_lines.isNull(), text).otherwise(cleaned_text)
