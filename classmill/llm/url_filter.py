"""Filter URLs in pure Spark SQL, using manual rules and path templates learnt from labelled pages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from classmill.functions.general import array_literal
from classmill.llm.documents import ascii_lower
from classmill.llm.storage import stored
from classmill.operators.joins import skew_join

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Matches a path segment that is a number, date or hexadecimal id, excluding any file extension.
_IDENTIFIER_PATTERN = (
    r"(?<=/)(?=[a-fA-F_-]*+[0-9])[0-9a-fA-F_-]++(?=(\.[0-9a-zA-Z]++)?(/|\z))"
)
_WILDCARD = "*"
_RULES_TYPE = "array<struct<verdict: string, host: string, path: string>>"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for inferring and scoring path templates.

    A segment becomes a wildcard if fewer than ``min_pages`` of a host's pages have it at that depth. A branch is not
    merged if its bad-page rate differs from its siblings' by at least ``min_z_score`` standard errors. A template's
    rate is smoothed towards that of the rest of its host, which is in turn smoothed towards the global rate, each
    with a pseudocount of ``prior_pages``. A template is blocked if its purity (smoothed rate) exceeds ``max_purity``.
    """

    min_pages: int = 5
    min_z_score: float = 2.58
    prior_pages: float = 5.0
    max_purity: float = 0.5


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify pages as allowed or blocked, given ``page_id``, ``url`` and a ``bad`` label (null if unknown).

    Returns each row's ``page_id``, ``host``, ``path``, ``template``, ``purity``, ``rule`` and ``verdict``. The
    longest matching rule takes precedence, and ``block`` wins ties. If no rule matches, the template determines the
    verdict, so unlabelled pages are classified from similar labelled ones.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows and rows with a null id are all
    counted and returned. If there are no labels, every purity is 0. Other columns are ignored, and an empty table
    produces an empty result.
    """
    matched_rule = _first_matching_rule(rules)
    url = coalesce(col("url").cast("string"), lit(""))
    host = ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    url_parts = pages.select(
        "page_id", host.alias("host"), path.alias("path"), col("bad").cast("boolean")
    )
    parsed = stored(
        url_parts.withColumn(
            "shape", regexp_replace("path", _IDENTIFIER_PATTERN, _WILDCARD)
        )
    )

    scored = skew_join(
        parsed.withColumn("shape", xxhash64("shape")),
        _infer_templates(parsed, settings),
        ["host", "shape"],
    )
    template_verdict = when(col("purity") > settings.max_purity, "block").otherwise(
        "allow"
    )
    return scored.withColumn("fitting", matched_rule).select(
        "page_id",
        "host",
        "path",
        concat("fitting.host", "fitting.path").alias("rule"),
        coalesce("fitting.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def junk_label(html: Column, min_words: int = 50) -> Column:
    """Return a weak label that flags pages whose text is symbol-heavy or highly repetitive.

    The label is null for pages with fewer than ``min_words`` words.
    """
    text = regexp_replace(html, r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*+>", " ")

    def classify(words: Column) -> Column:
        n_symbol_words = size(
            F.filter(words, lambda word: word.rlike(r"[|#$%*]|!!|&&"))
        )
        is_junk = (5 * n_symbol_words > size(words)) | (
            4 * size(array_distinct(words)) < size(words)
        )
        return when(size(words) >= min_words, is_junk)

    # Wrap the words in a single-element array so they are evaluated once despite being referenced several times.
    return transform(array(array_remove(split(text, r"\s+"), "")), classify)[0]


def _first_matching_rule(rules: Sequence[Rule]) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"A rule's verdict must be allow or block, not {sorted(invalid_verdicts)}"
        )
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    rules_array = array_literal([rule._asdict() for rule in sorted_rules], _RULES_TYPE)

    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return host_matches & col("path").startswith(rule["path"])

    return get(F.filter(rules_array, matches_url), 0)


def _infer_templates(parsed: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the ``template`` and ``purity`` for each ``host`` and hashed path ``shape``."""
    shapes = parsed.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    segments = _merge_branches(
        stored(_build_path_trees(shapes, settings.min_pages)), settings.min_z_score
    )
    template = array_join(
        sort_array(collect_list(struct("depth", "segment")))["segment"], "/"
    )
    shape_templates = stored(
        segments.groupBy("host", "shape", *_COUNT_COLUMNS).agg(
            template.alias("template")
        )
    )

    def smooth_rate(bad_expr: str, labelled_expr: str, prior: Column) -> Column:
        return (expr(bad_expr) + settings.prior_pages * prior) / (
            expr(labelled_expr) + settings.prior_pages
        )

    global_bad_rate = (
        shape_templates.agg(try_divide(F.sum("bad"), F.sum("labelled"))).first()[0]
        or 0.0
    )
    host_counts = (
        _sum_counts(shape_templates, "host")
        .drop("pages")
        .toDF("host", "host_labelled", "host_bad")
    )
    host_prior = smooth_rate(
        "host_bad - bad", "host_labelled - labelled", lit(global_bad_rate)
    )
    template_counts = skew_join(
        _sum_counts(shape_templates, "host", "template"), host_counts, ["host"]
    )
    purities = template_counts.select(
        "host", "template", smooth_rate("bad", "labelled", host_prior).alias("purity")
    )
    return skew_join(
        shape_templates.select("host", "shape", "template"),
        purities,
        ["host", "template"],
    )


def _build_path_trees(shapes: DataFrame, min_pages: int) -> DataFrame:
    """Build per-host path trees of any depth, with one row per shape segment and wildcards for rare segments.

    ``parent`` is a hash of the preceding segments, so siblings are rows with the same ``host`` and ``parent``.
    """
    exploded = posexplode(split("shape", "/")).alias("depth", "segment")
    segments = shapes.select(
        "host", xxhash64("shape").alias("id"), "shape", *_COUNT_COLUMNS
    )
    segments = segments.select(
        "host", col("id").alias("shape"), *_COUNT_COLUMNS, exploded
    )
    join_keys = ["host", "depth", "segment"]
    frequent = (
        _sum_counts(segments, *join_keys)
        .filter(col("pages") >= min_pages)
        .select(*join_keys, lit(True).alias("fixed"))
    )
    segment_or_wildcard = when(
        col("fixed") | (col("segment") == ""), col("segment")
    ).otherwise(_WILDCARD)
    ancestor_window = (
        Window.partitionBy("host", "shape")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parent_hash = coalesce(
        bit_xor(xxhash64("depth", "segment")).over(ancestor_window), lit(0)
    )
    return (
        skew_join(segments, frequent, join_keys, "left")
        .withColumn("segment", segment_or_wildcard)
        .withColumn("parent", parent_hash)
        .drop("fixed")
    )


def _merge_branches(segments: DataFrame, min_z_score: float) -> DataFrame:
    """Merge siblings that are indistinguishable under a two-proportion z-test into a wildcard, pooling their subtrees.

    Significantly different branches and their ancestors keep their names, as do branches with nothing to merge with.
    """
    branch_labelled, branch_bad, all_labelled, all_bad = map(
        col, ("labelled", "bad", "all_labelled", "all_bad")
    )
    pooled_rate = try_divide(all_bad, all_labelled)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * branch_labelled
        * try_divide(all_labelled - branch_labelled, all_labelled)
    )
    z_score = try_divide(
        F.abs(branch_bad - branch_labelled * pooled_rate), sqrt(variance)
    )
    is_significant = coalesce(z_score >= min_z_score, lit(False))

    parent_keys = ["host", "parent"]
    parent_counts = (
        _sum_counts(segments, *parent_keys)
        .drop("pages")
        .toDF(*parent_keys, "all_labelled", "all_bad")
    )
    branches = skew_join(
        _sum_counts(segments, *parent_keys, "segment"), parent_counts, parent_keys
    )
    test_results = stored(
        branches.select(*parent_keys, "segment", is_significant.alias("differs"))
    )
    mergeable_counts = (
        test_results.filter("NOT differs AND segment != ''")
        .groupBy(*parent_keys)
        .agg(count("*").alias("alike"))
    )
    annotated = skew_join(
        segments,
        skew_join(test_results, mergeable_counts, parent_keys, "left"),
        [*parent_keys, "segment"],
    )

    max_significant_depth = F.max(expr("IF(differs, depth, 0)")).over(
        Window.partitionBy("host", "shape")
    )
    should_merge = (
        (col("depth") > max_significant_depth)
        & (col("alike") > 1)
        & (col("segment") != "")
    )
    return annotated.withColumn(
        "segment", when(should_merge, _WILDCARD).otherwise(col("segment"))
    )


def _sum_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
