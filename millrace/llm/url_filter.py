"""Classify URLs using rules and learned path templates. No Python code runs on executors.

Junk pages tend to cluster under specific paths, such as ``/tag/...`` or ``/calendar/2031/...``. From labelled URLs,
``TemplateTree.fit`` builds one tree per host, one level of path segments at a time:

1. Numbers and hexadecimal ids are normalized to ``{n}`` and ``{id}``. Any other segment below the
   minimum support under its parent is also treated as a variable, and becomes ``*``.
2. Siblings with statistically indistinguishable junk rates are merged into one branch, ``{first..last}``.
   Their subtrees are merged too, which pools their label counts.
3. A template's purity is its junk rate, smoothed towards the global junk rate.

All counts use partial aggregation and all joins are skew-resistant, so a single host may account for
any fraction of the rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from millrace.llm.columns import (
    ascii_lower,
    unnest_columns,
    nest_columns,
    alias_columns,
    text_or_empty,
)
from millrace.operators.joins import lookup_join
from millrace.operators.records import evaluate_once, union
from millrace.sources.scratch import Scratch, materialize

ALLOW, BLOCK = "allow", "block"
# Segments beyond this depth are collapsed into the wildcard **.
MAX_DEPTH = 8
# Number of junk rate bands. Siblings that differ significantly from their parent are merged by band.
RATE_BANDS = 5

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HEX_ID = "(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"
_MARKUP = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|!--.*?(?:-->|\z)|[^<>]*>)|&#?\w{1,31};"
)
_NODE_KEYS = ["host", "template"]
_SHAPE_KEYS = ["host", "segments"]


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTree:
    """Path template trees for all hosts, stored as two materialized tables.

    ``branches`` has ``(depth, host, template, segment, branch)`` and maps a node and segment to a
    branch. ``templates`` has ``(host, template, labelled, junk, purity)`` for the nodes where URLs end.
    """

    branches: DataFrame
    templates: DataFrame

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        url_column: str = "url",
        label_column: str = "is_junk",
        min_support: int = 5,
        z_score: float = 3.0,
        prior_weight: float = 5.0,
    ) -> "TemplateTree":
        """Fit the tree on all rows with a non-null label, including duplicates. Without labels the tree is empty.

        A segment needs ``min_support`` URLs to form a branch. It is split from its siblings if its junk
        rate is over ``z_score`` standard errors from theirs. Smoothing adds ``prior_weight`` pseudo-counts
        at the global junk rate (capped at 0.5) to every template, so a few junk pages cannot get one blocked.
        """
        label = col(label_column).cast("boolean")
        urls_df = labelled_df.select(
            *alias_columns(
                host=url_host(url_column),
                segments=_path_segments(url_column),
                label=label,
            )
        )
        shapes_df = urls_df.groupBy(*_SHAPE_KEYS).agg(
            *alias_columns(labelled=count("label"), junk=count_if("label"))
        )
        with Scratch() as scratch:
            nodes_df = scratch.materialize(
                shapes_df.filter(col("labelled") > 0).withColumn("template", lit(""))
            )
            num_levels, global_rate = nodes_df.select(
                F.max(size("segments")), F.sum("junk") / F.sum("labelled")
            ).first()
            levels = []
            for depth in range(num_levels or 1):
                levels.append(
                    scratch.materialize(
                        _build_branches(nodes_df, depth, min_support, z_score, scratch)
                    )
                )
                previous_df, nodes_df = nodes_df, scratch.materialize(
                    _extend_templates(nodes_df, levels[-1], depth)
                )
                scratch.release(previous_df)
            purity = (col("junk") + prior_weight * min(global_rate or 0.0, 0.5)) / (
                col("labelled") + prior_weight
            )
            return cls(
                materialize(union(levels)),
                materialize(
                    _sum_label_counts(nodes_df, _NODE_KEYS).withColumn("purity", purity)
                ),
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TemplateTree":
        return cls(
            spark.read.parquet(f"{folder}/branches"),
            spark.read.parquet(f"{folder}/templates"),
        )

    def save(self, folder: str) -> None:
        self.branches.write.parquet(f"{folder}/branches")
        self.templates.write.parquet(f"{folder}/templates")


def classify_urls(
    df: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    *,
    url_column: str = "url",
    purity: float = 0.8,
) -> DataFrame:
    """Add or replace the columns ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches, a URL is
    blocked when its template's purity is at least ``purity``. Unseen templates have a null purity and
    are allowed. A URL that is null or lacks ``://`` has an empty host and path. Every row is classified,
    including duplicate and very long URLs, and empty input gives empty output.

    Only distinct path shapes are matched against the tree, so the input rows are shuffled at most once.
    """
    urls_df = nest_columns(
        df,
        host=url_host(url_column),
        path=url_path(url_column),
        segments=_path_segments(url_column),
    )
    templates_df = _match_templates(urls_df.select(*_SHAPE_KEYS).distinct(), tree)
    urls_df = lookup_join(urls_df, templates_df, _SHAPE_KEYS, "left").withColumn(
        "rule", _longest_matching_rule(rules)
    )
    template_verdict = when(col("purity") >= purity, BLOCK).otherwise(ALLOW)
    return unnest_columns(
        urls_df,
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", template_verdict),
        template=col("template"),
        purity=col("purity"),
    )


def label_by_content(pages_df: DataFrame, *, html_column: str = "html") -> DataFrame:
    """Add a heuristic ``is_junk`` label based on each page's visible text, for unlabelled crawls.

    A page is junk if it has no words, if under 20% of its words are distinct, or if over 10%
    of their characters are non-alphanumeric. A page with null HTML gets a null label.
    """
    df = nest_columns(pages_df, html=col(html_column))
    df = evaluate_once(
        df, words=array_remove(split(regexp_replace("html", _MARKUP, " "), r"\s+"), "")
    )
    characters = array_join("words", "")
    is_repetitive = size(array_distinct("words")) * 5 < size("words")
    is_noisy = regexp_count(characters, lit(r"[^\p{L}\p{M}\p{N}]")) * 10 > length(
        characters
    )
    is_junk = (size("words") == 0) | is_repetitive | is_noisy
    return unnest_columns(df, is_junk=when(col("words").isNotNull(), is_junk))


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?``, ``#`` or the end, and lowercase its ASCII letters."""
    return ascii_lower(regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from after the host to ``?``, ``#`` or the end."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def _path_segments(url_column: str) -> Column:
    normalized_path = regexp_replace(
        regexp_replace(url_path(url_column), _HEX_ID, "{id}"), "[0-9]+", "{n}"
    )
    normalized_path = regexp_replace(
        normalized_path, f"(?s)^((?:/[^/]*){{{MAX_DEPTH}}})/.*", "$1/**"
    )
    return F.slice(split(normalized_path, "/"), 2, MAX_DEPTH + 1)


def _wildcard(depth: Column) -> Column:
    return when(depth < MAX_DEPTH, "*").otherwise("**")


def _sum_label_counts(nodes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return nodes_df.groupBy(*keys).agg(
        *alias_columns(labelled=F.sum("labelled"), junk=F.sum("junk"))
    )


def _build_branches(
    nodes_df: DataFrame, depth: int, min_support: int, z_score: float, scratch: Scratch
) -> DataFrame:
    """Assign a branch name to each segment at this depth that meets ``min_support``."""
    segments_df = nodes_df.filter(size("segments") > depth).withColumn(
        "segment", get("segments", depth)
    )
    children_df = _sum_label_counts(segments_df, [*_NODE_KEYS, "segment"]).filter(
        col("labelled") >= min_support
    )
    rate = col("junk") / col("labelled")
    parents_df = _sum_label_counts(segments_df, _NODE_KEYS).select(
        *_NODE_KEYS, *alias_columns(pooled=col("labelled"), pooled_rate=rate)
    )
    variance = (
        col("pooled_rate")
        * (1 - col("pooled_rate"))
        * (1 / col("labelled") - 1 / col("pooled"))
    )
    is_significant = F.abs(rate - col("pooled_rate")) > z_score * sqrt(variance)
    band = when(
        is_significant, least(floor(rate * RATE_BANDS), lit(RATE_BANDS - 1))
    ).otherwise(-1)
    banded_df = lookup_join(
        children_df, scratch.materialize(parents_df), _NODE_KEYS
    ).withColumn("band", band)

    first, last = F.min("segment"), F.max("segment")
    branch_name = when(first == last, first).otherwise(
        format_string("{%s..%s}", first, last)
    )
    names_df = scratch.materialize(
        banded_df.groupBy(*_NODE_KEYS, "band").agg(branch_name.alias("branch"))
    )
    return lookup_join(banded_df, names_df, [*_NODE_KEYS, "band"]).select(
        lit(depth).alias("depth"), *_NODE_KEYS, "segment", "branch"
    )


def _extend_templates(
    nodes_df: DataFrame, branches_df: DataFrame, depth: int
) -> DataFrame:
    """Append the branch for the segment at this depth to each template. Shorter paths are unchanged."""
    level_df = branches_df.filter(col("depth") == depth).drop("depth")
    joined_df = lookup_join(
        nodes_df.withColumn("segment", get("segments", depth)),
        level_df,
        [*_NODE_KEYS, "segment"],
        "left",
    )
    branch = when(col("segment").isNotNull(), coalesce("branch", _wildcard(lit(depth))))
    return joined_df.withColumn("template", concat_ws("/", "template", branch)).drop(
        "segment", "branch"
    )


def _match_templates(shapes_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Materialize each path shape's ``template`` and ``purity``. Segments deeper than the tree become wildcards."""
    num_levels = tree.branches.select(F.max("depth") + 1).first()[0] or 0
    wildcards = transform(
        F.slice("segments", num_levels + 1, MAX_DEPTH + 1),
        lambda _, i: _wildcard(i + num_levels),
    )
    with Scratch() as scratch:
        nodes_df = scratch.materialize(shapes_df.withColumn("template", lit("")))
        for depth in range(num_levels):
            previous_df, nodes_df = nodes_df, scratch.materialize(
                _extend_templates(nodes_df, tree.branches, depth)
            )
            scratch.release(previous_df)
        terminal_df = nodes_df.withColumn(
            "template", concat_ws("/", "template", wildcards)
        )
        return materialize(
            lookup_join(terminal_df, tree.templates, _NODE_KEYS, "left").select(
                *_SHAPE_KEYS, "template", "purity"
            )
        )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = struct(
            *alias_columns(name=lit(rule.name), verdict=lit(rule.verdict))
        )
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name: string, verdict: string>"),
    )
