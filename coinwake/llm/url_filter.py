"""URL classification with allow/block rules and a learned path template tree, using only DataFrame functions.

Each host has a tree with one level per path segment. Numbers and identifiers are first replaced with placeholders,
giving the path's *shape*. At each level, branches whose bad-page rate does not differ significantly from their
parent's merge into a wildcard, and significant branches with similar rates merge with each other. A template is
rejected if its bad-page rate is high after smoothing towards the rate of the host's other pages, which is in turn
smoothed towards the global rate.

The tree is built from counts per host and shape, which avoids skew: a host with a third of all pages takes only a few
rows. Paths are never truncated, and each iteration advances every node to its next split, so the number of iterations
does not depend on path length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinwake.dataframes import union_all
from coinwake.llm.columns import lower_ascii
from coinwake.llm.steps import store, store_for_join, store_with_metric

# Words that mark a page as advertising for gambling, drugs or pornography.
SPAM_WORDS = ("adult", "bets", "casino", "pills", "poker", "porn", "spam", "viagra")

# A UUID, or a long run of hexadecimal digits.
_IDENTIFIER_PATTERN = (
    r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b"
)
# Significant branches are merged if their bad-page rates round to the same multiple of 1 / _SHARE_BANDS.
_SHARE_BANDS = 4
_VERDICTS = ("allow", "block")
_UNKNOWN_VERDICT_MESSAGE = "a rule's verdict is allow or block"


class Rule(NamedTuple):
    """A rule to ``allow`` or ``block`` paths with the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for building the template tree and rejecting templates.

    A branch is significant if it has at least ``min_labelled`` labels and its bad-page count is at least ``z_score``
    standard deviations from the count expected at its parent's rate. ``prior_pages`` is the smoothing pseudocount and
    must be positive. A template is rejected if its smoothed bad-page rate is at least ``reject_at``.
    """

    min_labelled: int = 5
    z_score: float = 3.0
    prior_pages: float = 10.0
    reject_at: float = 0.6


def looks_like_spam(
    html: Column, words: Sequence[str] = SPAM_WORDS, max_symbol_ratio: float = 0.1
) -> Column:
    """Flag pages whose visible text contains any of ``words`` or too many symbols. Null HTML returns null."""
    visible_text = F.regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;", " "
    )
    symbol_count = F.regexp_count(visible_text, F.lit(r"[#$%*|~^\\]"))
    pattern = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
    return visible_text.rlike(rf"(?i)\b(?:{pattern})\b") | (
        symbol_count > max_symbol_ratio * F.length(visible_text)
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] | DataFrame = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, template, purity`` for each ``page_id, url`` row in ``pages``.

    ``is_bad`` is the label column, and is null for unlabelled rows such as unfetched pages. The host runs from the
    first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path runs from there to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    The longest matching ``rule`` determines the verdict; ties go to the longer host, then to ``block``. If no rule
    matches, a URL is blocked when its template's ``purity`` (the smoothed bad-page rate) reaches the rejection
    threshold. Purity is 0 if there are no labels at all. Duplicate rows each count, and ids are only passed through.

    A list of rules compiles to a single expression. Pass large rule sets, such as a public blocklist, as a DataFrame
    with columns ``verdict, host, path``. It can be any size, and rows containing a null are ignored.
    """
    urls = store(
        pages.select(
            "page_id",
            _extract_url_part(1, "host"),
            _extract_url_part(2, "path"),
            is_bad.alias("is_bad"),
        )
    )
    urls = urls.withColumns(
        {
            "host": lower_ascii(F.col("host")),
            "shape": _normalize_path_segments(F.col("path")),
        }
    )
    templates = store_for_join(
        learn_templates(urls, settings),
        "96 + octet_length(host || template || array_join(shape, '/'))",
    )
    learned_verdict = F.when(F.col("purity") >= settings.reject_at, "block").otherwise(
        "allow"
    )
    if isinstance(rules, DataFrame):
        urls = urls.join(_join_matching_rules(urls, rules), ["host", "path"], "left")
    else:
        urls = urls.withColumn("fitting", _best_matching_rule(rules))
    return (
        urls.join(templates, ["host", "shape"])
        .withColumns(
            {
                "rule": F.col("fitting.rule"),
                "verdict": F.coalesce("fitting.verdict", learned_verdict),
            }
        )
        .select("page_id", "host", "path", "rule", "verdict", "template", "purity")
    )


def learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template`` and ``purity`` of each host and shape, learned from ``host, shape, is_bad`` rows."""
    shape_counts = urls.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    initial_columns = {
        "shape_id": F.monotonically_increasing_id(),
        "template": F.lit(""),
        "rest": F.col("shape"),
    }
    shapes, (pending_count, global_rate) = store_with_metric(
        _with_node_id(shape_counts.withColumns(initial_columns)),
        "struct(count_if(size(rest) > 0), zeroifnull(try_divide(sum(bad), sum(labelled))))",
    )
    iteration_results = [shapes]
    while pending_count:
        shapes, pending_count = store_with_metric(
            _descend(shapes, settings), "count_if(size(rest) > 0)"
        )
        iteration_results.append(shapes)
    shapes = union_all(iteration_results).filter("size(rest) = 0")

    count_aggs = F.sum("bad"), F.sum("labelled")
    template_counts = (
        shapes.groupBy("host", "template")
        .agg(*count_aggs)
        .toDF("host", "template", "bad", "labelled")
    )
    host_counts = (
        template_counts.groupBy("host")
        .agg(*count_aggs)
        .toDF("host", "host_bad", "host_labelled")
    )
    pseudocount = float(settings.prior_pages)
    prior = (F.expr("host_bad - bad") + pseudocount * global_rate) / (
        F.expr("host_labelled - labelled") + pseudocount
    )
    purity = (F.col("bad") + pseudocount * prior) / (F.col("labelled") + pseudocount)
    scores = template_counts.join(store(host_counts), "host").select(
        "host", "template", purity.alias("purity")
    )
    return shapes.join(store(scores), ["host", "template"]).select(
        "host", "shape", "template", "purity"
    )


def _extract_url_part(group: int, name: str) -> Column:
    return F.regexp_extract(
        F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group
    ).alias(name)


def _normalize_path_segments(path: Column) -> Column:
    """Return the segments of a path, with placeholders for identifiers and numbers."""
    normalized = F.regexp_replace(
        F.regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return F.regexp_extract_all(normalized, F.lit("/([^/]*)"))


def _with_node_id(shapes: DataFrame) -> DataFrame:
    """Add ``node``, a hash of the host and template, to avoid repeating a long template for every segment."""
    return shapes.withColumn("node", F.unhex(F.sha2(F.concat("host", "template"), 256)))


def _descend(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend the template of each shape with segments left in ``rest`` through its node's next split, or to its end.

    A node splits where its branches fall into more than one band. Its shapes stay together until then, so all levels
    can be evaluated at once. Levels below the first split are re-evaluated within the new nodes in the next iteration.
    """
    count_cols = ["pages", "labelled", "bad"]
    node_keys = ["node", "level"]
    segments = shapes.select(
        "shape_id", "node", *count_cols, F.posexplode("rest").alias("level", "segment")
    )
    branches = store(
        segments.groupBy(*node_keys, "segment").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
    )
    parent_stats = branches.groupBy(*node_keys).agg(
        F.expr("sum(labelled) AS all_labelled"),
        F.expr("try_divide(sum(bad), sum(labelled)) AS share"),
    )
    # Hypergeometric variance: the branch's labels are drawn from its parent's without replacement.
    variance = "labelled * share * (1 - share) * try_divide(all_labelled - labelled, all_labelled - 1)"
    is_significant = (
        f"labelled >= {max(settings.min_labelled, 1)} AND {variance} > 0 "
        f"AND abs(bad - labelled * share) >= {settings.z_score} * sqrt({variance})"
    )
    banded = branches.join(store(parent_stats), node_keys).selectExpr(
        *node_keys,
        "segment",
        "pages",
        f"if({is_significant}, int(round({_SHARE_BANDS} * bad / labelled)), -1) AS band",
    )
    branch_name_sql = """CASE
        WHEN count(*) = 1 AND sum(pages) > 1 THEN replace(min(segment), '*', '%2A')
        WHEN band >= 0 THEN '{' || min(segment) || ' and ' || (count(*) - 1) || ' more}' ELSE '*' END AS branch"""
    merged = store(banded.groupBy(*node_keys, "band").agg(F.expr(branch_name_sql)))
    splits = (
        merged.groupBy(*node_keys)
        .count()
        .filter("count > 1")
        .groupBy("node")
        .agg(F.min("level").alias("fork"))
    )
    resolved = merged.join(store(splits), "node", "left").filter(
        "fork IS NULL OR level <= fork"
    )
    branch_names = store(
        banded.join(resolved, [*node_keys, "band"]).select(
            *node_keys, "segment", "branch"
        )
    )
    ordered_branches = F.expr(
        "sort_array(collect_list(struct(level, branch))).branch AS walk"
    )
    suffixes = (
        segments.join(branch_names, [*node_keys, "segment"])
        .groupBy("shape_id")
        .agg(ordered_branches)
    )
    extended = shapes.join(suffixes, "shape_id").withColumns(
        {
            "template": F.concat_ws("/", "template", "walk"),
            "rest": F.expr("slice(rest, size(walk) + 1, size(rest))"),
        }
    )
    return _with_node_id(extended.drop("walk"))


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return a ``rule, verdict`` struct for the best rule matching the ``host`` and ``path`` columns, or null."""
    if any(rule.verdict not in _VERDICTS for rule in rules):
        raise ValueError(_UNKNOWN_VERDICT_MESSAGE)
    rules_by_priority = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    candidates = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in rules_by_priority
    ]
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _join_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching rule as ``fitting`` for each distinct ``host, path`` that has a match.

    Each path is truncated to the prefix lengths used by its domains' rules and then equi-joined, so it is never
    compared with a domain's non-matching rules, however many there are.
    """
    label_count_sql = "size(split({}, '[.]'))".format
    rules, (max_domain_labels, has_unknown_verdict) = store_with_metric(
        rules.selectExpr("verdict", "host AS domain", "path AS prefix")
        .dropna()
        .distinct(),
        f"struct(ifnull(max({label_count_sql('domain')}), 1), bool_or(verdict NOT IN {_VERDICTS}))",
    )
    if has_unknown_verdict:
        raise ValueError(_UNKNOWN_VERDICT_MESSAGE)
    prefix_lengths = store(
        rules.select("domain", F.length("prefix").alias("length")).distinct()
    )
    candidate_sql = "struct(length(domain || prefix), length(domain), verdict, domain || prefix AS rule)"
    return store(
        store(urls.select("host", "path").distinct())
        .selectExpr(
            "*",
            f"explode(sequence(1, least({label_count_sql('host')}, {max_domain_labels}))) AS labels",
        )
        .withColumn("domain", F.expr("substring_index(host, '.', -labels)"))
        .join(prefix_lengths, "domain")
        .filter("length <= length(path)")
        .withColumn("prefix", F.left("path", "length"))
        .join(rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.expr(f"max({candidate_sql}) AS fitting"))
    )
