import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from coinwake.llm import url_filter
from coinwake.llm.queries import URL_RULES, url_verdicts
from coinwake.llm.url_filter import Rule, TreeSettings, classify_urls, looks_like_spam
from tests.llm.corpus import find_python_plan_nodes, with_conflicting_columns

RULE_SCHEMA = "verdict string, host string, path string"


def collect_url_verdicts(spark, labelled_urls, *options):
    pages = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(labelled_urls)],
        "page_id long, url string, bad boolean",
    )
    return (
        classify_urls(with_conflicting_columns(pages), F.col("bad"), *options)
        .orderBy("page_id")
        .collect()
    )


@pytest.fixture(params=["list", "table"])
def given_as(request, spark):
    """Return a function that converts rules to a list, or to a DataFrame with duplicate and incomplete rows."""
    if request.param == "list":
        return list
    incomplete_rules = [
        (None, "com", "/"),
        ("block", None, "/"),
        ("block", "com", None),
    ]
    return lambda rules: with_conflicting_columns(
        spark.createDataFrame([*rules, *rules, *incomplete_rules], RULE_SCHEMA)
    )


def test_parses_urls_and_matches_rules(spark, given_as):
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "HTTP://WWW.Example.COM/en/Page?x=/y#z": (
            "www.example.com",
            "/en/Page",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/1": (
            "awww.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?next=http://a.net/es/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "http://É.net/fr/a\nb#c": ("É.net", "/fr/a\nb", "net/fr/", "block"),
        "http://net/es/"
        + "a/" * 20_000: ("net", "/es/" + "a/" * 20_000, "net/es/", "block"),
    }
    rows = collect_url_verdicts(
        spark, [(url, None) for url in expected], given_as(URL_RULES)
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        expected.values()
    )


def test_tree_generalises_to_unlabelled_pages(spark, no_broadcasts):
    rng = random.Random(3)
    spam_rates = {
        "http://a.org/tag/{word}": 0.95,
        "http://a.org/promo/{word}": 0.95,
        "http://a.org/news/{number}.html": 0.03,
        "http://a.org/blog/{number}.html": 0.03,
        "http://b.org/tag/{word}": 0.03,
        "http://c.org/{word}/profile": 0.03,
        "http://c.org/{word}/guestbook": 0.95,
        "http://d.org/{hex}": 0.95,
        "http://e.com/{hex}": 0.95,
    }
    urls, expected = [], []
    for pattern, spam_rate in spam_rates.items():
        for number in range(120):
            word = "".join(rng.choices("ghijklmnopqrstuvwxyz", k=7))
            url = pattern.format(
                word=word, number=number, hex=f"{rng.getrandbits(96):024x}"
            )
            urls.append((url, rng.random() < spam_rate if number % 2 else None))
            expected.append(
                "block" if spam_rate > 0.5 and ".com" not in url else "allow"
            )
    rows = collect_url_verdicts(
        spark, [*urls, ("http://f.org/once", True)], [Rule("allow", "com")]
    )

    assert [row.verdict for row in rows] == [*expected, "allow"]
    assert {row.host + row.template for row in rows if row.verdict == "block"} == {
        "a.org/{promo and 1 more}/*",
        "c.org/*/guestbook",
        "d.org/{id}",
    }
    assert "/{blog and 1 more}/{n}.html" in {row.template for row in rows}


@pytest.mark.parametrize("spam", [100, 700])
def test_detects_deeply_nested_spam_branch(spark, spam):
    # Synthetic URLs.
    base_url = "http://a.org/wp-content/uploads/sites/3/2024/05"
    urls = [
        (f"{base_url}/{'casino' if n < spam else 'news'}/{n}", n < spam)
        for n in range(1000)
    ]
    rows = collect_url_verdicts(spark, urls)
    assert [row.verdict for row in rows] == ["block"] * spam + ["allow"] * (1000 - spam)
    assert rows[0].template == "/wp-content/uploads/sites/{n}/{n}/{n}/casino/{n}"


def test_long_paths_take_one_pass_per_branch_point_not_per_segment(spark, monkeypatch):
    passes, original_descend = [], url_filter._descend
    monkeypatch.setattr(
        url_filter,
        "_descend",
        lambda *args: passes.append(1) or original_descend(*args),
    )
    long_path = "/a" * 10_000
    paths = [
        (f"{long_path}/x{long_path}", True),
        (f"{long_path}/y{long_path}", False),
    ] * 30
    rows = collect_url_verdicts(
        spark, [(f"http://a.org{path}", is_spam) for path, is_spam in paths]
    )
    assert [row.verdict for row in rows] == ["block", "allow"] * 30
    assert all(row.template == path for row, (path, _) in zip(rows, paths, strict=True))
    assert len(passes) == 2


def reference_url_templates(pages, level=0, template=""):
    """Yield ``(page_id, template)`` for each ``(page_id, segments, label)``, building the tree level by level."""
    branches = defaultdict(list)
    buckets = defaultdict(list)
    for page in pages:
        if len(page[1]) > level:
            branches[page[1][level]].append(page)
        else:
            yield page[0], template
    labels = {
        segment: [label for *_, label in group if label is not None]
        for segment, group in branches.items()
    }
    parent = sum(labels.values(), [])
    rate = sum(parent) / max(len(parent), 1)
    for segment, child in labels.items():
        variance = (
            len(child)
            * rate
            * (1 - rate)
            * ((len(parent) - len(child)) / max(len(parent) - 1, 1))
        )
        is_significant = (
            len(child) >= 5
            and variance > 0
            and abs(sum(child) - len(child) * rate) >= 3 * math.sqrt(variance)
        )
        buckets[
            int(4 * sum(child) / len(child) + 0.5) if is_significant else -1
        ].append(segment)
    for bucket, segments in buckets.items():
        group = [page for segment in segments for page in branches[segment]]
        merged_name = (
            f"{{{min(segments)} and {len(segments) - 1} more}}" if bucket >= 0 else "*"
        )
        name = segments[0] if len(segments) == 1 and len(group) > 1 else merged_name
        yield from reference_url_templates(group, level + 1, f"{template}/{name}")


def test_templates_match_reference_implementation(spark):
    rng = random.Random(7)
    urls, pages_by_host = [], defaultdict(list)
    for page_id in range(2000):
        host = int(rng.expovariate(0.7))
        choices = [["p"], ["p", "q"], ["p"], ["p", "q", "r", ""]] * 4
        segments = [
            rng.choice(choice)
            for choice in choices[: rng.choice([16, 13, rng.randrange(16)])]
        ]
        is_spam = rng.random() < (0.95 if "q" in segments[host % 6 :: 6] else 0.03)
        label = rng.choice([is_spam, is_spam, is_spam, None])
        urls.append(("/".join([f"http://h{host}.org", *segments]), label))
        pages_by_host[host].append((page_id, segments, label))
    expected = sorted(
        pair
        for pages in pages_by_host.values()
        for pair in reference_url_templates(pages)
    )
    assert [
        (row.page_id, row.template) for row in collect_url_verdicts(spark, urls)
    ] == expected


def test_handles_empty_input_and_duplicate_rows(spark, given_as):
    assert collect_url_verdicts(spark, [], given_as([])) == []
    pages = spark.createDataFrame(
        [(None, "http://a.org")] * 3, "page_id long, url string"
    )
    assert [
        row.verdict for row in classify_urls(pages, F.lit(True), given_as([])).collect()
    ] == ["block"] * 3


def test_large_rule_table_matches_brute_force(spark, no_broadcasts):
    rng = random.Random(5)

    def make_host_and_path(max_length: int) -> tuple[str, str]:
        labels = rng.choices("ab", k=rng.randint(1, max_length))
        chars = rng.choices("xy/", k=rng.randint(0, max_length))
        return ".".join(labels), "/" + "".join(chars)

    rules = [
        Rule(rng.choice(["allow", "block"]), *make_host_and_path(4)) for _ in range(300)
    ]
    urls = [("http://" + "".join(make_host_and_path(6)), None) for _ in range(400)]
    rows = collect_url_verdicts(spark, urls, spark.createDataFrame(rules, RULE_SCHEMA))
    assert len(rows) == len(urls)
    for row in rows:
        matches = [
            r
            for r in rules
            if f".{row.host}".endswith(f".{r.host}") and row.path.startswith(r.path)
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        assert (row.rule, row.verdict) == (
            (best.host + best.path, best.verdict) if best else (None, "allow")
        )


def test_rejects_rule_with_unknown_verdict(spark, given_as):
    with pytest.raises(ValueError, match="allow or block"):
        collect_url_verdicts(spark, [], given_as([Rule("deny", "org")]))


def test_spam_label_uses_only_visible_text(spark):
    labels = {
        None: None,
        "": False,
        "<p>Visit our CASINO</p>": True,
        "<a href='/casino'>occasional</a><script>casino('</p>')</script>": False,
        "<p>a### b$$$ c|||</p>": True,
        "<" * 50_000: False,
    }
    pages = spark.createDataFrame([(html,) for html in labels], "html string")
    assert (
        dict(pages.select("html", looks_like_spam(F.col("html"))).collect()) == labels
    )


def test_query_classifies_every_page(spark, sample_dir, sample_rows):
    result = url_verdicts(spark, sample_dir)
    rows = result.collect()
    assert find_python_plan_nodes(result) == []
    assert sorted(row.page_id for row in rows) == sorted(
        page["page_id"] for page in sample_rows("pages")
    )
    for row in rows:
        matches = [
            rule
            for rule in URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        ]
        best = max(matches, key=lambda rule: len(rule.host + rule.path), default=None)
        assert row.rule == (best and best.host + best.path)
        assert row.verdict == (
            best.verdict
            if best
            else "block" if row.purity >= TreeSettings.reject_at else "allow"
        )
