import pytest

from millrace.llm.queries import URL_RULES
from millrace.llm.url_filter import (
    UrlRule,
    TemplateTree,
    classify_urls,
    label_by_content,
)
from millrace.operators import joins
from tests.llm.support import (
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    generate_prose,
    with_colliding_columns,
    words,
)
from tests.support import assert_rows, make_df

# All hosts and pages in this module are synthetic test data.
SITE = "https://shop.test"


@pytest.fixture(scope="module")
def tree(spark, tmp_path_factory):
    labeled_urls = [
        (f"{SITE}/about", True),
        (f"{SITE}/unlabelled", None),
        (None, False),
        ("no scheme", False),
    ]
    for i, slug in enumerate(words(60, "slugs")):
        labeled_urls += [
            (f"{SITE}/{section}/{slug}", i % 20 == 0)
            for section in ("news", "guides", "reviews")
        ]
        labeled_urls += [
            (f"{SITE}/{section}/{slug}", i % 20 > 0) for section in ("tag", "search")
        ]
        labeled_urls += [
            (f"{SITE}/news/{slug}/print/{i}", True),
            (f"https://other.test/tag/{slug}", False),
        ]
        labeled_urls += [(f"https://deep.test/{i:032x}" + "/x" * (8 + i), True)]
    model_dir = str(tmp_path_factory.mktemp("tree"))
    TemplateTree.fit(
        with_colliding_columns(
            make_df(spark, labeled_urls, "url string, is_junk boolean")
        )
    ).save(model_dir)
    return TemplateTree.load(spark, model_dir)


def run_url_filter(spark, tree, urls, rules=()):
    return classify_urls(
        with_colliding_columns(make_df(spark, [(url,) for url in urls], "url string")),
        tree,
        rules,
    )


def test_classifies_unseen_urls_by_template(spark, tree, capsys):
    expected = [
        (f"{SITE}/tag/unseen?page=2", "/{search..tag}/*", "block"),
        (f"{SITE}/search/unseen", "/{search..tag}/*", "block"),
        (f"{SITE}/guides/unseen", "/{guides..reviews}/*", "allow"),
        (f"{SITE}/news/unseen", "/news/*", "allow"),
        (f"{SITE}/news/unseen/print/4711", "/news/*/print/{n}", "block"),
        (f"{SITE}/about", "/*", "allow"),
        (f"{SITE}/new-section/unseen", "/*/*", "allow"),
        ("https://other.test/tag/unseen", "/tag/*", "allow"),
        ("https://unknown.test/tag/unseen", "/*/*", "allow"),
        (
            f"https://deep.test/{'ab' * 16}" + "/x" * 50_000,
            "/{id}/x/x/x/x/x/x/x/**",
            "block",
        ),
    ]
    result = run_url_filter(spark, tree, [url for url, _, _ in expected])
    assert_no_python_udfs(result, capsys)
    assert_rows(result.select("url", "template", "verdict"), expected)


def test_parses_host_and_path_and_applies_rules(spark, tree):
    expected = [
        (
            "HTTP://WWW.Example.NET/en/A?b#c",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("x://net/a://b\n", "net", "/a://b\n", "net/", "block"),
        ("://ÄB.org/fr/#", "Äb.org", "/fr/", "org/fr/", "allow"),
        ("https://example.com/de", "example.com", "/de", None, "allow"),
        (f"{SITE}/tag/wanted", "shop.test", "/tag/wanted", "test/tag/w", "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [
        *URL_RULES,
        UrlRule("allow", "test", "/tag/w"),
        UrlRule("block", "shop.test"),
    ]
    result = run_url_filter(spark, tree, [row[0] for row in expected], rules).toArrow()
    assert_rows(result.select(["url", "host", "path", "rule", "verdict"]), expected)
    assert_colliding_columns_preserved(result)


def test_classifies_urls_when_tree_exceeds_broadcast_limit(spark, monkeypatch):
    labeled_urls = [(f"{SITE}/{page}", page == "bad") for page in ("bad", "good")] * 300
    small_tree = TemplateTree.fit(
        make_df(spark, labeled_urls, "url string, is_junk boolean")
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    result = run_url_filter(spark, small_tree, [url for url, _ in labeled_urls])
    assert_rows(
        result.select("url", "verdict"),
        [(url, "block" if is_junk else "allow") for url, is_junk in labeled_urls],
    )


def test_labels_pages_by_visible_text(spark):
    expected = [
        (
            f"<script>if (a < b) {{ {'$$;' * 300} }}</script><!-- {'#' * 900} --><p>{generate_prose(80, 1)}</p>",
            False,
        ),
        ("<p>" + "buy now " * 50 + "</p>", True),
        ("<p>" + "### ".join(words(50, 2)), True),
        ("<style>" + "<" * 100_000, True),
        ("", True),
        (None, None),
    ]
    assert_rows(
        label_by_content(make_df(spark, [row[:1] for row in expected], "html string")),
        expected,
    )
