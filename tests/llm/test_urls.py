"""Test URL rule matching on hand-written cases and path templates on synthetic sites."""

import random

import pytest
from pyspark.sql import functions as F
from pytest import approx

from coilyard.functions.records import create_local_df
from coilyard.llm import jobs, urls
from coilyard.operators import partitioning
from tests.llm.support import collect_sorted, generate_text
from tests.support import collect_sorted_tuples, write_tables

URL_RULE_CASES = {
    "https://A.Example.ORG/es/7?x=/1": (
        "a.example.org",
        "/es/7",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/15#top": (
        "example.org",
        "/en/15",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/25": ("example.org", "/en/25", "org/", "allow"),
    "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
    "http://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
    "http://org/": ("org", "/", "org/", "allow"),
    "http://example.org?to=http://x.com/de/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://cyborg/": ("cyborg", "/", None, "allow"),
    "x://É.com/fr/é\nz": ("É.com", "/fr/é\nz", "com/fr/", "allow"),
    "://shop.com/de/": ("shop.com", "/de/", "com/de/", "block"),
    "shop.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        pages=[{"page_id": i, "url": url} for i, url in enumerate(URL_RULE_CASES)],
    )
    verdicts_df = jobs.url_verdicts(spark, data_dir)
    assert verdicts_df.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert [tuple(row)[1:5] for row in collect_sorted(verdicts_df, "page_id")] == list(
        URL_RULE_CASES.values()
    )


@pytest.mark.parametrize(
    "broadcast_bytes",
    [partitioning.MAX_BROADCAST_BYTES, 0],
    ids=["broadcast", "salted"],
)
def test_templates_generalise_merge_and_reject(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(partitioning, "JOIN_BLOCK_ROWS", 10)
    slugs = [a + b for a in "abcde" for b in "fghijk"]
    rows = [
        (f"http://a.net/{section}/{slug}", True)
        for section in ("tag", "search")
        for slug in slugs
    ]
    rows += [(f"http://a.net/blog/{i}/{slug}", i == 0) for i, slug in enumerate(slugs)]
    rows += [
        (f"http://a.net/user/{slug}/{page}", page == "ads")
        for slug in slugs
        for page in ("ads", "posts")
    ]
    rows += [(f"http://a.net/news/{slug}", None) for slug in slugs]
    rows += [("http://b.net/tag/one", True), *[("http://a.net/tag/unseen", None)] * 2]
    unseen_urls = [
        "a.net/blog/2031/unseen",
        "a.net/user/unseen/ads",
        "a.net/user/unseen/posts",
        "b.net/tag/unseen",
    ]
    rows += [
        (f"http://{url}", None) for url in [*unseen_urls, "c.net" + "/deep" * 5000]
    ]
    pages = create_local_df(spark, rows, "url string, is_bad boolean").withColumns(
        {"Host": F.lit(1), "shape": F.lit(2)}
    )
    classified_rows = urls.classify_urls(pages, is_bad=F.col("is_bad")).collect()
    by_url = {
        row.host + row.path[:18]: (row.template, row.purity, row.verdict)
        for row in classified_rows
    }

    assert len(classified_rows) == len(rows) and {
        row.shape for row in classified_rows
    } == {2}
    assert {
        url: by_url[url][::2]
        for url in [*unseen_urls, "a.net/tag/unseen", "a.net/news/af"]
    } == {
        "a.net/tag/unseen": ("/{search..tag}/*", "block"),
        "a.net/blog/2031/unseen": ("/blog/*/*", "allow"),
        "a.net/user/unseen/ads": ("/user/*/ads", "block"),
        "a.net/user/unseen/posts": ("/user/*/posts", "allow"),
        "a.net/news/af": ("/news/*", "allow"),
        "b.net/tag/unseen": ("/**", "allow"),
    }
    # This template has 30 URLs labelled bad and one unlabelled URL; its sibling has 30 labelled good.
    assert by_url["a.net/user/unseen/ads"][1] == approx(
        (30 + 2 * 1 / 32 + 0.05 / 2) / (30 + 2 + 0.05)
    )
    assert by_url["c.net/deep/deep/deep/de"] == ("/**", 0.5, "allow")


def reference_template_tree(
    rows: list[tuple], template: str = "", ancestors: tuple = ()
) -> dict[int, tuple]:
    """Recursively compute the template and purity of each (row_id, segments, label) row for a single host."""

    def count_labels(subset: list[tuple]) -> tuple[int, int]:
        return sum(row[2] is not None for row in subset), sum(
            bool(row[2]) for row in subset
        )

    def score_leaf(subset: list[tuple], leaf_template: str) -> dict[int, tuple]:
        parent = next(
            (node for node in (rows, *ancestors) if len(node) > len(subset)), subset
        )
        (n, n_bad), (n_parent, n_parent_bad) = count_labels(subset), count_labels(
            parent
        )
        unlabelled_weight = 0.05 * (len(subset) - n)
        purity = (
            n_bad
            + 2 * (n_parent_bad - n_bad + 1) / (n_parent - n + 2)
            + unlabelled_weight / 2
        ) / (n + 2 + unlabelled_weight)
        return {row[0]: (leaf_template or "/", approx(purity)) for row in subset}

    result = score_leaf([row for row in rows if not row[1]], template)
    remaining = [row for row in rows if row[1]]
    if len(rows) < 5:
        return result | score_leaf(remaining, f"{template}/**")
    children = {
        row[1][0]: [other for other in remaining if other[1][0] == row[1][0]]
        for row in remaining
    }
    branch_by_segment, rate_buckets, groups = (
        {name: name for name, child_rows in children.items() if len(child_rows) >= 5},
        {},
        [],
    )
    for name in branch_by_segment:
        if (label_counts := count_labels(children[name]))[0] >= 3:
            rate_buckets.setdefault(20 * label_counts[1] // label_counts[0], []).append(
                name
            )
    for _, names in sorted(rate_buckets.items()):
        if groups:
            (n, n_bad), (m, m_bad) = (
                count_labels(sum(map(children.get, group), []))
                for group in (groups[-1], names)
            )
            pooled_rate = (n_bad + m_bad) / (n + m)
            if (m_bad / m - n_bad / n) ** 2 <= 1.96**2 * pooled_rate * (
                1 - pooled_rate
            ) * (1 / n + 1 / m):
                names = groups.pop() + names
        groups.append(names)
    branch_by_segment |= {
        name: f"{{{min(names)}..{max(names)}}}"
        for names in groups
        if len(names) > 1
        for name in names
    }
    for name in {branch_by_segment.get(segment, "*") for segment in children}:
        branch_rows = [
            (row_id, path[1:], label)
            for row_id, path, label in remaining
            if branch_by_segment.get(path[0], "*") == name
        ]
        result |= reference_template_tree(
            branch_rows, f"{template}/{name}", (rows, *ancestors)
        )
    return result


def test_template_tree_matches_recursive_reference_at_any_depth(spark):
    rng, rows = random.Random(1), []
    for row_id in range(900):
        path = rng.choices("abcdefgh", [30, 20, 10, 5, 3, 1, 1, 1], k=rng.randrange(4))
        path = [*"zyxwvutsr", rng.choice("ab")] if row_id % 9 == 0 else path
        rows.append(
            (
                row_id,
                path,
                rng.choice([None, *[rng.random() < (0.9 if "b" in path else 0.1)] * 3]),
            )
        )
    url_rows = [
        (row_id, f"http://a.net/{'/'.join(path)}", label)
        for row_id, path, label in rows
    ]
    classified_df = urls.classify_urls(
        create_local_df(spark, url_rows, "number int, url string, bad boolean"),
        is_bad=F.col("bad"),
    )
    actual = {row.number: (row.template, row.purity) for row in classified_df.collect()}
    rejected_at_max_depth = {
        name[-4:]: purity > urls.REJECT_PURITY
        for name, purity in actual.values()
        if name.count("/") == 10
    }
    assert actual == reference_template_tree(rows) and rejected_at_max_depth == {
        "/r/a": False,
        "/r/b": True,
    }


def test_labels_use_page_text_and_rare_spam_words_do_not_block_site(spark, tmp_path):
    slugs = [generate_text(seed, 4).replace(" ", "-") for seed in range(300)]
    slugs += ["adult-education-grows", "how-spam-filters-work", "ban-on-tobacco-ads"]
    pages = [
        (f"http://news.net/story/{slug}", f"<p>{generate_text(i, 90)}")
        for i, slug in enumerate(slugs)
    ]
    pages += [(f"http://unread.net/story/{slug}", None) for slug in slugs]
    pages += [
        (f"http://news.net/tag/{slug}", "<p>" + "buy now " * 40) for slug in slugs[:20]
    ]
    pages += [
        (f"http://news.net/print/{slug}", generate_text(1, 90).replace(" ", " &amp;# "))
        for slug in slugs[:20]
    ]
    rows = [
        {"page_id": i, "url": url, "html": html} for i, (url, html) in enumerate(pages)
    ]
    verdicts_df = jobs.url_verdicts(spark, write_tables(tmp_path, pages=rows))
    assert collect_sorted_tuples(
        verdicts_df.groupBy("host", "template", "verdict").count()
    ) == [
        ("news.net", "/story/*", "allow", 303),
        ("news.net", "/{print..tag}/*", "block", 40),
        ("unread.net", "/story/*", "allow", 303),
    ]


def test_block_rule_takes_precedence_on_length_tie(spark):
    rules = [
        urls.UrlRule(urls.ALLOW, "a.net", "/"),
        urls.UrlRule(urls.BLOCK, "net", "/xy"),
    ]
    matched_rule = urls.match_longest_rule(F.lit("a.net"), F.lit("/xyz"), rules)
    assert spark.range(1).select(matched_rule).first()[0] == ("net/xy", urls.BLOCK)
