"""Tests for HTML main text extraction. All pages are synthetic."""

import itertools
import random

import pytest
from pyspark.sql.functions import col, lit

from pitchmart.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
)
from tests.llm.samples import random_text
from tests.support import collect_multiset, collect_tuples

FIRST, SECOND, OTHER = (random_text(random.Random(seed), 40) for seed in range(3))
LINK_LIST_HTML = "<ul>" + "<li><a href='/x'>A link</a>" * 8 + "</ul>"


def test_max_subarray_matches_brute_force():
    rng = random.Random(1)
    for scores in (
        [rng.randint(-5, 4) for _ in range(rng.randrange(12))] for _ in range(500)
    ):
        spans = itertools.combinations_with_replacement(range(len(scores) + 1), 2)
        assert sum(scores[slice(*find_max_subarray(scores))]) == max(
            sum(scores[start:stop]) for start, stop in spans
        )
    assert find_max_subarray([2, -5, 2]) == (0, 1)


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{OTHER}</header><nav>{LINK_LIST_HTML}</nav><article><p>{FIRST}<p>{SECOND}</article><footer>{OTHER}",
        f"<div id=cookie-bar>{OTHER}</div><div class='post has-sidebar'><p>{FIRST}</p><p>{SECOND}</p></div>",
        f"<main><p>{FIRST}</p><aside>{LINK_LIST_HTML}</aside><p>{SECOND}</p><div id=comments><p>{OTHER * 5}</p></div></main>",
        f"<div>{LINK_LIST_HTML}</div><div><div>{FIRST}<br><br>{SECOND}</div></div><div>{LINK_LIST_HTML}<p>All rights</p></div>",
        f"<P title='a > b'>{FIRST}<!-- <p>{OTHER} --><SCRIPT>x('</p>{OTHER}')</SCRIPT></P><p>{SECOND}<style>p{{",
        f"<p>{FIRST}</i></p><p hidden>{OTHER}</p><form><label>Mail</label><input></form><p>{SECOND}<a href='cut",
        f"<form><main><header><h1>{FIRST}</h1></header><p>{SECOND}</main></form>",
        f"<div class='page sidebar-right'><article><p>{FIRST}<p>{SECOND}</article><div>{OTHER}</div></div>",
        f"<p>{FIRST}<select><option>One</select><p>{SECOND}</p><aside><article>{OTHER}</article></aside>",
        f"<div class='site header-fixed'><article><p>{FIRST}<p>{SECOND}</article></div>",
        f"<article class='post comments-open'><p>{FIRST}<p>{SECOND}</article><article class=comment>{OTHER}</article>",
        f"<div class='wrapper nav-open hasSidebar'><div class=content><p>{FIRST}<p>{SECOND}</div></div>",
        f"<nav>{LINK_LIST_HTML}<article><p>{FIRST}<p>{SECOND}</article><p>{OTHER}",
        f"<div><p>{FIRST}<div class=adSlot>{OTHER}</div><p>{SECOND}</p><div ID=sideBar><p>{OTHER}</div></div>",
        f"<article><p>{FIRST}<p style='Visibility: hidden'>{OTHER}<p>{SECOND}</article>",
        f"<article><h2 id=related-work>{FIRST}</h2><p>{SECOND}</article>",
        f"<article><p>{FIRST}<pre><code><span class=comment>{SECOND}</span></code></pre></article>",
        f"<p>{FIRST}<!--><p><!-- {OTHER} --!>{SECOND}",
        f"\ufeff<!DOCTYPE html><p>{FIRST}<script>x</script ignored><p>{SECOND}",
    ],
)
def test_extracts_article_with_default_weights(page):
    assert TokenWeights().main_text(page) == f"{FIRST}\n{SECOND}"


def test_decodes_html_entities_and_normalizes_whitespace():
    page = f"<p> a&amp;b \n\t&lt;p&gt; un<b>bro</b>ken&nbsp;1 < 2 &#x1F600;&#{'9' * 5000}; &eacute;</p>"
    assert TokenWeights().main_text(page) == "a&b <p> unbroken 1 < 2 😀� é"


@pytest.mark.parametrize("container", ["article", "div class=x2"])
def test_fitting_on_labelled_pages_improves_extraction(spark, container):
    content = f"<{container}><h1>Hi</h1><p>{FIRST}<p>End</{container}>"
    page = f"<div class=left><p>{OTHER}</div>{content}<div><p>{SECOND}</div>"
    article = f"Hi\n{FIRST}\nEnd"
    rows = [
        (page_id, page, None if container == "article" else article)
        for page_id in range(60)
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, html string, known string"
    ).coalesce(2)
    assert TokenWeights().main_text(page) != article
    weights = fit_token_weights(pages_df, "known", sample_pages=50)
    assert collect_multiset(extract_main_text(pages_df, weights).select("text")) == {
        (article,): 60
    }
    assert all(
        (weights.weight(kind, path) < 0) == kind.startswith("<")
        for kind, path in weights.counts
    )


def test_fitted_weights_exclude_boilerplate_in_unseen_template(spark):
    labelled_page = (
        f"<div class=left><p>{OTHER}</div><article><p>{FIRST}<p>{SECOND}</article>"
    )
    unseen_page = f"<main><p>{FIRST}<p>{SECOND}</main><section><h2>Readers say</h2><p>{OTHER}</section>"
    pages_df = spark.range(0, 60, 1, 2).select(
        col("id").alias("page_id"), lit(labelled_page).alias("html")
    )
    assert fit_token_weights(pages_df).main_text(unseen_page) == f"{FIRST}\n{SECOND}"


def test_handles_very_long_and_deeply_nested_pages():
    assert TokenWeights().main_text(
        "<div>" * 20_000 + f"<p><b>{FIRST}</i>" * 5000
    ) == "\n".join([FIRST] * 5000)


def test_handles_null_pages_duplicate_rows_and_column_collisions(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, f"<nav>{LINK_LIST_HTML}</nav>"),
        (3, "<p>Hi"),
        (3, "<p>Hi"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").withColumn(
        "text", lit(0)
    )
    extracted_df = extract_main_text(pages_df, fit_token_weights(pages_df))
    assert collect_multiset(extracted_df.select("page_id", "text")) == {
        (None, ""): 1,
        (1, ""): 1,
        (2, ""): 1,
        (3, "Hi"): 2,
    }
    assert (
        collect_tuples(
            extract_main_text(pages_df.limit(0), fit_token_weights(pages_df.limit(0)))
        )
        == []
    )
