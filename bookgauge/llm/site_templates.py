"""Extract the main text of web pages by removing each site's template.

Every element subtree is hashed, and Spark counts the pages it occurs on per host and per section
(the first segment of the URL path). Subtrees that occur on most pages of a host or section are
removed from those pages. Counting cannot detect boilerplate that varies between pages, such as ads
and comments, or any boilerplate on a host with few pages. Elements that the markup identifies as
boilerplate are therefore removed too, and the text is restricted to the article element.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    count,
    flatten,
    greatest,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    substring_index,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from bookgauge.llm.html_outline import PROSE_TAGS, Outline, ElementRole, Subtree
from bookgauge.llm.words import to_python_strings
from bookgauge.llm.workers import (
    Columns,
    add_columns,
    add_text_derived_columns,
    iter_slices,
    whole_text,
)
from bookgauge.operators.joins import skew_join
from bookgauge.sources.scratch import materialize, temporary_tables
from bookgauge.sources.warehouse import quoted

HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
SECTION_PATTERN = HOST_PATTERN + r"(?::[0-9]*)?(?:/+([^/?#]*))?"

# Outside an <article> element, lines with a higher link density are treated as navigation.
MAX_LINK_DENSITY = 0.6


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count and fraction of a scope's distinct pages that a template subtree occurs on."""

    pages: int
    share: float

    def is_reached(self) -> Column:
        """Return the threshold predicate over the `pages` and `all_pages` columns."""
        return col("pages") >= greatest(lit(self.pages), self.share * col("all_pages"))


# Articles can legitimately repeat a sentence or heading, so prose has a stricter threshold than
# layout elements.
BOX_THRESHOLD = TemplateThreshold(pages=3, share=0.5)
PROSE_THRESHOLD = TemplateThreshold(pages=5, share=0.8)


def learn_templates(
    pages_df: DataFrame,
    box_threshold: TemplateThreshold = BOX_THRESHOLD,
    prose_threshold: TemplateThreshold = PROSE_THRESHOLD,
) -> DataFrame:
    """Return each `scope` (a host or `host/section`) with its `template` subtree digests.

    All pages (`url`, `html`) are used, deduplicated by article text so that copies of an article
    are not mistaken for a template. A section may consist of a single URL, so its pages are also
    deduplicated by URL. The size of a template is bounded by the scope's average number of
    subtrees per page divided by the smaller threshold `share`.
    """
    url_hash = xxhash64(substring_index("url", "#", 1)).alias("address")
    scoped_df = pages_df.select(*_scope_columns(), url_hash, "html").dropna(
        subset="host"
    )
    schema = "article bigint, subtrees array<struct<digest: bigint, is_prose: boolean>>"
    min_subtrees = F.min("subtrees").alias("subtrees")
    hashed_df = add_text_derived_columns(scoped_df, schema, _hash_pages, text="html")
    by_article = hashed_df.groupBy("host", "section", "article")
    with temporary_tables(pages_df.sparkSession) as keep:
        articles_df = materialize(
            by_article.agg(min_subtrees, F.min("address").alias("address"))
        )
        host_pages_df = articles_df.groupBy(col("host").alias("scope"), "article").agg(
            min_subtrees
        )
        section_pages_df = articles_df.groupBy(
            col("section").alias("scope"), "address"
        ).agg(min_subtrees)
        deduped_df = host_pages_df.drop("article").union(
            section_pages_df.drop("address")
        )
        scope_totals_df = materialize(
            deduped_df.groupBy("scope").agg(count("*").alias("all_pages"))
        )
        by_subtree = deduped_df.select("scope", inline("subtrees")).groupBy(
            "scope", "digest", "is_prose"
        )
        subtree_counts_df = by_subtree.agg(count("*").alias("pages"))
        candidates_df = materialize(
            subtree_counts_df.where(
                col("pages") >= min(box_threshold.pages, prose_threshold.pages)
            )
        )
        is_template = when(col("is_prose"), prose_threshold.is_reached()).otherwise(
            box_threshold.is_reached()
        )
        template_subtrees_df = skew_join(candidates_df, scope_totals_df, "scope").where(
            is_template
        )
        return keep(
            template_subtrees_df.groupBy("scope").agg(
                collect_list("digest").alias("template")
            )
        )


def extract_main_text(pages_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Replace `html` with `text`, containing the article's blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    Null or empty HTML, or a page that is entirely boilerplate, yields an empty string. Pages with
    no host, or with no template for their host or section, are cleaned using their markup only.
    """
    passthrough_cols = [
        quoted(name)
        for name in pages_df.columns
        if name.lower() not in ("html", "text")
    ]
    keyed_df = pages_df.select(
        struct(*passthrough_cols).alias("row"), *_scope_columns(), "html"
    )

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for htmls, digests in (batch.flatten() for batch in batches):
            for row_slice in iter_slices(htmls):
                pairs = zip(
                    to_python_strings(htmls[row_slice]), digests[row_slice].to_pylist()
                )
                yield [
                    [
                        extract_page_text(Outline(html), set(template or ()))
                        for html, template in pairs
                    ]
                ]

    for scope in ("host", "section"):
        scope_templates_df = templates_df.selectExpr(
            f"scope AS {scope}", f"template AS of_{scope}"
        )
        keyed_df = skew_join(keyed_df, scope_templates_df, scope, "left")
    template = flatten(array_compact(array("of_host", "of_section")))
    inputs = struct(whole_text("html").alias("html"), template.alias("template"))
    return add_columns(keyed_df, "text string", extract_batches, inputs).select(
        "row.*", "text"
    )


def extract_page_text(page: Outline, template: Collection[int] = ()) -> str:
    """Return the article text of one page with template subtrees and boilerplate removed."""
    boilerplate_mask = _boilerplate_mask(page)
    template_mask = _coverage_mask(
        page, (tree for tree in page.subtrees if tree.digest in template)
    )
    content_mask = [
        not (is_boilerplate or is_template)
        for is_boilerplate, is_template in zip(boilerplate_mask, template_mask)
    ]
    title_mask = _coverage_mask(
        page, (tree for tree in page.subtrees if tree.tag == "h1")
    )
    non_nav_mask = [
        is_content and (is_title or link_density <= MAX_LINK_DENSITY)
        for is_content, is_title, link_density in zip(
            content_mask, title_mask, page.linked
        )
    ]
    article = _find_article(page, non_nav_mask, title_mask)
    line_slice = slice(article.first, article.last) if article else slice(None)
    keep_mask = content_mask if article and article.tag == "article" else non_nav_mask
    return "\n".join(compress(page.lines[line_slice], keep_mask[line_slice]))


def _scope_columns() -> tuple[Column, Column]:
    host = nullif(lower(regexp_extract("url", HOST_PATTERN, 1)), lit(""))
    section = concat(host, lit("/"), regexp_extract("url", SECTION_PATTERN, 2))
    return host.alias("host"), section.alias("section")


def _hash_pages(htmls: pa.Array) -> Columns:
    article_hashes, subtree_digests = [], []
    for page in map(Outline, to_python_strings(htmls)):
        article_hashes.append(xxh3_64_intdigest(extract_page_text(page).encode()) >> 1)
        subtree_digests.append(
            sorted({(tree.digest, tree.tag in PROSE_TAGS) for tree in page.subtrees})
        )
    return article_hashes, subtree_digests


def _boilerplate_mask(page: Outline) -> list[bool]:
    """Return a mask of the lines that the markup identifies as boilerplate.

    Elements that wrap the titled article, such as a page-wide form or an unclosed menu, are exempt,
    as is the title in the article's own header.
    """
    boilerplate = []
    headers = []
    last_title_start = -1
    last_article_start = -1
    # Subtrees are in post-order, so the last title or article seen is inside the current subtree
    # if it starts at or after the subtree's first line.
    for tree in page.subtrees:
        if tree.tag == "h1":
            last_title_start = tree.first
        is_titled_article = tree.tag == "article" and last_title_start >= tree.first
        if tree.role is ElementRole.CONTENT and (
            is_titled_article or tree.tag == "main"
        ):
            last_article_start = tree.first
        elif tree.role is ElementRole.FURNITURE and last_article_start < tree.first:
            (headers if tree.tag == "header" else boilerplate).append(tree)
    titles = (tree for tree in page.subtrees if tree.tag == "h1")
    articles = (tree for tree in page.subtrees if tree.tag in ("article", "main"))
    flags = zip(
        *(
            _coverage_mask(page, trees)
            for trees in (boilerplate, headers, titles, articles)
        )
    )
    return [
        in_boilerplate or (in_header and not (in_title and in_article))
        for in_boilerplate, in_header, in_title, in_article in flags
    ]


def _find_article(
    page: Outline, keep_mask: list[bool], title_mask: list[bool]
) -> Subtree | None:
    """Return the element that contains the article, or None if no element qualifies."""
    lines = list(zip(page.lines, keep_mask, title_mask))
    cum_chars = [
        0,
        *accumulate(
            len(line) * (is_kept and not is_title) for line, is_kept, is_title in lines
        ),
    ]
    cum_titles = [
        0,
        *accumulate(is_kept and is_title for _, is_kept, is_title in lines),
    ]

    def score(tree: Subtree) -> tuple[bool, int]:
        return (
            cum_titles[tree.last] > cum_titles[tree.first],
            cum_chars[tree.last] - cum_chars[tree.first],
        )

    def is_candidate(tree: Subtree) -> bool:
        has_title, num_chars = score(tree)
        is_content = tree.role is ElementRole.CONTENT
        has_most_text = 2 * num_chars > cum_chars[-1]
        if tree.tag == "article" and is_content:
            return has_title or 4 * num_chars > cum_chars[-1]
        return (
            tree.tag not in PROSE_TAGS
            and has_most_text
            and (has_title or (is_content and not cum_titles[-1]))
        )

    candidates = list(filter(is_candidate, page.subtrees))
    articles = [tree for tree in candidates if tree.tag == "article"]
    return max(articles, key=score) if articles else next(iter(candidates), None)


def _coverage_mask(page: Outline, subtrees: Iterable[Subtree]) -> list[bool]:
    """Return a mask of the lines covered by at least one of the subtrees."""
    deltas = [0] * (len(page.lines) + 1)
    for tree in subtrees:
        deltas[tree.first] += 1
        deltas[tree.last] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]
