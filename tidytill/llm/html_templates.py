"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

1. A token's occurrence vector holds its count on each page of its host. Tokens with the same vector form an
   equivalence class: they come from the same part of the template. Vectors are represented as sums of hashes,
   so a regular aggregation handles hosts of any size without collecting their pages.
2. A page's template consists of the frequent classes that are correctly ordered and nested on that page.
3. Text that is not part of the template fills its slots. The article is the innermost slot containing most of
   the host's variable prose (non-link text), excluding boilerplate marked up as menus, ads, comments and so on.
"""

import json
from collections import Counter, defaultdict
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.llm.html_tokens import CONTAINERS, ROOT_ROLE, Block, Element, Page
from tidytill.llm.tasks import apply_text_udf
from tidytill.operators.joins import lookup_join
from tidytill.sources.tables import checkpoint, checkpoint_with_size

# Text needs more support than tags to count as template, because two articles can easily share a line.
_MIN_TEXT_PAGES = 3
_MIN_TEXT_SHARE = 0.5
_MAIN_SLOT_SHARE = 0.6
_OCCURRENCES = "array<struct<token: long, holder: long, occurrences: long, position: long, prose: long>>"


class Template(NamedTuple):
    """A host's equivalence classes, each in document order, and each role's mean variable prose length per page."""

    classes: list[list[int]]
    class_of: dict[int, int]
    slot_prose: dict[int, float]


def _host() -> Column:
    host = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#\s]+)", 1
    )
    return F.when(host != "", F.xxhash64(host))


def _token_occurrences(html: bytes) -> list[tuple]:
    """Return each distinct token with its parent role (text tokens only), count, first position and prose length."""
    page = Page(html.decode())
    positions = {
        token: position for position, token in reversed(list(enumerate(page.tokens)))
    }
    parent_roles, prose = {}, Counter()
    for block in page.blocks:
        parent_roles[block.token] = block.element.role
        prose[block.token] += block.prose
        prose[block.element.role] += block.prose
    counts = Counter(page.tokens).items()
    return [
        (token, parent_roles.get(token), count, positions[token], prose.get(token, 0))
        for token, count in counts
    ]


def infer_templates(pages: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Infer each host's large and frequent equivalence classes from all its pages, returning (host, classes).

    A class is frequent if it occurs on at least two pages and at least `min_share` of the host's pages. This
    caps a host's classes at 1 / `min_share` times the tokens of its average page, regardless of page count.
    """
    tokens = apply_text_udf(
        pages.sparkSession,
        lambda htmls: list(map(_token_occurrences, htmls)),
        _OCCURRENCES,
        "html",
    )
    pages_with_host = pages.select("page_id", _host().alias("host"), "html").filter(
        "host IS NOT NULL"
    )
    occurrences = pages_with_host.withColumn("tokens", tokens).select(
        "page_id", "host", F.inline_outer("tokens")
    )
    vectors = occurrences.groupBy("host", "token", "holder").agg(
        F.sum(F.hash("page_id", "occurrences")).alias("vector"),
        F.count("*").alias("pages"),
        F.sum("position").alias("position"),
        F.sum("prose").alias("prose"),
    )
    recurring_tokens = checkpoint(vectors.filter("pages > 1"))
    page_counts = recurring_tokens.filter(F.col("token") == ROOT_ROLE).select(
        "host", F.col("pages").alias("host_pages")
    )
    page_share = F.col("pages") / F.col("host_pages")
    is_frequent_text = (F.col("pages") >= _MIN_TEXT_PAGES) & (
        page_share >= _MIN_TEXT_SHARE
    )
    return (
        lookup_join(
            recurring_tokens, checkpoint_with_size(page_counts), ["host"], "inner"
        )
        .filter(
            (page_share >= min_share) & (F.col("holder").isNull() | is_frequent_text)
        )
        .groupBy("host", "vector", "pages")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("position", "token", "holder", "prose"))
            ).alias("tokens")
        )
        .filter("size(tokens) > 1 AND exists(tokens, member -> member.holder IS NULL)")
        .groupBy("host")
        .agg(F.array_sort(F.collect_list(F.struct("pages", "tokens"))).alias("classes"))
    )


@lru_cache(maxsize=64)
def _parse_template(classes_json: bytes) -> Template:
    """Parse a template from JSON. Text whose role has variable prose is treated as repeated content and excluded."""
    groups = json.loads(classes_json or "[]")
    variable_prose, page_counts = Counter(), {}
    for group in groups:
        for member in group["tokens"]:
            if "holder" in member:
                variable_prose[member["holder"]] -= member["prose"]
            else:
                variable_prose[member["token"]] += member["prose"]
                page_counts[member["token"]] = group["pages"]
    classes = [
        [m["token"] for m in group["tokens"] if not variable_prose[m.get("holder")]]
        for group in groups
    ]
    class_by_token = {
        token: class_id for class_id, tokens in enumerate(classes) for token in tokens
    }
    return Template(
        classes,
        class_by_token,
        {role: variable_prose[role] / count for role, count in page_counts.items()},
    )


def find_valid_class_tokens(tokens: list[int], template: Template) -> set[int]:
    """Return the tokens of the equivalence classes that are valid on a page.

    A class is valid if its tokens occur in complete, ordered runs, with each run nested between two
    consecutive tokens of the enclosing classes.
    """
    # Stack of open runs, outermost first, mapping each class id to the index of its next expected token.
    open_runs: dict[int, int] = {}
    seen, invalid = set(), set()
    for token in tokens:
        class_id = template.class_of.get(token)
        if class_id is None or class_id in invalid:
            continue
        seen.add(class_id)
        members = template.classes[class_id]
        expected_index = open_runs.setdefault(class_id, 0)
        if token != members[expected_index]:
            invalid.add(class_id)
            del open_runs[class_id]
            continue
        while (innermost := open_runs.popitem()[0]) != class_id:
            invalid.add(innermost)
        if expected_index + 1 < len(members):
            open_runs[class_id] = expected_index + 1
    return {
        token
        for class_id in seen - invalid - open_runs.keys()
        for token in template.classes[class_id]
    }


def _subtree_totals(page: Page, values: dict[Element, float]) -> dict[Element, float]:
    """Sum `values` over each element and its descendants."""
    totals = defaultdict(float, values)
    for element in reversed(page.elements):
        totals[element.parent] += totals[element]
    return totals


def _content_blocks(page: Page) -> list[Block]:
    """Return the blocks outside boilerplate elements, plus the headline in an article's own header.

    A container holding the headline and most of the page's prose is kept as a wrapper, regardless of its label.
    """
    headlines = [block for block in page.blocks if block.element.tag == "h1"]
    prose = Counter()
    for block in page.blocks:
        prose[block.element] += block.prose * (block.element.tag != "h1")
    prose = _subtree_totals(page, prose)
    h1_counts = _subtree_totals(page, {block.element: 1 for block in headlines})
    excluded = set()
    in_article = set()
    headline_only = set()
    for element in page.elements:
        is_wrapper = (
            element.tag in CONTAINERS
            and h1_counts[element]
            and 2 * prose[element] > prose[None]
        )
        if element.tag in ("article", "main") or element.parent in in_article:
            in_article.add(element)
        is_article_header = element in in_article and "header" in (
            element.tag,
            *element.label.split(),
        )
        if (
            element.parent in excluded
            or element.marked
            and not (is_wrapper or is_article_header)
        ):
            excluded.add(element)
        elif is_article_header and not is_wrapper or element.parent in headline_only:
            headline_only.add(element)
    excluded.update(element for element in headline_only if element.tag != "h1")
    return [block for block in page.blocks if block.element not in excluded]


def _has_content_siblings(container: Element, siblings: list[Element]) -> bool:
    """Return whether any sibling is a paragraph or a matching container, suggesting they are parts of one article."""
    key = container.tag, container.label
    is_named = bool(container.label) or container.tag == "section"
    return any(
        el.tag == "p" or is_named and (el.tag, el.label) == key
        for el in siblings
        if el is not container
    )


def _find_main_slot(
    page: Page, data_blocks: list[Block], slot_prose: dict[int, float]
) -> Element:
    """Find the main slot by descending through nested containers while one holds most of the variable prose.

    Template slots are weighted by their mean prose length across the host's pages, so a short article is still
    found next to a long ad. Other elements are weighted by their prose length on this page.
    """
    block_counts = Counter(block.element.role for block in data_blocks)
    direct_weights = Counter()
    for block in data_blocks:
        role = block.element.role
        direct_weights[block.element] += (
            slot_prose[role] / block_counts[role] if role in slot_prose else block.prose
        )
    weights = _subtree_totals(page, direct_weights)
    landmark_weights = _subtree_totals(
        page, {el: weights[el] for el in page.elements if el.tag in ("article", "main")}
    )
    children = defaultdict(list)
    for element in page.elements:
        if weights[element]:
            children[element.parent].append(element)

    slot = page.elements[0]
    while slot.tag != "article" and children[slot]:
        best_child = max(
            children[slot], key=lambda child: weights[child] + landmark_weights[child]
        )
        is_dominant = (
            best_child.tag in CONTAINERS
            and weights[best_child] >= _MAIN_SLOT_SHARE * weights[slot]
        )
        if not landmark_weights[best_child] and (
            not is_dominant or _has_content_siblings(best_child, children[slot])
        ):
            break
        slot = best_child
    return slot


def main_text(html: str, template: Template) -> str:
    """Return the text of a page's main slot, one block per line, prepending the headline if it precedes the slot."""
    page = Page(html)
    template_tokens = find_valid_class_tokens(page.tokens, template)
    blocks = _content_blocks(page)
    data_blocks = [block for block in blocks if block.token not in template_tokens]
    if not any(block.prose for block in data_blocks):
        # The host's pages are duplicates of this one, so shared tokens are not evidence of a template.
        data_blocks, template_tokens = blocks, set()
    in_slot = {
        _find_main_slot(
            page,
            data_blocks,
            {
                role: template.slot_prose[role]
                for role in template_tokens & template.slot_prose.keys()
            },
        )
    }
    for element in page.elements:
        if element.parent in in_slot:
            in_slot.add(element)
    headline, article = [], []
    for block in blocks:
        is_headline = block.element.tag == "h1"
        if block.element in in_slot and (
            is_headline or block.token not in template_tokens
        ):
            article.append(block)
        elif (
            is_headline
            and block.prose
            and block.token not in template_tokens
            and not article
        ):
            headline = [block]
    if any(block.element.tag == "h1" for block in article):
        headline = []
    return "\n".join(block.text for block in headline + article)


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return (page_id, url, text, n_chars) for each (page_id, url, html) row, using the output of `infer_templates`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. The HTML is never truncated. If it is null or has no article, the text is empty. Pages without
    a host or template fall back to their own structure. Ties between slots go to the first. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """

    def extract(htmls: list[bytes], template_jsons: list[bytes]) -> list[str]:
        return [
            main_text(html.decode(), _parse_template(raw_json))
            for html, raw_json in zip(htmls, template_jsons)
        ]

    host_templates = checkpoint_with_size(
        templates.select("host", F.to_json("classes").alias("classes"))
    )
    joined = lookup_join(
        pages.select("page_id", "url", "html", _host().alias("host")),
        host_templates,
        ["host"],
    )
    text = apply_text_udf(pages.sparkSession, extract, "string", "html", "classes")
    return joined.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
