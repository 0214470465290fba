"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

All pages of a host are merged into one tree, with each node identified by its label path from the root.
Markup and text that repeat across a site are boilerplate and those that vary are content, so each node is scored
with two entropy measures:

* presentation importance: how much the arrangement of its children varies across the site's pages;
* content importance: how rarely its text blocks repeat across those pages.

The tree is built by aggregation as a DataFrame of nodes, so no task has to hold an entire host in memory.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hashmark.llm.documents import text_or_empty
from hashmark.llm.html_blocks import parse_page
from hashmark.llm.scratch import ScratchSpace, store
from hashmark.llm.vectors import split_batches_by_bytes
from hashmark.operators.joins import broadcast_if_small, left_join_lookup

MIN_IMPORTANCE = 0.5

# Fraction of a subtree's importance that comes from its text when its root has one style. More styles lower it.
_ATTENUATION = 0.9
# Importance multipliers for text outside the article (on pages with article markup) and for link text.
_OUTSIDE_ARTICLE_WEIGHT = 0.25
_LINK_ONLY_WEIGHT = 0.05
# Length at which standalone text is equally likely to be content or boilerplate (about two sentences).
_MIN_STANDALONE_CHARS = 150

_HOST_PATTERN = re.compile(r"(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)")
_STRUCTURE_SCHEMA = """
    layout long,
    nodes array<struct<
        node: long, parent: int, style: long, has_text: boolean, prior: double,
        in_article: boolean, is_main: boolean, headline: boolean, structured: boolean
    >>,
    amounts array<struct<linked: long, body: long>>,
    features array<struct<node: long, feature: long, chars: long>>
"""
_CONTENT_SCHEMA = "page_id long, url string, layout long, blocks array<struct<owner: int, text: string>>"


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for each row, with boilerplate removed and one text block per line.

    Entropy alone cannot distinguish reader comments or rotating ads from an article, and gives no signal for a
    single-page host. It is therefore weighted by priors: an element's markup, its link density, and whether it is short
    text separate from the main content. Priors are never zero, and the main content is not penalised for its ancestors.

    Null or empty HTML yields empty text. Pages without a URL or host are treated as one site. Null ids and duplicate
    rows are preserved. Ties for the main content node are broken by document order. A very long or deeply nested
    page is parsed in full by a single task, in linear time. Other columns are ignored, and empty input returns
    no rows.

    Args:
        min_importance: minimum importance for a subtree to be kept, as a fraction of that of the page's main content.
    """
    with ScratchSpace(pages.sparkSession) as scratch:
        structures = scratch.store(extract_page_structures(pages))
        # Pages with identical nodes are pruned identically, so classify each distinct layout only once.
        nodes = (
            structures.select("layout", F.posexplode("nodes"))
            .select("layout", "pos", "col.*")
            .distinct()
        )
        nodes = left_join_lookup(nodes, build_site_style_tree(structures), ["node"])
        sorted_nodes = F.sort_array(
            F.collect_list(F.struct("pos", *nodes.drop("pos").columns))
        )
        layouts = nodes.groupBy("layout").agg(sorted_nodes)
        keep_masks = store(
            layouts.mapInArrow(
                partial(_classify_layout_nodes, min_importance),
                "layout long, kept binary",
            )
        )

    def is_kept(block: Column) -> Column:
        return F.substring("kept", block.owner + 1, F.lit(1)) == F.lit(b"\x01")

    text = F.array_join(F.filter("blocks", is_kept).text, "\n").alias("text")
    return (
        _parse_pages(pages, _CONTENT_SCHEMA)
        .join(broadcast_if_small(keep_masks), "layout")
        .select("page_id", "url", text)
    )


def extract_page_structures(pages: DataFrame) -> DataFrame:
    """Parse each page into the inputs of its site's style tree: its ``nodes`` and their hashed text ``features``."""
    return _parse_pages(pages, _STRUCTURE_SCHEMA)


def build_site_style_tree(structures: DataFrame) -> DataFrame:
    """Compute the number of ``styles`` and the ``presentation`` and ``content`` importance of each ``node``.

    Also returns the mean characters per page (``chars``), mean body characters (``body``) and link density (``linked``).
    """
    nodes = structures.select(F.inline(F.arrays_zip("nodes", "amounts"))).select(
        "nodes.*", "amounts.*"
    )
    char_sums = [F.sum(name).alias(name) for name in ("linked", "body")]
    styles = nodes.groupBy("node", "style").agg(F.count("*").alias("count"), *char_sums)
    styles = styles.groupBy("node").agg(
        F.sum("count").alias("pages"),
        F.count("*").alias("styles"),
        F.sum(F.col("count") * F.log("count")).alias("sameness"),
        *char_sums,
    )
    features = structures.select(F.inline("features")).groupBy("node", "feature")
    features = features.agg(F.count("*").alias("count"), F.sum("chars").alias("chars"))
    spread = F.sum(F.col("chars") * F.log("count")).alias("spread")
    features = features.groupBy("node").agg(F.sum("chars").alias("chars"), spread)
    # Use log base (pages + 1) for the entropies, so that small samples count as weaker evidence.
    log_base = F.log(F.col("pages") + 1)
    return styles.join(features, "node", "left").select(
        "node",
        "styles",
        ((F.log("pages") - F.col("sameness") / F.col("pages")) / log_base).alias(
            "presentation"
        ),
        F.zeroifnull(1 - F.col("spread") / F.col("chars") / log_base).alias("content"),
        F.zeroifnull(F.col("chars") / F.col("pages")).alias("chars"),
        (F.col("body") / F.col("pages")).alias("body"),
        F.least(F.zeroifnull(F.col("linked") / F.col("chars")), F.lit(1.0)).alias(
            "linked"
        ),
    )


def flag_important_nodes(nodes: list[dict], min_importance: float) -> list[bool]:
    """Return whether to keep the text of each node in a layout. Parents must precede their children in ``nodes``."""
    main_idx = _find_main_content_node(nodes)
    if main_idx is None:
        return [False] * len(nodes)
    main_path, ancestor = set(), main_idx
    while ancestor >= 0:
        main_path.add(ancestor)
        ancestor = nodes[ancestor]["parent"]

    priors, near_main, content_scores = [], [], []
    for i, node in enumerate(nodes):
        priors.append(1 if i in main_path else node["prior"] * priors[node["parent"]])
        near_main.append(
            i in (main_idx, nodes[main_idx]["parent"])
            or i not in main_path
            and near_main[node["parent"]]
        )
        weight = (
            1
            if i == main_idx
            else _content_weight(
                node, near_main[i] or i in main_path, nodes[main_idx]["in_article"]
            )
        )
        content_scores.append(node["content"] * priors[i] * weight)
    threshold = min_importance * content_scores[main_idx]

    # A subtree's score blends the length-weighted mean importance of its text with its root's presentation importance.
    chars = [
        node["chars"] * node["has_text"] * prior for node, prior in zip(nodes, priors)
    ]
    weighted_sums = [
        importance * length for importance, length in zip(content_scores, chars)
    ]
    subtree_scores = [0.0] * len(nodes)
    internal_nodes = {node["parent"] for node in nodes}
    for i, node in reversed(list(enumerate(nodes))):
        text_weight = _ATTENUATION ** node["styles"] if i in internal_nodes else 1
        subtree_scores[i] = (
            text_weight * weighted_sums[i] / (chars[i] or 1)
            + (1 - text_weight) * node["presentation"]
        )
        if i:
            weighted_sums[node["parent"]] += max(
                weighted_sums[i], subtree_scores[i] * chars[i]
            )
            chars[node["parent"]] += chars[i]

    keep_subtree = []
    for i, node in enumerate(nodes):
        keep_subtree.append(
            i in main_path
            or keep_subtree[node["parent"]]
            and subtree_scores[i] >= threshold
        )
    return [
        keep and importance >= threshold
        for keep, importance in zip(keep_subtree, content_scores)
    ]


def _find_main_content_node(nodes: list[dict]) -> int | None:
    """Return the index of the node with the highest-scoring body text, or None if there are only boilerplate fragments."""
    priors, scores = [], {}
    for i, node in enumerate(nodes):
        priors.append(
            1 if node["is_main"] or not i else node["prior"] * priors[node["parent"]]
        )
        if node["has_text"] and (
            node["in_article"] or priors[i] * (node["body"] + 1) >= 1
        ):
            scores[i] = (
                node["content"]
                * priors[i]
                * _content_weight(node, True, True)
                * (node["body"] + 1)
            )
    return max(scores, key=scores.get, default=None)


def _content_weight(node: dict, near_main: bool, has_article_markup: bool) -> float:
    """Weight a node by its position and text type. Inside an article, links are penalised only if the markup is too."""
    link_weight = (
        1
        if node["in_article"] and node["prior"] == 1
        else 1 - (1 - _LINK_ONLY_WEIGHT) * node["linked"]
    )
    if node["in_article"]:
        return link_weight
    is_length_exempt = node["headline"] or node["structured"] and near_main
    length_weight = (
        1
        if is_length_exempt
        else node["chars"] ** 3 / (node["chars"] ** 3 + _MIN_STANDALONE_CHARS**3)
    )
    return (
        link_weight
        * length_weight
        * (_OUTSIDE_ARTICLE_WEIGHT if has_article_markup else 1)
    )


def _parse_pages(pages: DataFrame, schema_ddl: str) -> DataFrame:
    html = F.make_valid_utf8(text_or_empty("html")).alias("html")
    schema = StructType.fromDDL(schema_ddl)
    input_df = pages.select(
        F.col("page_id").cast("long"), F.make_valid_utf8("url").alias("url"), html
    )
    return input_df.mapInArrow(
        partial(_parse_page_batches, to_arrow_schema(schema)), schema
    )


def _parse_page_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "html"):
        yield pa.RecordBatch.from_pylist(
            [_parse_page(**page) for page in batch.to_pylist()], schema
        )


def _parse_page(page_id: int | None, url: str | None, html: str) -> dict:
    """Parse a page into a record with the fields of both the structure and content schemas."""
    page, ids, nodes = parse_page(html), [], []
    for node in page.nodes:
        ids.append(
            _hash(
                f"{ids[node.parent]}/{node.label}"
                if ids
                else _HOST_PATTERN.match((url or "").strip().lower())[1]
            )
        )
    text_nodes = {node_idx for node_idx, _ in page.blocks}
    for i, node in enumerate(page.nodes):
        attributes = (
            node.prior,
            node.in_article,
            node.is_main,
            node.headline,
            node.structured,
        )
        nodes.append(
            (
                ids[i],
                node.parent,
                _hash(" ".join(node.children)),
                i in text_nodes,
                *attributes,
            )
        )
    # Strip digits so that a template's dates and counters hash to the same feature on every page.
    features = defaultdict(int)
    for node_idx, text in page.blocks:
        features[
            ids[node_idx],
            _hash(text.encode().translate(None, b"0123456789").strip(b" .,") or text),
        ] += len(text)
    return {
        "page_id": page_id,
        "url": url,
        "layout": _hash(repr(nodes)),
        "nodes": nodes,
        "amounts": [(node.linked, node.body) for node in page.nodes],
        "features": [(*key, chars) for key, chars in features.items()],
        "blocks": page.blocks,
    }


def _hash(value: str | bytes) -> int:
    return (
        xxhash.xxh3_64_intdigest(value if isinstance(value, bytes) else value.encode())
        - 2**63
    )


def _classify_layout_nodes(
    min_importance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        layouts, trees = batch.columns
        keep_masks = [
            bytes(flag_important_nodes(nodes.as_py(), min_importance))
            for nodes in trees
        ]
        yield pa.record_batch(
            {"layout": layouts, "kept": pa.array(keep_masks, pa.binary())}
        )
