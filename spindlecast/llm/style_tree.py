"""Main-text extraction with a site style tree (Yi, Liu and Li, "Eliminating noisy information in Web pages", 2003).

The block trees of a host's pages are merged into one tree, stored as a table with one row per node. Content that varies
across pages is important, and content that is the same everywhere is boilerplate:

- A content node (the text directly in an element) has importance 1 - H, where H is the entropy of its blocks'
  distribution across pages. This is multiplied by a markup prior, the only signal on a site with one or two pages.
- A presentation node (an element) is scored by the entropy of its styles, the child sequences it has across pages.
  For l styles, its composite importance is (1 - gamma^l) times that entropy plus gamma^l times its children's
  importance, weighted by share of text.

Branches with low composite importance are removed from every page. Pages with the same article count once, and long and
short pages have equal weight in an entropy, so duplicates do not turn a site's articles into boilerplate. All
statistics use partial aggregation, so any skew by host or article is tolerated.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from spindlecast.llm.arrays import split_batches
from spindlecast.llm.page_blocks import Block, Element, parse_page
from spindlecast.llm.tables import Stage, stage, temporary_stages
from spindlecast.operators.joins import lookup_join

THRESHOLD = 0.25
ATTENUATION = 0.9

# Prior for text that is marked up as peripheral, or that lies outside the page's article or main element.
_OUTSIDE_PRIOR = 0.1
# Score a node against at least this share of its site's pages, so a few copies of an article are not boilerplate.
_TEMPLATE_SHARE = 0.1
# Keep any branch with at least this share of a page's important text, however much boilerplate it also contains.
_PROTECTED_SHARE = 0.2
# Siblings with the same label merge into one node, except these layout elements, which are distinguished by position.
_LAYOUT_TAGS = frozenset(("div", "section", "table", "td"))
# Deeper elements keep their zones and their own content nodes, but are omitted from paths to bound path length.
_MAX_DEPTH = 64
_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_VALUE_TYPE = pa.struct(
    {
        "value": pa.int64(),
        "weight": pa.float64(),
        "chars": pa.int64(),
        "credit": pa.float64(),
    }
)
_OBSERVATION_SCHEMA = pa.schema(
    {
        "article": pa.int64(),
        "node": pa.int64(),
        "path": pa.list_(pa.int64()),
        "layout": pa.int64(),
        "in_article": pa.bool_(),
        "shown": pa.list_(_VALUE_TYPE),
    }
)
_BLOCK_TYPE = pa.struct({"node": pa.int64(), "key": pa.int64(), "text": pa.string()})


@dataclass
class _Page:
    """A page mapped onto its site's tree: each node's path from the root, each element's style, and ordered blocks."""

    paths: dict[int, tuple[int, ...]] = field(default_factory=dict)
    styles: dict[int, int] = field(default_factory=dict)
    blocks: list[tuple[int, Block]] = field(default_factory=list)

    @classmethod
    def of(cls, host: str, markup: str | None) -> "_Page":
        page = cls()
        site = _hash(host)
        stack = [page._add(parse_page(markup or ""), site, (site,))]
        while stack:
            if child_args := next(stack[-1], None):
                stack.append(page._add(*child_args))
            else:
                stack.pop()
        return page

    def content_nodes(self) -> tuple[int, ...]:
        return tuple(sorted({node for node, _ in self.blocks}))

    def priors(self) -> list[float]:
        zones = {block.zone for _, block in self.blocks}
        main_zone = next(
            (zone for zone in ("article", "main") if zone in zones), "page"
        )
        penalise_links = main_zone != "article"
        blocks = (block for _, block in self.blocks)
        return [
            (
                1 - block.link_share * penalise_links
                if block.zone == main_zone
                else _OUTSIDE_PRIOR
            )
            for block in blocks
        ]

    def _add(
        self, element: Element, parent: int, path: tuple[int, ...]
    ) -> Iterator[tuple]:
        """Add an element, yielding child elements instead of recursing so deep nesting cannot overflow the stack."""
        self.paths[path[-1]], children, label_positions = path, [], {}
        for child in element.children:
            if isinstance(child, Block):
                children.append(node := _hash(f"{parent} text"))
                self.paths[node] = (*path, node)
                self.blocks.append((node, child))
            elif child.children:
                label_positions[child.label] = position = label_positions.get(
                    child.label, 0
                ) + (child.tag in _LAYOUT_TAGS)
                children.append(node := _hash(f"{parent} {child.label} {position}"))
                yield child, node, (*path, node) if len(path) < _MAX_DEPTH else path
        if parent == path[-1]:
            self.styles.setdefault(
                parent, _hash([node for node, _ in groupby(children)])
            )


def extract_main_text(
    pages: DataFrame, threshold: float = THRESHOLD, trust_markup: bool = True
) -> DataFrame:
    """Extract the main text of each (`page_id`, `url`, `html`) row, returning `page_id`, `url`, `text` and `n_chars`.

    `text` holds the retained blocks in page order, one per line, with character references decoded and whitespace
    collapsed. If `trust_markup` is false, every prior is 1 and only entropy is used. Pages of a host whose main blocks
    are identical apart from digits are duplicates and count once, regardless of the surrounding content.

    Pages are never truncated, and null or empty pages produce empty text. Pages without a host form one site. Content
    whose importance equals the threshold is kept. Duplicate rows and rows with a null id each produce an output row. If
    nothing important varies on a site, as with copies of a single page, only the priors apply. Other columns are
    ignored, and empty input gives empty output.
    """
    host = F.regexp_extract(F.lower(F.trim(F.coalesce("url", F.lit("")))), _HOST, 1)
    pages = pages.select(
        F.col("page_id").cast("long"), "url", host.alias("host"), "html"
    )
    with temporary_stages(pages.sparkSession) as stage_temp:
        observations = stage_temp(_extract_node_observations(pages, trust_markup))
        value_counts = stage_temp(_count_values(observations))
        boilerplate = stage_temp(
            _find_boilerplate(
                _compute_node_importance(observations, value_counts, stage_temp),
                value_counts,
                threshold,
                stage_temp,
            )
        )
        layouts = (
            observations.where("layout IS NOT NULL").select("layout", "node").distinct()
        )
        boilerplate_by_layout = stage(
            layouts.join(boilerplate, "node")
            .groupBy("layout")
            .agg(F.collect_list("key").alias("noise"))
        )

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            parsed = list(_parse_pages(batch))
            blocks = [
                [
                    (node, _block_key(node, block.text), block.text)
                    for node, block in page.blocks
                ]
                for page in parsed
            ]
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "layout": [_hash(page.content_nodes()) for page in parsed],
                    "blocks": pa.array(blocks, pa.list_(_BLOCK_TYPE)),
                }
            )

    blocks = pages.mapInArrow(
        extract_blocks,
        "page_id long, url string, layout long, blocks array<struct<node long, key long, text string>>",
    )
    is_boilerplate = "nvl(array_contains(noise, block.node) OR array_contains(noise, block.key), false)"
    text_expr = f"array_join(filter(blocks, block -> NOT {is_boilerplate}).text, '\\n')"
    cleaned = lookup_join(
        blocks, boilerplate_by_layout, ["layout"], ["page_id", "url"], "left"
    )
    cleaned = cleaned.selectExpr("page_id", "url", f"{text_expr} AS text")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def _hash(value: object) -> int:
    return xxh3_64_intdigest(str(value).encode()) >> 1


def _block_key(node: int, text: str) -> int:
    """Hash a node's text ignoring digits, so texts that differ only in numbers such as dates and counters match."""
    return xxh3_64_intdigest(text.encode().translate(None, b"0123456789"), node) >> 1


def _parse_pages(batch: pa.RecordBatch) -> Iterator[_Page]:
    return map(_Page.of, batch["host"].to_pylist(), batch["html"].to_pylist())


def _extract_node_observations(pages: DataFrame, trust_markup: bool) -> DataFrame:
    """Return one row per page and node, where `shown` lists the node's style or blocks with weights summing to 1.

    `layout` is set only for content nodes, and `path` only on a node's first row in each batch.
    """

    def generate_page_rows(page: _Page, seen_nodes: set[int]) -> Iterator[tuple]:
        blocks_by_node, main_text = {}, []
        for (node, block), prior in zip(page.blocks, page.priors(), strict=True):
            blocks_by_node.setdefault(node, []).append(
                (block, prior if trust_markup else 1)
            )
            if prior >= THRESHOLD:
                main_text.append(block.text)
        site = next(iter(page.paths))
        layout = _hash(page.content_nodes())
        article_key = _block_key(
            site, "\n".join(main_text or (block.text for _, block in page.blocks))
        )
        for node, path in page.paths.items():
            common_fields = article_key, node, None if node in seen_nodes else path
            seen_nodes.add(node)
            if blocks := blocks_by_node.get(node):
                total_chars, totals_by_key = (
                    sum(len(block.text) for block, _ in blocks),
                    {},
                )
                for block, prior in blocks:
                    chars, weighted_chars = totals_by_key.get(
                        key := _block_key(node, block.text), (0, 0)
                    )
                    totals_by_key[key] = (
                        chars + len(block.text),
                        weighted_chars + len(block.text) * prior,
                    )
                values = [
                    (key, chars / total_chars, chars, weighted_chars)
                    for key, (chars, weighted_chars) in totals_by_key.items()
                ]
                yield *common_fields, layout, trust_markup and blocks[0][
                    0
                ].zone == "article", values
            else:
                yield *common_fields, None, False, [(page.styles[node], 1, 0, 0)]

    def extract_observations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            seen_nodes = set()
            columns = zip(
                *(
                    row
                    for page in _parse_pages(batch)
                    for row in generate_page_rows(page, seen_nodes)
                ),
                strict=True,
            )
            yield pa.record_batch(
                dict(zip(_OBSERVATION_SCHEMA.names, columns, strict=True)),
                schema=_OBSERVATION_SCHEMA,
            )

    return pages.select("host", "html").mapInArrow(
        extract_observations, from_arrow_schema(_OBSERVATION_SCHEMA)
    )


def _count_values(observations: DataFrame) -> DataFrame:
    """Aggregate totals per node and style or block (`value`), deduplicating copies of an article at each node.

    Each article has exactly one first value at a node, so `firsts` sums to the node's article count.
    """
    deduplicated = observations.groupBy("article", "node").agg(
        F.min("shown").alias("shown")
    )
    values = deduplicated.selectExpr(
        "node", "posexplode(shown) AS (at, one)"
    ).selectExpr("node", "one.*", "1 AS pages", "int(at = 0) AS firsts")
    totals = (
        F.sum(name).alias(name)
        for name in ("pages", "firsts", "weight", "chars", "credit")
    )
    return values.groupBy("node", "value").agg(*totals)


def _compute_node_importance(
    observations: DataFrame, value_counts: DataFrame, stage_temp: Stage
) -> DataFrame:
    """Build and score the merged tree. A node's composite importance is `own` plus `passed` times its children's."""
    node_stats = value_counts.groupBy("node", F.expr("chars > 0 AS is_content")).agg(
        F.count("*").alias("variants"),
        F.sum("firsts").alias("pages"),
        F.sum("chars").alias("chars"),
        F.expr("try_divide(sum(credit), sum(chars)) AS prior"),
        F.expr("sum(weight * ln(pages)) / sum(weight) AS log_copies"),
    )
    node_paths = (
        observations.where("path IS NOT NULL")
        .select("node", "path", "in_article")
        .distinct()
    )
    nodes = stage_temp(node_paths.join(node_stats, "node"))
    sites = nodes.where("size(path) = 1").selectExpr(
        "node AS site", "pages AS site_pages"
    )
    # Use the page count plus one as the entropy's log base, to allow for uncertainty when there are few pages.
    normaliser = f"ln(greatest(pages, {_TEMPLATE_SHARE} * site_pages) + 1)"
    child_weight = f"if(is_content, 0, pow({ATTENUATION}, variants))"
    own_importance = f"if(is_content, prior * (1 - log_copies / {normaliser}), (1 - {child_weight}) * (ln(pages) - log_copies) / {normaliser})"
    nodes_with_site = nodes.selectExpr("*", "path[0] AS site").join(sites, "site")
    return stage_temp(
        nodes_with_site.selectExpr(
            "*",
            f"{normaliser} AS base",
            f"{child_weight} AS passed",
            f"{own_importance} AS own",
        )
    )


def _find_boilerplate(
    tree: DataFrame, value_counts: DataFrame, threshold: float, stage_temp: Stage
) -> DataFrame:
    """Return content in branches of low composite importance as `node` and `key` (the node itself or a block key).

    If a node is inside an article element, or scores low because its blocks repeat, only the blocks that are
    boilerplate by their own entropy are returned. Other pages therefore keep their unique text at that node, however
    many near-duplicates the site has.

    The recursion is unrolled: each node contributes its `own` importance to every ancestor, weighted by its share of
    the ancestor's text and damped by the `passed` factors along the path. The number of passes therefore does not
    depend on the depth of the tree.
    """
    ancestor_pairs = tree.selectExpr(
        "node AS below",
        "chars AS below_chars",
        "own AS below_own",
        "posexplode(path) AS (depth, node)",
    )
    subtree_chars = ancestor_pairs.groupBy("node").agg(
        F.sum("below_chars").alias("text"),
        F.expr(f"sum(if(below_own >= {threshold}, below_chars, 0)) AS important"),
    )
    branches = stage_temp(
        tree.select("node", "passed", "pages").join(subtree_chars, "node")
    )
    bottom_up_window = Window.partitionBy("below").orderBy(F.desc("depth"))
    damping = F.product(F.expr("if(node = below, 1, passed)")).over(bottom_up_window)
    important_chars_per_page = F.col("important") / F.col("pages")
    contributions = ancestor_pairs.join(branches, "node").select(
        "node",
        (
            F.col("below_own")
            * damping
            * F.try_divide(F.first("text").over(bottom_up_window), "text")
        ).alias("share"),
        important_chars_per_page.alias("here"),
        F.first(important_chars_per_page)
        .over(Window.partitionBy("below").orderBy("depth"))
        .alias("on_site"),
    )
    composite = contributions.groupBy("node", "here", "on_site").agg(
        F.sum("share").alias("importance")
    )
    noisy_branches = stage_temp(
        composite.where(
            f"importance < {threshold} AND here < {_PROTECTED_SHARE} * on_site"
        ).select("node")
    )
    noisy_content = (
        ancestor_pairs.where("below_chars > 0")
        .join(noisy_branches, "node", "semi")
        .selectExpr("below AS node")
    )
    flagged_by_entropy = stage_temp(
        tree.where(F.col("prior") >= threshold).join(noisy_content, "node", "semi")
    )
    needs_block_check = F.expr(f"in_article OR 1 - log_copies / base < {threshold}")
    nodes = (
        tree.where(F.col("prior") < threshold)
        .select("node")
        .union(flagged_by_entropy.where(~needs_block_check).select("node"))
    )
    repeated = lookup_join(
        value_counts.where("pages > 1"),
        flagged_by_entropy.where(needs_block_check).select("node", "base"),
        ["node"],
        ["value"],
    )
    blocks = repeated.where(f"1 - ln(pages) / base < {threshold}").selectExpr(
        "node", "value AS key"
    )
    return blocks.union(nodes.selectExpr("node", "node AS key"))
