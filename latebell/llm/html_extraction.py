"""Main-text extraction by inferring each host's template from equivalence classes of tokens.

Follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). A token is a tag or a
text block, qualified by its path in the page. Tokens generated by the same part of a template occur equally
often on every page, so they share an occurrence vector and form an equivalence class. The template consists
of the frequent classes that are consistently ordered and nested. Its slots are the gaps between its tokens.

Templates are inferred from all pages by aggregating over tokens, so no task holds all of a host's pages.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.llm.batches import iter_text_slices
from latebell.llm.html_pages import Page, extract_article_text, hash_text
from latebell.llm.rows import arrow_schema
from latebell.workspace import checkpointed, prepare_lookup_table, stored

MIN_HOST_SHARE = 0.05
MIN_PAGES = 4
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_TOKEN_SCHEMA = "host BIGINT, page BIGINT, token BIGINT, parent BIGINT, prose INT, position INT, times INT"


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = F.shiftrightunsigned(
        F.xxhash64(
            F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), _HOST_PATTERN, 1)
        ),
        1,
    )
    return pages.select(
        "page_id",
        "url",
        host.alias("host"),
        F.expr("make_valid_utf8(coalesce(html, '')) AS html"),
    )


def _extract_token_occurrences(pages: DataFrame) -> DataFrame:
    """Return one row per page and token. Pages are keyed by the hash of their HTML."""
    schema = arrow_schema(_TOKEN_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, "html"):
            html_host_pairs = zip(
                batch["html"].to_pylist(), batch["host"].to_pylist(), strict=True
            )
            parsed = (
                (host, hash_text(html), Page(html, host))
                for html, host in html_host_pairs
            )
            rows = [
                (host, page_hash, *token)
                for host, page_hash, page in parsed
                for token in page.tokens()
            ]
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=schema
            )

    return _with_hosts(pages).select("host", "html").mapInArrow(tokenize, _TOKEN_SCHEMA)


def _find_frequent_tokens(occurrences: DataFrame, min_share: float) -> DataFrame:
    """Return the tokens that appear on multiple pages and on at least `min_share` of their host's pages.

    `weight` is the mean prose length in the token's slot. An occurrence vector has one entry per page of the
    host, so it is stored compactly as an order-independent sum of hashes.
    """
    tokens = occurrences.groupBy("host", "token", "parent").agg(
        F.count("*").alias("pages"),
        F.sum(F.hash("page", "times")).alias("vector"),
        F.max("prose").alias("prose"),
    )
    tokens = stored(tokens, "page-vocabulary")
    host_counts = tokens.where("token = host").selectExpr("host", "pages AS host_pages")
    frequent = (
        tokens.where("pages > 1")
        .join(host_counts, "host")
        .where(f"pages >= {min_share} * host_pages")
    )
    slot_totals = tokens.groupBy(F.col("parent").alias("token")).agg(
        F.sum("prose").alias("slot_prose")
    )
    weight_expr = "coalesce(slot_prose, 0) / pages AS weight"
    token_stats = frequent.join(slot_totals, "token", "left")
    return token_stats.selectExpr(
        "host", "token", "parent", "vector", "prose IS NOT NULL AS is_text", weight_expr
    )


def _find_ordered_classes(occurrences: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return `host, vector, support` for classes with the same token order on most of their distinct pages."""
    order = F.expr(
        "xxhash64(sort_array(collect_set(struct(position, token))).token) AS token_order"
    )
    per_page = (
        occurrences.join(tokens.select("token", "vector"), "token")
        .groupBy("host", "vector", "page")
        .agg(order)
    )
    counts = per_page.groupBy("host", "vector", "token_order").count()
    classes = counts.groupBy("host", "vector").agg(
        F.sum("count").alias("support"), F.max("count").alias("agreeing")
    )
    return classes.where("2 * agreeing > support").drop("agreeing")


def infer_templates(
    pages: DataFrame, min_share: float = MIN_HOST_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Infer each host's template as `host, token, vector, enclosing_vector, is_text, weight`.

    `vector` identifies a token's equivalence class and `enclosing_vector` its parent class. Classes that have
    multiple parent classes or appear on fewer than `min_pages` distinct pages are dropped as spurious. Text is
    part of the template if it is in the same class as its container. A template has at most `1 / min_share`
    times as many tokens as an average page.
    """
    occurrences = stored(_extract_token_occurrences(pages), "page-tokens")
    tokens = checkpointed(_find_frequent_tokens(occurrences, min_share))
    nested = tokens.join(
        tokens.selectExpr("token AS parent", "vector AS parent_vector"), "parent"
    )
    nested = nested.withColumn("outer", F.nullif("parent_vector", "vector")).where(
        "NOT is_text OR outer IS NULL"
    )
    classes = nested.groupBy("host", "vector").agg(
        F.min("outer").alias("enclosing_vector"), F.max("outer").alias("last")
    )
    valid = classes.where("enclosing_vector <=> last").join(
        _find_ordered_classes(occurrences, tokens), ["host", "vector"]
    )
    template = nested.join(
        valid.where(F.col("support") >= min_pages), ["host", "vector"]
    )
    return template.select(
        "host", "token", "vector", "enclosing_vector", "is_text", "weight"
    )


def extract_main_texts(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract each page's article as `page_id, url, text, n_chars`, removing menus, notices and comments.

    Templates are inferred from `pages` unless `templates` from an earlier crawl are provided. A page that matches
    no template, such as a host's only page, falls back to its own markup. Character references are decoded, and
    whitespace and block boundaries collapse to a single space. Null or empty HTML produces empty text, and pages
    without a URL are grouped as one host. Every input row produces an output row, including duplicates and rows
    with a null id.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, "html"):
            hosts = batch["host"].to_pylist()
            index_by_host = {host: i for i, host in enumerate(hosts)}
            template_by_host = {
                host: dict(batch["template"][i].as_py() or ())
                for host, i in index_by_host.items()
            }
            html_host_pairs = zip(batch["html"].to_pylist(), hosts, strict=True)
            texts = [
                extract_article_text(Page(html, host), template_by_host[host])
                for html, host in html_host_pairs
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    templates = infer_templates(pages) if templates is None else templates
    by_host = templates.groupBy("host").agg(
        F.expr("map_from_entries(collect_list(struct(token, weight))) AS template")
    )
    prepared = _with_hosts(pages).join(prepare_lookup_table(by_host), "host", "left")
    schema = prepared.select("page_id", "url", F.col("html").alias("text")).schema
    return prepared.mapInArrow(extract, schema).withColumn(
        "n_chars", F.length("text").cast("long")
    )
