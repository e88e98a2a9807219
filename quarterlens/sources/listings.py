"""Link extraction and archive discovery from the source portals' directory listing pages."""

import html
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quarterlens.functions import periods
from quarterlens.schemas import TEXT
from quarterlens.session import materialize

ACCOUNTS_ROOT = "/contabil/"
REGISTRY_ROOT = "/cadastro/"

_YEAR_FOLDER_PATTERN = r"([0-9]{4})/\z"
_YEAR_PAGE_PATTERN = ACCOUNTS_ROOT + _YEAR_FOLDER_PATTERN

# Comments, scripts and other tags also match, with no attributes captured, so that anchor markup
# embedded in them is skipped.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style)[\s/>].*?(?:</\1|\z)"
    rf"|<a(?=[\s/])({_ATTRIBUTES_PATTERN})>"
    rf"|<[a-z]{_ATTRIBUTES_PATTERN}"
)
_ATTRIBUTE_VALUE_PATTERN = r"""(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|\S*+))?"""
_HREF_ATTRIBUTE_PATTERN = rf"(?i)(href(?![^\s/=]){_ATTRIBUTE_VALUE_PATTERN})|[^\s/=]++{_ATTRIBUTE_VALUE_PATTERN}"
_HREF_VALUE_PATTERN = r"""(?is)\Ahref\s*=?\s*(?:"(.*)"|'(.*)'|(.*))\z"""


def parse_portal_pages(pages: DataFrame) -> DataFrame:
    """Return the root, year and registry pages, with ``html`` parsed into ``hrefs``.

    `listed_archives` and `registry_links` also accept parsed pages, so they can share one scan.
    """
    url = F.col("url")
    is_relevant = (
        url.endswith(ACCOUNTS_ROOT)
        | url.rlike(_YEAR_PAGE_PATTERN)
        | url.endswith(REGISTRY_ROOT)
    )
    return _ensure_parsed(pages.filter(is_relevant))


def extract_links(pages: DataFrame) -> DataFrame:
    """Extract each page's links in document order, flagging year folders and the first CSV."""
    first_csv = F.array_position(
        F.transform("hrefs", lambda href: href.endswith(".csv")), True
    )
    position = F.col("index") + 1
    return (
        _ensure_parsed(pages)
        .withColumn("first_csv", first_csv)
        .select("url", "first_csv", F.posexplode_outer("hrefs").alias("index", "href"))
        .filter(F.col("href").isNotNull())
        .select(
            "url",
            position.alias("place"),
            "href",
            F.col("href").rlike(rf"\A{_YEAR_FOLDER_PATTERN}").alias("is_year_folder"),
            (position == F.col("first_csv")).alias("is_first_csv"),
        )
    )


def listed_archives(pages: DataFrame) -> DataFrame:
    """Return ``url``, ``ano`` and ``trimestre`` for archives on year pages linked from a root."""
    url = F.col("url")
    link_url = F.concat("url", "href").alias("url")
    root_pages = pages.filter(url.endswith(ACCOUNTS_ROOT))
    year_urls = extract_links(root_pages).filter("is_year_folder").select(link_url)
    links = extract_links(pages.filter(url.rlike(_YEAR_PAGE_PATTERN))).join(
        year_urls, "url", "left_semi"
    )
    period = periods.parse_archive_period(
        "href", F.regexp_extract(url, _YEAR_PAGE_PATTERN, 1)
    )
    return (
        links.select(link_url, period.alias("period"))
        .groupBy("url")
        .agg(F.max("period").alias("period"))
        .select("url", "period.*")
        .filter(periods.is_valid_quarter())
    )


def rank_periods(archives: DataFrame) -> DataFrame:
    """Add ``period_rank``, a dense rank in which 1 is the latest period."""
    archives = materialize(archives)
    period_window = Window.orderBy(*map(F.desc, periods.PERIOD))
    # At most 40,000 periods (four-digit years, four quarters), so an unpartitioned window is safe.
    ranks = archives.select(*periods.PERIOD).distinct()
    ranks = ranks.withColumn("period_rank", F.row_number().over(period_window))
    ranked_df = archives.join(F.broadcast(ranks), list(periods.PERIOD))
    return ranked_df.select(*archives.columns, "period_rank")


def registry_links(pages: DataFrame) -> DataFrame:
    """Return each registry ``page`` with its current file's ``url`` (first CSV link, or null)."""
    pages = pages.filter(F.col("url").endswith(REGISTRY_ROOT))
    links = extract_links(pages).filter("is_first_csv").select("url", "href")
    joined_df = pages.select("url").join(links, "url", "left")
    return joined_df.select(
        F.col("url").alias("page"), F.concat("url", "href").alias("url")
    )


def _ensure_parsed(pages: DataFrame) -> DataFrame:
    """Return each page's ``url`` and ``hrefs``; `parse_portal_pages` output is returned as is."""
    if pages.columns == ["url", "hrefs"]:
        return pages
    anchors = F.regexp_extract_all("html", F.lit(_MARKUP_PATTERN), 2)
    hrefs = _decode_entities(F.array_compact(F.transform(anchors, _extract_href)))
    return pages.select("url", hrefs.alias("hrefs"))


def _extract_href(attributes: Column) -> Column:
    matches = F.array_remove(
        F.regexp_extract_all(attributes, F.lit(_HREF_ATTRIBUTE_PATTERN), 1), ""
    )
    return F.regexp_replace(F.get(matches, 0), _HREF_VALUE_PATTERN, "$1$2$3")


def _decode_entities(hrefs: Column) -> Column:
    """Decode HTML entities such as ``&amp;`` with a UDF, since Spark has no built-in for this.

    As in a browser, a name followed by ``=`` is a query parameter: ``?a&copy=1`` is unchanged.
    """
    pattern = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]++(?:;|(?!=)))")

    def decode_match(match: re.Match) -> str:
        if match[1].startswith("#"):
            # Truncate to eight digits: that already exceeds the Unicode range and decodes to
            # U+FFFD, as any longer number would.
            return html.unescape(re.sub(r"(#[xX]?)0*(\w{1,8})\w*", r"\1\2", match[0]))
        return html.entities.html5.get(match[1], match[0])

    @F.arrow_udf(ArrayType(TEXT))
    def decode_entities(pages: pa.Array) -> pa.Array:
        links = pages.values
        has_entity = pc.match_substring(links, "&")
        decoded = [
            pattern.sub(decode_match, href)
            for href in links.filter(has_entity).tolist()
        ]
        links = pc.replace_with_mask(links, has_entity, pa.array(decoded, links.type))
        return pa.ListArray.from_arrays(pages.offsets, links)

    return decode_entities(F.coalesce(hrefs, F.array()))
