"""Extract links from HTML pages and resolve them to absolute URLs."""

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
)
from pyspark.sql.types import ArrayType, StringType

# Regex fragments for identifying anchors. Every quantifier that can span a page is possessive or lazy, and every
# construct may terminate at the end of input, so a scan takes linear time even on malformed markup.
_NAME_END = r"(?![^\s/>])"
_VALUE = r"""(?:\s*+=++\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))?+"""
_NAME_AND_VALUE = rf"[^\s/>][^\s/>=]*+{_VALUE}"
_ATTRIBUTE = rf"[\s/]++|{_NAME_AND_VALUE}"
# A trailing slash in an unquoted value is part of the value and doesn't close the tag.
_SELF_CLOSING_REST = rf"(?:\s++|/(?!>)|{_NAME_AND_VALUE})*+/>"
_TAG_REST = rf"(?:{_ATTRIBUTE})*+>?+"
_MARKUP = "(?is)" + "|".join(
    [
        r"<!--.*?(?:--\s*+>|\z)",  # a comment
        r"<!\[CDATA\[.*?(?:\]\]>|\z)",  # a CDATA section
        rf"<(script|style){_NAME_END}(?:{_SELF_CLOSING_REST}|{_TAG_REST}.*?(?:</\s*+\1\s*+>|\z))",  # raw text
        rf"(<a{_NAME_END}{_TAG_REST})",  # an anchor, captured as group 2
        rf"<[a-z][^\s/>]*+{_TAG_REST}",  # any other start tag
        r"<[!?/][^>]*+",  # a declaration or end tag
    ]
)
# A repeated capture group keeps its last match, so the last value of a duplicate href attribute is used.
_LAST_HREF = rf"(?is)^<a(?:href(?![^\s/>=])({_VALUE})|{_ATTRIBUTE})*+>"
_QUOTED_OR_BARE = r"""(?s)^\s*=+\s*(?:"(.*)"|'(.*)'|(.*))\z"""

# The scheme and authority that precede a URL's path.
_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN = f"^({_SCHEME})?(//[^/]*)?"


@arrow_udf(ArrayType(StringType()))
def _decode_entities(pages: pa.Array) -> pa.Array:
    decoded = [
        [html.unescape(href) for href in hrefs or ()] for hrefs in pages.to_pylist()
    ]
    return pa.array(decoded, pa.list_(pa.string()))


def extract_anchor_hrefs(html_col: str) -> Column:
    """Extract the non-empty href values of a page's anchors in document order, with HTML entities decoded.

    Anchors inside comments, scripts and styles are ignored. The page is scanned in the JVM; only the href values are
    sent to Python, which provides the HTML entity table.
    """
    anchors = array_remove(regexp_extract_all(html_col, lit(_MARKUP), 2), "")
    hrefs = transform(
        anchors,
        lambda tag: regexp_replace(
            regexp_extract(tag, _LAST_HREF, 1), _QUOTED_OR_BARE, "$1$2$3"
        ),
    )
    return array_remove(_decode_entities(hrefs), "")


def first_link(html_col: str, substring: str = ".csv") -> Column:
    """Return the first href in a page that contains `substring` (case-sensitive), or null if none does."""
    return get(
        F.filter(extract_anchor_hrefs(html_col), lambda href: href.contains(substring)),
        0,
    )


def absolute_url(href_col: str, base_url_col: str) -> Column:
    """Resolve `href_col` against `base_url_col` per RFC 3986. Links that already have a scheme are not normalized."""
    link = f"ltrim({href_col})"
    target = _strip_query_and_fragment(link)
    base_target = _strip_query_and_fragment(base_url_col)
    base_dir = rf"""
        if({base_target} RLIKE r'^[^/]*//[^/]*\z', concat({base_target}, '/'),
           regexp_extract({base_target}, '(?s)^(.*/|{_SCHEME})?', 0))"""
    joined_url = f"""
        CASE WHEN startswith({link}, '//') THEN regexp_extract({base_url_col}, '^{_SCHEME}', 0)
             WHEN startswith({link}, '/') THEN regexp_extract({base_target}, '{_ORIGIN}', 0)
             ELSE {base_dir} END || {target}"""
    path = f"regexp_replace(url, '{_ORIGIN}', '')"
    normalized_url = f"if(contains(url, '/.'), regexp_extract(url, '{_ORIGIN}', 0) || {_remove_dot_segments(path)}, url)"
    # Transforming a one-element array binds the joined URL to a lambda variable, so it is evaluated only once.
    return expr(
        f"""
        CASE WHEN {link} RLIKE '^{_SCHEME}' THEN {link}
             WHEN startswith({link}, '?') THEN {base_target} || {link}
             WHEN {target} = '' THEN substring_index({base_url_col}, '#', 1) || {link}
             ELSE transform(array({joined_url}), url -> {normalized_url})[0] || substring({link}, length({target}) + 1) END"""
    )


def _strip_query_and_fragment(url: str) -> str:
    return f"substring_index(substring_index({url}, '#', 1), '?', 1)"


def _remove_dot_segments(path: str) -> str:
    """Build SQL to resolve '.' and '..' in a path. Segments keep their trailing slash; '..' never removes the root."""
    return f"""
        aggregate(
            regexp_extract_all({path}, '[^/]*/|[^/]+', 0),
            CAST(array() AS ARRAY<STRING>),
            (kept, segment) -> CASE
                WHEN segment NOT IN ('.', './', '..', '../') THEN concat(kept, array(segment))
                WHEN segment IN ('.', './') OR size(kept) = 0 OR kept = array('/') THEN kept
                ELSE slice(kept, 1, size(kept) - 1) END,
            kept -> array_join(kept, ''))"""
