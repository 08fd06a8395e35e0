"""Test column expressions and CSV parsing against published examples and the standard library."""

import csv
import datetime as dt
import io
import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapledger.functions.folders import partition_values_to_date
from snapledger.functions.links import absolute_url, extract_anchor_hrefs
from snapledger.functions.text import coerce_serial_to_int, plain_form
from snapledger.sources.csv_bodies import read_rows
from snapledger.sources.events import job_events
from tests.support import by_hand
from tests.support.awkward import DECOY_LINKS, LINKS, EDGE_CASE_PARTITIONS
from tests.support.tables import assert_same_rows, make_df

# Each example is a whole batch of rows, because a Spark job per row would be slow.
hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)

# Examples from RFC 3986, section 5.4, with base URI http://a/b/c/d;p?q.
RFC_EXAMPLES = """
    g:h g:h   g http://a/b/c/g   ./g http://a/b/c/g   g/ http://a/b/c/g/   /g http://a/g   //g http://g
    ?y http://a/b/c/d;p?y   g?y http://a/b/c/g?y   #s http://a/b/c/d;p?q#s   g#s http://a/b/c/g#s
    g?y#s http://a/b/c/g?y#s   ;x http://a/b/c/;x   g;x http://a/b/c/g;x   g;x?y#s http://a/b/c/g;x?y#s
    . http://a/b/c/   ./ http://a/b/c/   .. http://a/b/   ../ http://a/b/   ../g http://a/b/g   ../.. http://a/
    ../../ http://a/   ../../g http://a/g   ../../../g http://a/g   ../../../../g http://a/g   /./g http://a/g
    /../g http://a/g   g. http://a/b/c/g.   .g http://a/b/c/.g   g.. http://a/b/c/g..   ..g http://a/b/c/..g
    ./../g http://a/b/g   ./g/. http://a/b/c/g/   g/./h http://a/b/c/g/h   g/../h http://a/b/c/h
    g;x=1/./y http://a/b/c/g;x=1/y   g;x=1/../y http://a/b/c/y   g?y/./x http://a/b/c/g?y/./x
    g?y/../x http://a/b/c/g?y/../x   g#s/./x http://a/b/c/g#s/./x   g#s/../x http://a/b/c/g#s/../x   http:g http:g
""".split()


def assert_expression_results(spark, schema, expression, cases):
    """Check an expression against test cases, each a tuple of input values followed by the expected result."""
    assert_same_rows(
        make_df(spark, schema, [case[:-1] for case in cases]).select("*", expression),
        cases,
    )


def test_parses_only_well_formed_valid_partition_dates(spark):
    invalid_partitions = [
        *EDGE_CASE_PARTITIONS,
        ("+202", "Jan", "01"),
        (" 202", "Jan", "01"),
        ("2024", "Jan", "1 "),
        ("2023", "Feb", "29"),
    ]
    cases = [
        ("2024", "Feb", "29", dt.date(2024, 2, 29)),
        ("0999", "Dec", "31", dt.date(999, 12, 31)),
    ]
    assert_expression_results(
        spark,
        "year string, month string, day string",
        partition_values_to_date(),
        cases + [(*row, None) for row in invalid_partitions],
    )


def test_coerce_serial_to_int(spark):
    valid_cases = {
        "0042": "42",
        "+42": "42",
        " 7 ": "7",
        "\x0b\f7\r\n": "7",
        "-0": "0",
        "-2147483648": "-2147483648",
    }
    invalid_cases = dict.fromkeys(
        ["", "A-12", "12.5", "1e3", "2147483648", "+ 1", "\x001", "\xa01", "٤", None]
    )
    assert_expression_results(
        spark,
        "serial string",
        coerce_serial_to_int("serial"),
        list((valid_cases | invalid_cases).items()),
    )


@hypothesis_settings
@given(
    st.lists(
        st.none() | st.text("aZ9 -_'\t\néÉéßİØǅДя한²\U0001f6e9", max_size=12),
        min_size=20,
    )
)
def test_text_normalization(spark, texts):
    def normalize_text(text):
        decomposed = unicodedata.normalize("NFD", text or "")
        unaccented = "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )
        return re.sub(r"[\W_]+", " ", unaccented.lower()).strip()

    assert_expression_results(
        spark,
        "text string",
        plain_form("text"),
        [(text, normalize_text(text)) for text in texts],
    )


def test_url_resolution_follows_rfc_3986(spark):
    cases = [
        (href, "http://a/b/c/d;p?q", url)
        for href, url in zip(RFC_EXAMPLES[::2], RFC_EXAMPLES[1::2])
    ]
    cases += [
        ("g", "http://a", "http://a/g"),
        ("g", "http://a?q=/x/", "http://a/g"),
        ("", "http://a/b?q#f", "http://a/b?q"),
        ("x//../g?#", "http://a/b/", "http://a/b/x/g?#"),
        ("//h/../%7e", "https://a/", "https://h/%7e"),
        ("HTTP://h/a/../b", "http://a/", "HTTP://h/a/../b"),
        (None, "http://a/", None),
    ]
    assert_expression_results(
        spark, "href string, base string", absolute_url("href", "base"), cases
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [
                    *LINKS,
                    *DECOY_LINKS,
                    "<!DOCTYPE html>",
                    "</a>",
                    "it's ",
                    '"',
                    "<br/>",
                    "<script/>",
                    "<?x?>",
                    "<a/href=x>",
                ]
                + [
                    "<a href='&lt;&eacute;&#x41;&period;&copy'>",
                    '<a href=a"b hreflang=x>',
                    '<a x="1"href="y">',
                ]
            ),
            max_size=8,
        ).map("".join),
        min_size=20,
    )
)
def test_href_extraction_matches_html_parser(spark, pages):
    assert_expression_results(
        spark,
        "html string",
        extract_anchor_hrefs("html"),
        [(page, by_hand.extract_hrefs(page)) for page in pages],
    )


def test_slash_in_unquoted_attribute_does_not_close_script_tag(spark):
    # Synthetic HTML pages.
    tags = [
        "<script src=/js/>",
        "<script src=/js/ />",
        "<script src='/js'/>",
        "<script defer/>",
        "<script / >",
    ]
    pages = [
        f"""{tag}write('<a href="no.csv">')</script><a href="a.csv">""" for tag in tags
    ]
    assert by_hand.extract_hrefs(pages[0]) == ["a.csv"]
    assert_expression_results(
        spark,
        "html string",
        extract_anchor_hrefs("html"),
        [(page, by_hand.extract_hrefs(page)) for page in pages],
    )


def test_href_extraction_handles_large_and_unterminated_html(spark):
    # Synthetic pages that would cause a stack overflow or quadratic runtime with backtracking regexes.
    link = '<a href="end.csv">'
    pages = {
        1: "<td x=1>" * 200_000 + link,
        2: "<a " + "x=1 " * 200_000 + 'href="end.csv">',
        3: link + "<a " * 200_000,
        4: link + "<!--" * 200_000 + link,
        5: link + "<script>" * 200_000 + link,
        6: link + '<a href="never closed.csv>' + "<p>" * 200_000,
    }
    hrefs_df = make_df(spark, "id int, html string", pages.items()).select(
        "id", extract_anchor_hrefs("html")
    )
    assert_same_rows(hrefs_df, [(page_id, ["end.csv"]) for page_id in pages])


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.lists(
                st.tuples(*[st.text('a é;,"\n\r\t\\#\x00', max_size=6)] * 2), max_size=4
            ),
            st.sampled_from(",;"),
            st.sampled_from(["utf-8", "utf-8-sig", "latin-1"]),
            st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ),
        min_size=10,
    )
)
def test_csv_bodies_round_trip(spark, file_specs):
    bodies, expected = [], []
    for file_id, (rows, delimiter, encoding, quoting) in enumerate(file_specs):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter, quoting=quoting).writerows(
            [(" B", "A"), *rows]
        )
        bodies.append((file_id, buffer.getvalue().encode(encoding)))
        expected += [(file_id, a, b, None, None, None) for b, a in rows]
    assert_same_rows(
        read_rows(
            make_df(spark, "id int, body binary", bodies), ["a", "b", "c"], empty="text"
        ),
        expected,
    )


def test_malformed_quoting_does_not_affect_other_fields(spark):
    # Synthetic CSV with deliberately malformed quoting.
    body = b'a;b\n5" disk;1\n"x"y;2\n;3\n"cut off;4'
    parsed_df = read_rows(make_df(spark, "body binary", [(body,)]), ["a", "b"]).select(
        "a", "b"
    )
    assert_same_rows(
        parsed_df, [('5" disk', "1"), ('"x"y', "2"), (None, "3"), ('"cut off', "4")]
    )


def test_large_quoted_field_is_not_truncated(spark):
    body = b'a\n"' + b'x""\n' * 300_000 + b'"'
    assert_same_rows(
        read_rows(make_df(spark, "body binary", [(body,)]), ["a"]).selectExpr(
            "length(a)"
        ),
        [(900_000,)],
    )


@pytest.mark.parametrize(
    "after, kept", [("", 1), (" \n", 1), ("x", 0), ("]", 0), (", {}", 0), ("}", 0)]
)
def test_rejects_event_payload_with_trailing_non_whitespace(spark, after, kept):
    raw_events_df = make_df(
        spark,
        "job_events",
        [(1, dt.datetime(2024, 1, 1), '{"source": "aws.glue"}' + after)],
    )
    assert job_events(raw_events_df).count() == kept
