"""Finding which document of a corpus a page shows, so that what is known of documents can label pages."""

from __future__ import annotations

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    from_json,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from trapline.functions.expressions import with_columns, named
from trapline.operators.joins import lookup_join
from trapline.session import materialize

# Equal texts are one document here, and a page is known by all that it has.
TEXT_KEY_EXPR = "xxhash64(text) AS text_key"
PAGE_KEY_EXPR = "xxhash64(page_id, url, html) AS page_key"

TAG_PATTERN = "<[^<>]*+>"
CHAR_REF_PATTERN = r"^&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|\w+);"

# HTML's named references, the short and common ones first, and the numbers that it reads as Windows-1252.
HTML_ENTITIES = {
    name[:-1]: html5[name] for name in sorted(html5, key=len) if name.endswith(";")
}
HTML_ENTITIES |= {str(code): unescape(f"&#{code};") for code in range(128, 160)}


def decoded(text: Column) -> Column:
    """The text with all its named and numbered character references decoded, by built-in functions alone."""
    characters = from_json(lit(json.dumps(HTML_ENTITIES)), "map<string,string>")

    def from_ampersand(piece: Column) -> Column:
        name = regexp_extract(piece, CHAR_REF_PATTERN, 1)
        digits = when(lower(name).startswith("#x"), conv(substring(name, 3, 6), 16, 10))
        code = digits.otherwise(substring(name, 2, 7)).try_cast("int")
        character = (
            when(name == "", None)
            .when(~name.startswith("#"), try_element_at(characters, name))
            .when(
                code.between(128, 159), try_element_at(characters, code.cast("string"))
            )
            .when(
                code.between(0xD800, 0xDFFF) | ~code.between(1, 0x10FFFF),
                "\N{REPLACEMENT CHARACTER}",
            )
            .otherwise(decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32"))
        )
        return coalesce(concat(character, substr(piece, length(name) + 3)), piece)

    pieces = transform(split(text, "(?=&)"), from_ampersand)
    return when(text.contains("&"), concat_ws("", pieces)).otherwise(text)


def _with_passage_key(passages: DataFrame) -> DataFrame:
    """In place of each ``passage`` that is not blank, its ``size`` and a ``passage_key`` that ignores spacing."""
    bare = with_columns(passages, passage=r"btrim(replace(passage, ' ', ''), '\t\r\n')")
    return with_columns(
        bare, passage_key="unhex(md5(passage))", size="octet_length(passage)"
    ).drop("passage")


def match_pages_to_documents(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """The ``page_key`` and ``text_key`` of each of the pages (``page_id``, ``url``, ``html``) that shows a document.

    A line of any length identifies a document if no other text has it. A page shows a document if half of what
    identifies that stands between its tags; of several, the one of which it has the most, then the greater key. Null
    and empty pages and texts match nothing, texts of any length are read whole, repeated rows count once, other columns
    are ignored, and no rows give no rows. Only hashes are shuffled.
    """
    texts = documents.selectExpr(TEXT_KEY_EXPR, "text")
    lines = _with_passage_key(
        texts.selectExpr("text_key", r"explode_outer(split(text, '\n')) AS passage")
    )
    owners = lines.groupBy("passage_key", "size").agg(
        *named(text_key="min(text_key)", other="max(text_key)")
    )
    identifying = materialize(owners.filter("text_key = other").drop("other")).filter(
        "size > 0"
    )
    sizes = materialize(identifying.groupBy("text_key").agg(*named(whole="sum(size)")))

    runs = pages.selectExpr(PAGE_KEY_EXPR, "html").selectExpr(
        "page_key", f"explode_outer(split(html, '{TAG_PATTERN}')) AS passage"
    )
    runs = materialize(
        _with_passage_key(
            with_columns(runs.filter("passage != ''"), passage=decoded(col("passage")))
        ).drop("size")
    )
    matched = lookup_join(runs, identifying, "passage_key").distinct()
    shown = materialize(
        matched.groupBy("page_key", "text_key").agg(*named(shown="sum(size)"))
    )
    enough = lookup_join(shown, sizes, "text_key").filter("2 * shown >= whole")
    return materialize(
        enough.groupBy("page_key").agg(
            *named(text_key="max(struct(shown, text_key)).text_key")
        )
    )
