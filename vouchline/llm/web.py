"""Column expressions for parsing URLs and extracting text from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from vouchline.llm.columns import null_to_empty

URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for referral tracking.
TRACKING_PARAMETER = r"(?i)^(utm_\w+|ref|fbclid|gclid|msclkid)(=|\z)"
# Elements that cause a line break when rendered.
BLOCK_TAGS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre"
    "|section|table|td|th|title|tr|ul"
)
# Entities for reserved HTML characters and the non-breaking space. The ampersand must be last to avoid double decoding.
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}


def url_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing ASCII; empty if absent."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), URL_PARTS, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if the URL has no ``://``."""
    return F.regexp_extract(null_to_empty(url), URL_PARTS, 2)


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL so that equivalent URLs compare equal. Return null if it has no host.

    Removes the scheme, credentials, ``www.``, the host's trailing dot and ports 80 and 443; repeated and trailing
    slashes and index filenames; tracking parameters and the fragment. The remaining query parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(
        F.regexp_replace(url_path(url), "//+", "/"), r"/(index\.(html?|php))?\z", ""
    )
    params = F.split(F.regexp_extract(url, URL_PARTS, 3), "&")
    non_tracking_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER)
    )
    query = F.nullif(F.array_join(F.sort_array(non_tracking_params), "&"), F.lit(""))
    return F.when(url_host(url) != "", F.concat_ws("?", F.concat(host, path), query))


def extract_visible_text(html: Column | str) -> Column:
    """Extract text from HTML with one line per block element, stripping tags, comments, scripts and styles."""
    hidden_content = r"!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
    inline_tag = rf"(?!/?(?:{BLOCK_TAGS})\b)[/!a-z][^<>]*+>"
    block_html = F.regexp_replace(html, rf"(?is)<(?:{hidden_content}|{inline_tag})", "")
    text = F.array_join(
        F.array_remove(F.split(block_html, r"</?[a-zA-Z][^<>]*+>\s*+"), ""), "\n"
    )
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
