"""Column expressions for parsing URLs and HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwarden.llm.frames import lower_ascii

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# An unclosed script, style or comment extends to the end of input, as in a browser. This also keeps matching linear.
_NON_VISIBLE_HTML_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w{1,10};"
_DECLARED_LANGUAGE_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)


def host_of(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def path_of(url: Column | str) -> Column:
    """Extract the path, excluding the query and fragment; empty if the URL is null or lacks ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def visible_text(html: Column | str) -> Column:
    """Replace each script, style, comment, tag and entity with a space. Null input yields an empty string."""
    return F.regexp_replace(F.coalesce(html, F.lit("")), _NON_VISIBLE_HTML_PATTERN, " ")


def declared_language(html: Column | str) -> Column:
    """Extract the ``html`` element's ``lang`` code, lowercased and without its region subtag; null if absent."""
    return F.nullif(
        F.lower(F.regexp_extract(html, _DECLARED_LANGUAGE_PATTERN, 1)), F.lit("")
    )
