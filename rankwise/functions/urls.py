"""URL normalisation as native Column expressions.

Scoring compares result URLs with homepages and listing pages by plain string
rules rather than URL parsing: scraped URLs often lack a scheme, which URL
parsers reject. Case, ports, query strings and fragments are kept, and there
is no public-suffix logic (``shop.co.uk`` has the domain ``co.uk``).

Each rule is one anchored regular-expression replacement, so an expression
never repeats its input and generated code stays small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything through the first '://'.
_THROUGH_SCHEME = r"(?s)^.*?://"
# One '/' at the very end of the text.
_TRAILING_SLASH = r"/\z"
# One leading lower-case 'www.'.
_LEADING_WWW = r"^www\."
# The first dot-separated label and its dot.
_FIRST_LABEL = r"^[^.]*\."


def strip_scheme(url: Column) -> Column:
    """Trimmed URL after its first '://' (``url_scrubhttp``)."""
    return F.regexp_replace(F.trim(url), _THROUGH_SCHEME, "")


def strip_last_slash(url: Column) -> Column:
    """Trimmed URL minus one trailing '/' (``url_scrublastslash``)."""
    return F.regexp_replace(F.trim(url), _TRAILING_SLASH, "")


def canonical_url(url: Column) -> Column:
    """Trim, drop one trailing '/', drop through the first '://', drop a leading 'www.'."""
    return F.regexp_replace(F.regexp_replace(strip_last_slash(url), _THROUGH_SCHEME, ""), _LEADING_WWW, "")


def canonical_homepage(web: Column) -> Column:
    """Trim, drop through the first '://', drop one trailing '/', drop a leading 'www.'."""
    return F.regexp_replace(F.regexp_replace(strip_scheme(web), _TRAILING_SLASH, ""), _LEADING_WWW, "")


def url_host(without_scheme: Column) -> Column:
    """Text before the first '/' (all of it when there is none)."""
    return F.substring_index(without_scheme, "/", 1)


def host_domain(host: Column) -> Column:
    """The host minus its first dot-separated label when it holds two or more dots."""
    return F.when(host.like("%.%.%"), F.regexp_replace(host, _FIRST_LABEL, "")).otherwise(host)


def url_domain(url: Column) -> Column:
    """Registrable-looking domain of a raw URL."""
    return host_domain(url_host(strip_scheme(url)))
