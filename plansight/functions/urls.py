"""Portal URL expressions: tab URLs, comment page URLs and URL parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameter that numbers comment pages, and its suffix form.
COMMENT_PAGER = "neighbourCommentsPager.page"
_PAGE_SUFFIX = r"^(.*)&neighbourCommentsPager\.page=([1-9][0-9]*)$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def details_url(summary_url) -> Column:
    """Every 'summary' replaced by 'details' (case-sensitive)."""
    return F.replace(_c(summary_url), F.lit("summary"), F.lit("details"))


def comments_url(summary_url) -> Column:
    """Every 'summary' replaced by 'neighbourComments' (case-sensitive)."""
    return F.replace(_c(summary_url), F.lit("summary"), F.lit("neighbourComments"))


def comment_page_url(comments_base, page_no) -> Column:
    """URL of comment page ``page_no`` of an application's comments tab."""
    return F.concat(_c(comments_base), F.lit(f"&{COMMENT_PAGER}="), _c(page_no).cast("string"))


def comment_page_base(url) -> Column:
    """The comments-tab URL a comment page URL was built from, or NULL when
    the URL does not end in a page suffix with a canonical page number."""
    u = _c(url)
    return F.when(u.rlike(_PAGE_SUFFIX), F.regexp_extract(u, _PAGE_SUFFIX, 1))


def comment_page_no(url) -> Column:
    """Page number of a comment page URL (canonical digits only); NULL when
    it does not fit an int, as no walk reaches such a page."""
    u = _c(url)
    return F.when(u.rlike(_PAGE_SUFFIX), F.regexp_extract(u, _PAGE_SUFFIX, 2).try_cast("int"))


def query_param(url, name: str) -> Column:
    """Raw value of the first occurrence of query parameter ``name``; not decoded."""
    q = F.regexp_extract(_c(url), r"^[^?#]*\?([^#]*)", 1)
    pat = r"(?:^|&)" + name.replace(".", r"\.") + r"=([^&]*)"
    return F.when(q.rlike(pat), F.regexp_extract(q, pat, 1))


ABSOLUTE = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]"


def is_absolute(url) -> Column:
    """True for an absolute URL with a scheme and an authority."""
    return F.coalesce(_c(url).rlike(ABSOLUTE), F.lit(False))


def url_host(url) -> Column:
    """Host of an absolute URL, lower-cased; NULL when it has none."""
    pat = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?(\[[^\]]*\]|[^:/?#]*)"
    u = _c(url)
    h = F.regexp_extract(u, pat, 1)
    return F.when(u.rlike(pat) & (h != ""), F.lower(h))
