"""The search walk and the comment walk on made-up snapshots, checked
against short sequential models of the portal walks."""

import html as htmllib
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plansight import schemas
from plansight.operators import comments as C
from plansight.operators import search as S

APP = "https://p.example/online-applications/applicationDetails.do?activeTab=summary&keyVal=K{}"
TS = datetime(2024, 1, 1)


def comment_page(texts):
    """Made-up comments page: None stands for a comment without a text element."""
    parts = []
    for t in texts:
        body = "" if t is None else f'<div class="comment-text"><p>{htmllib.escape(t)}</p></div>'
        parts.append(f'<div class="comment"><span class="consultationAddress">1 Mill Ln</span>{body}</div>')
    return "<html><body>" + "".join(parts) + "</body></html>"


def snapshots(spark, rows):
    return spark.createDataFrame(rows, schemas.PAGE_SNAPSHOTS)


def comment_rows(key, pages, start_id=0):
    """pages: {page_no: [(error, texts or None), ...attempts]}"""
    out, sid = [], start_id
    base = APP.format(key).replace("summary", "neighbourComments")
    for page_no, attempts in pages.items():
        for attempt, (error, texts) in enumerate(attempts, start=1):
            sid += 1
            html = None if texts is None else comment_page(texts)
            out.append((sid, "comments", "c", f"{base}&neighbourCommentsPager.page={page_no}", attempt,
                        None, None, TS, TS, html, error))
    return out, sid


def sequential_walk(pages):
    """Accepted texts of one request, as the portal walk accepts them."""
    seen, accepted, n = set(), [], 1
    while n in pages:
        usable = [a for a in pages[n] if a[0] is None or "429" not in a[0]]
        if not usable:
            break
        error, texts = usable[0]
        if error is not None or texts is None or not texts:
            break
        new = []
        for t in texts:
            t = "None" if t is None else t
            if t not in seen:
                seen.add(t)
                new.append(t)
        if not new:
            break
        accepted += new
        n += 1
    return accepted


def run_walk(spark, requests_pages):
    rows, sid, reqs = [], 0, []
    for key, pages in requests_pages.items():
        r, sid = comment_rows(key, pages, sid)
        rows += r
        reqs.append(("c", f"A{key}", APP.format(key)))
    req_df = spark.createDataFrame(reqs, schemas.COMMENT_REQUESTS)
    walk = C.CommentWalk(req_df, snapshots(spark, rows) if rows else spark.createDataFrame([], schemas.PAGE_SNAPSHOTS))
    got = {}
    for r in walk.application_comments().collect():
        got.setdefault(r["app_id"], []).append((int(r["comment_id"].rsplit("_", 1)[1]), r["comment_text"]))
    return {k: [t for _, t in sorted(v)] for k, v in got.items()}, walk


TABLE = [
    ({1: [(None, ["a", "b"])], 2: [(None, ["b", "c"])], 3: [(None, [])]}, ["a", "b", "c"]),
    ({1: [(None, ["a", "b"])], 2: [(None, ["b", "a"])], 3: [(None, ["c"])]}, ["a", "b"]),
    ({1: [(None, ["a"])], 2: [(None, [])], 3: [(None, ["b"])]}, ["a"]),
    ({1: [(None, ["a"])], 2: [("HTTP 429 Too Many Requests", None), (None, ["b"])], 3: [(None, [])]}, ["a", "b"]),
    ({1: [(None, ["a"])], 2: [("timeout", None), (None, ["b"])], 3: [(None, ["c"])]}, ["a"]),
    ({1: [(None, ["a", "A", "a"])]}, ["a", "A"]),
    ({1: [(None, [None, None, ""])]}, ["None", ""]),
    ({1: [(None, [])], 2: [(None, ["a"])]}, []),
]


def test_comment_walk_cases(spark):
    got, walk = run_walk(spark, {i: pages for i, (pages, _) in enumerate(TABLE)})
    for i, (_, want) in enumerate(TABLE):
        assert got.get(f"A{i}", []) == want, i
    counts = {r["app_id"]: r["n_comments"] for r in walk.counts().collect()}
    assert counts == {f"A{i}": len(want) for i, (_, want) in enumerate(TABLE)}


def test_resume_points(spark):
    _, walk = run_walk(spark, {i: pages for i, (pages, _) in enumerate(TABLE)})
    got = {r["app_id"]: (r["stop_page"], r["reason"], r["accepted"]) for r in walk.resume_points().collect()}
    assert got["A0"] == (3, "empty", 3)
    assert got["A1"] == (2, "no_new", 2)
    assert got["A4"] == (2, "error", 1)
    assert got["A5"] == (2, "missing", 2)
    assert got["A7"] == (1, "empty", 0)


texts = st.lists(st.sampled_from(["a", "b", "A", "c", None, ""]), max_size=4)
attempt = st.one_of(
    st.tuples(st.just(None), texts),
    st.tuples(st.sampled_from(["HTTP 429 Too Many Requests", "timeout"]), st.none()),
)
request = st.dictionaries(st.integers(1, 5), st.lists(attempt, min_size=1, max_size=3), max_size=5)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(request, min_size=1, max_size=6))
def test_comment_walk_matches_sequential_model(spark, reqs):
    got, _ = run_walk(spark, dict(enumerate(reqs)))
    for i, pages in enumerate(reqs):
        assert got.get(f"A{i}", []) == sequential_walk(pages), pages


def search_page(links, has_next, disabled=False):
    a = "".join(f'<a class="summaryLink" href="/app?k={k}">x</a>' for k in links)
    nxt = f'<a class="next{" disabled" if disabled else ""}">Next</a>' if has_next or disabled else ""
    return f"<html><body>{a}{nxt}</body></html>"


def test_search_walk_cutoff_and_numbering(spark):
    url = "https://p.example/online-applications/simpleSearchResults.do?action=firstPage"
    rows = [
        # search 1: next, disabled next, next -> pages 1 and 2 kept
        (1, "search", "c", url, 1, 1, 1, TS, TS, search_page([1, 2], True), None),
        (2, "search", "c", url, 1, 1, 2, TS, TS, search_page([3], False, disabled=True), None),
        (3, "search", "c", url, 1, 1, 3, TS, TS, search_page([4], True), None),
        # search 2: a gap after page 1
        (4, "search", "c", url, 1, 2, 1, TS, TS, search_page([5], True), None),
        (5, "search", "c", url, 1, 2, 3, TS, TS, search_page([6], False), None),
        # search 3: NULL html on page 2 is kept and stops the walk
        (6, "search", "c", url, 1, 3, 1, TS, TS, search_page([7], True), None),
        (7, "search", "c", url, 1, 3, 2, TS, TS, None, "timeout"),
        (8, "search", "c", url, 1, 3, 3, TS, TS, search_page([8], False), None),
        (8, "search", "c", url, 1, 3, 3, TS, TS, search_page([8], False), None),
    ]
    snaps = snapshots(spark, rows)
    councils = spark.createDataFrame([("c", "https://p.example", 0)], schemas.COUNCILS)
    searches = spark.createDataFrame([(1, " C ", "E1 1AA"), (2, "c", None), (3, "c\t", None), (4, "x", None)],
                                     schemas.SEARCHES)
    kept = {(r["search_id"], r["page_no"]) for r in S.search_page_cutoff(S.search_pages(snaps)).collect()}
    assert kept == {(1, 1), (1, 2), (2, 1), (3, 1), (3, 2)}
    links = sorted((r["search_id"], r["url_pos"], r["url"]) for r in S.postcode_search(searches, councils, snaps).collect())
    assert links == [
        (1, 1, "https://p.example/app?k=1"), (1, 2, "https://p.example/app?k=2"), (1, 3, "https://p.example/app?k=3"),
        (2, 1, "https://p.example/app?k=5"), (3, 1, "https://p.example/app?k=7"),
    ]
