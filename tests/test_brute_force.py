"""Jobs compared with plain sequential Python over the real test tables:
the HTML parse against regular-expression extraction, and the search walk,
application records and comment walk against loops that follow the portal
page by page."""

import html as htmllib
import os
import re
from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest

from plansight.functions import html as H
from plansight.plans import applications, comments, search


def table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def visible(s):
    s = re.sub(r"(?is)<br\s*/?>", "\n", s)
    s = re.sub(r"(?is)<script.*?</script>|<style.*?</style>", "", s)
    return htmllib.unescape(re.sub(r"(?s)<[^>]*>", "", s)).replace("\xa0", " ")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_dir):
    """The regular tables, then the small copy with NULLs, repeats and odd keys."""
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def snaps(sf001):
    rows = {r["snapshot_id"]: r for r in table(sf001, "page_snapshots")}
    return list(rows.values())


def test_table_parse_matches_regex_extraction(snaps):
    for r in snaps:
        if r["page_kind"] not in ("summary", "details") or r["html"] is None:
            continue
        want = {}
        for th, td in re.findall(r"(?s)<th[^>]*>(.*?)</th>\s*<td[^>]*>(.*?)</td>", r["html"]):
            want.setdefault(" ".join(visible(th).split()), visible(td).strip() or None)
        assert H.table_values(r["html"]) == want, r["snapshot_id"]


def test_comment_parse_matches_regex_extraction(snaps):
    for r in snaps:
        if r["page_kind"] != "comments" or r["html"] is None:
            continue
        want = []
        for b in re.split(r'<div class="comment">', r["html"])[1:]:
            def field(cls):
                m = re.search(r'(?s)<(\w+) class="' + cls + r'">(.*?)</\1>', b)
                return None if not m else visible(m.group(2)).strip()
            m = re.search(r"(?s)<h3>(.*?)</h3>", b)
            date = visible(m.group(1)).strip() if m and "Comment submitted date:" in visible(m.group(1)) else None
            want.append((field("comment-text"), field("consultationAddress"), field("consultationStance"), date))
        assert H.comments(r["html"]) == want, r["snapshot_id"]


def test_search_parse_matches_regex_extraction(snaps):
    for r in snaps:
        if r["page_kind"] != "search" or r["html"] is None:
            continue
        body = re.sub(r"(?is)<script.*?</script>", "", r["html"])
        links = [urljoin(r["url"], htmllib.unescape(m))
                 for m in re.findall(r'<a class="(?:[^"]* )?summaryLink(?: [^"]*)?" href="([^"]*)"', body)]
        has_next = False
        for attrs, txt in re.findall(r"(?s)<a([^>]*)>(.*?)</a>", body):
            label = re.search(r'aria-label="([^"]*)"', attrs)
            text = " ".join(visible(txt).split())
            if (label and "Next" in htmllib.unescape(label.group(1))) or text == "Next":
                cls = re.search(r'class="([^"]*)"', attrs)
                has_next = "disabled" not in (cls.group(1) if cls else "").lower()
                break
        assert H.search_page(r["url"], r["html"]) == (links, has_next), r["snapshot_id"]


def registry(root):
    first = {}
    for r in sorted(table(root, "councils"), key=lambda r: r["row_pos"]):
        if r["council"] is not None:
            first.setdefault(r["council"], r["url"])
    return first


def walk_searches(root, snaps):
    reg = registry(root)
    pages = {}
    for r in sorted(snaps, key=lambda r: (r["attempt"], r["snapshot_id"])):
        if r["page_kind"] == "search" and r["search_id"] is not None and r["page_no"] is not None:
            pages.setdefault((r["search_id"], r["page_no"]), r)
    out = []
    for s in table(root, "searches"):
        name = s["council"].lower().strip() if s["council"] is not None else None
        if name not in reg:
            continue
        pos, p = 0, 1
        while (s["search_id"], p) in pages:
            page = pages[(s["search_id"], p)]
            links, has_next = H.search_page(page["url"], page["html"]) if page["html"] is not None else ([], False)
            for u in links:
                pos += 1
                out.append((s["search_id"], pos, name, p, u))
            if not has_next:
                break
            p += 1
    return out


def test_postcode_search_matches_page_loop(spark, sf001, snaps):
    got = sorted(tuple(r) for r in search.postcode_links(spark, sf001).collect())
    assert got == sorted(walk_searches(sf001, snaps))


def record_for(url, snaps_by_url):
    fields = (None,) * 9
    for r in snaps_by_url.get(("summary", url), []):
        if 1 <= r["attempt"] <= 3 and r["html"] is not None:
            v = H.table_values(r["html"])
            if v.get("Reference") is not None:
                d = [x for x in snaps_by_url.get(("details", url.replace("summary", "details")), []) if x["attempt"] == 1]
                dv = H.table_values(d[0]["html"]) if d and d[0]["html"] is not None else {}
                labels = ["Reference", "Application Validated", "Address", "Proposal", "Decision",
                          "Decision Issued Date"]
                fields = tuple(v.get(x) for x in labels) + tuple(
                    dv.get(x) for x in ("Application Type", "Actual Decision Level", "Expected Decision Level"))
                break
    return fields


def test_application_records_match_attempt_loop(spark, sf001, snaps):
    by_url = {}
    for r in sorted(snaps, key=lambda r: (r["attempt"], r["snapshot_id"])):
        by_url.setdefault((r["page_kind"], r["url"]), []).append(r)
    want = sorted(
        (r["list_id"], r["url_pos"], r["url"]) + (record_for(r["url"], by_url) if r["url"] is not None else (None,) * 9)
        for r in table(sf001, "url_lists")
    )
    got = sorted(tuple(r) for r in applications.application_records(spark, sf001).collect())
    assert got == want


def comment_walk(req, pages):
    base = req["application_url"].replace("summary", "neighbourComments")
    seen, out, n = set(), [], 1
    while True:
        attempts = [r for r in pages.get(f"{base}&neighbourCommentsPager.page={n}", [])
                    if r["error"] is None or "429" not in r["error"]]
        if not attempts:
            break
        page = attempts[0]
        if page["error"] is not None or page["html"] is None:
            break
        found = H.comments(page["html"])
        if not found:
            break
        new = 0
        for text, address, stance, date in found:
            text = "None" if text is None else text
            if text in seen:
                continue
            seen.add(text)
            new += 1
            out.append((req["council"], f"{req['app_id']}_{len(out) + 1}", req["app_id"],
                        "None" if address is None else address,
                        "None" if stance is None else stance.strip("()"),
                        "None" if date is None else date.replace("Comment submitted date:", "").strip(),
                        text))
        if not new:
            break
        n += 1
    return out


def test_application_comments_match_page_loop(spark, sf001, snaps):
    pages = {}
    for r in sorted(snaps, key=lambda r: (r["attempt"], r["snapshot_id"])):
        if r["page_kind"] == "comments":
            pages.setdefault(r["url"], []).append(r)
    reqs = {(r["council"], r["app_id"], r["application_url"]): r for r in table(sf001, "comment_requests")}
    want = sorted(row for req in reqs.values() for row in comment_walk(req, pages))
    got = sorted(tuple(r) for r in comments.application_comments(spark, sf001).collect())
    assert got == want


def comment_walk_outcome(req, pages):
    """(accepted count, stop page, reason) of one request's walk."""
    base = req["application_url"].replace("summary", "neighbourComments")
    seen, n, accepted = set(), 1, 0
    while True:
        attempts = [r for r in pages.get(f"{base}&neighbourCommentsPager.page={n}", [])
                    if r["error"] is None or "429" not in r["error"]]
        if not attempts:
            return accepted, n, "missing"
        page = attempts[0]
        if page["error"] is not None or page["html"] is None:
            return accepted, n, "error"
        found = H.comments(page["html"])
        if not found:
            return accepted, n, "empty"
        new = 0
        for text, *_ in found:
            text = "None" if text is None else text
            if text not in seen:
                seen.add(text)
                new += 1
        if not new:
            return accepted, n, "no_new"
        accepted += new
        n += 1


def test_comment_counts_and_resume_points_match_page_loop(spark, sf001, snaps):
    pages = {}
    for r in sorted(snaps, key=lambda r: (r["attempt"], r["snapshot_id"])):
        if r["page_kind"] == "comments":
            pages.setdefault(r["url"], []).append(r)
    reqs = {(r["council"], r["app_id"], r["application_url"]): r for r in table(sf001, "comment_requests")}
    outcomes = {k: comment_walk_outcome(r, pages) for k, r in reqs.items()}
    got = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in comments.comment_crawl_resume(spark, sf001).collect()}
    assert got == {k: (stop, reason, acc) for k, (acc, stop, reason) in outcomes.items()}
    counts = {(r[0], r[1], r[2]): r[3] for r in comments.comment_count(spark, sf001).collect()}
    assert counts == {k: acc for k, (acc, _, _) in outcomes.items()}


def first_attempts(snaps, max_retries=3):
    won = {}
    for r in sorted(snaps, key=lambda r: (r["attempt"], r["snapshot_id"])):
        if r["page_kind"] != "summary" or r["url"] in won or not 1 <= r["attempt"] <= max_retries:
            continue
        if r["html"] is not None and H.table_values(r["html"]).get("Reference") is not None:
            won[r["url"]] = (r["attempt"], r["snapshot_id"])
    return won


def test_first_attempts_and_histogram_match_loop(spark, sf001, snaps):
    won = first_attempts(snaps)
    got = {r["url"]: (r["attempt"], r["snapshot_id"]) for r in applications.first_successful_attempt(spark, sf001).collect()}
    assert got == won
    urls = {r["url"] for r in snaps if r["page_kind"] == "summary"}
    hist = {}
    for u in urls:
        key = str(won[u][0]) if u in won else "none"
        hist[key] = hist.get(key, 0) + 1
    assert {r["outcome"]: r["urls"] for r in applications.attempts_histogram(spark, sf001).collect()} == hist


def test_search_link_counts_and_resume_match_page_loop(spark, sf001, snaps):
    reg = registry(sf001)
    pages = {}
    for r in sorted(snaps, key=lambda r: (r["attempt"], r["snapshot_id"])):
        if r["page_kind"] == "search" and r["search_id"] is not None and r["page_no"] is not None:
            pages.setdefault((r["search_id"], r["page_no"]), r)
    counts, resume = {}, {}
    for s in table(sf001, "searches"):
        name = s["council"].lower().strip() if s["council"] is not None else None
        if name not in reg:
            continue
        sid, p, total = s["search_id"], 1, 0
        if (sid, 1) not in pages:
            resume[sid] = 1
            continue
        while True:
            page = pages[(sid, p)]
            links, has_next = H.search_page(page["url"], page["html"]) if page["html"] is not None else ([], False)
            total += len(links)
            counts[(sid, p)] = (len(links), total)
            if page["html"] is None:
                resume[sid] = p
                break
            if not has_next:
                break
            if (sid, p + 1) not in pages:
                resume[sid] = p + 1
                break
            p += 1
    got = {(r[0], r[1]): (r[2], r[3]) for r in search.search_link_count(spark, sf001).collect()}
    assert got == counts
    assert {r[0]: r[1] for r in search.search_walk_resume(spark, sf001).collect()} == resume


def test_search_page_jobs(spark, sf001, snaps):
    pages = [r for r in snaps if r["page_kind"] == "search"]
    parsed = {r["snapshot_id"]: H.search_page(r["url"], r["html"]) if r["html"] is not None else ([], False) for r in pages}
    assert sorted(map(tuple, search.search_link_extract(spark, sf001).collect()), key=str) == sorted(
        ((r["snapshot_id"], r["search_id"], r["page_no"], i + 1, url) for r in pages for i, url in enumerate(parsed[r["snapshot_id"]][0])), key=str)
    assert sorted(map(tuple, search.next_page_detect(spark, sf001).collect()), key=str) == sorted(
        ((r["snapshot_id"], r["search_id"], r["page_no"], parsed[r["snapshot_id"]][1]) for r in pages), key=str)


def test_first_links_and_repeated_links(spark, sf001, snaps):
    links = walk_searches(sf001, snaps)
    assert sorted(map(tuple, search.first_n_urls(spark, sf001).collect())) == sorted((s, pos, url) for s, pos, _, _, url in links if pos <= 5)
    found = {}
    for s, _, _, _, url in links:
        found.setdefault(url, []).append(s)
    assert {tuple(r) for r in search.duplicate_application_links(spark, sf001).collect()} == {
        (url, len(ids), len(set(ids))) for url, ids in found.items() if len(ids) > 1}


SUMMARY = ["Reference", "Application Validated", "Address", "Proposal", "Decision", "Decision Issued Date"]
DETAILS = ["Application Type", "Actual Decision Level", "Expected Decision Level"]


def test_table_page_jobs(spark, sf001, snaps):
    values = {r["snapshot_id"]: H.table_values(r["html"]) if r["html"] is not None else None for r in snaps if r["page_kind"] in ("summary", "details")}
    assert {tuple(r) for r in applications.table_value_extract(spark, sf001).collect()} == {
        (i, label, v.get(label)) for i, v in values.items() if v is not None for label in SUMMARY + DETAILS}
    for kind, labels, job in (("summary", SUMMARY, applications.summary_fields), ("details", DETAILS, applications.details_fields)):
        got = job(spark, sf001).collect()
        assert sorted(map(tuple, got), key=str) == sorted(((r["snapshot_id"], r["url"], r["attempt"], *[
            (values[r["snapshot_id"]] or {}).get(label) for label in labels]) for r in snaps if r["page_kind"] == kind), key=str)


def test_summary_details_join(spark, sf001, snaps):
    by_url = {}
    for r in sorted(snaps, key=lambda r: (r["attempt"], r["snapshot_id"])):
        by_url.setdefault((r["page_kind"], r["url"]), []).append(r)
    want = {(url, *record_for(url, by_url)) for kind, url in by_url if kind == "summary"}
    assert {tuple(r) for r in applications.summary_details_join(spark, sf001).collect()} == {r for r in want if r[1] is not None}


def test_comment_page_jobs(spark, sf001, snaps):
    raw = [(r, i + 1, c) for r in snaps if r["page_kind"] == "comments" and r["html"] is not None for i, c in enumerate(H.comments(r["html"]))]
    assert {tuple(r) for r in comments.comment_extract(spark, sf001).collect()} == {
        (r["snapshot_id"], r["url"], r["attempt"], pos, *c) for r, pos, c in raw}
    none = lambda value, clean=lambda x: x: "None" if value is None else clean(value)
    assert {tuple(r) for r in comments.comment_field_clean(spark, sf001).collect()} == {
        (r["snapshot_id"], pos, none(text), none(address), none(stance, lambda x: x.strip("()")),
         none(date, lambda x: x.replace("Comment submitted date:", "").strip())) for r, pos, (text, address, stance, date) in raw}


def test_comment_walk_jobs(spark, sf001, snaps):
    usable = {}
    for r in sorted(snaps, key=lambda r: (r["attempt"], r["snapshot_id"])):
        if r["page_kind"] == "comments" and (r["error"] is None or "429" not in r["error"]):
            usable.setdefault(r["url"], r)
    paged = {}
    for url, r in usable.items():
        base, _, number = url.rpartition("&neighbourCommentsPager.page=")
        if re.fullmatch("[1-9][0-9]*", number):
            paged.setdefault(base, {})[int(number)] = None if r["error"] is not None or r["html"] is None else H.comments(r["html"])
    firsts, cut, ids = [], [], []
    for council, app, url in {(r["council"], r["app_id"], r["application_url"]) for r in table(sf001, "comment_requests")}:
        pages, seen, n, reading = paged.get(url.replace("summary", "neighbourComments"), {}), set(), 0, True
        for page in sorted(pages):
            new = []
            for pos, (text, *_) in enumerate(pages[page] or [], 1):
                text = "None" if text is None else text
                if text not in seen:
                    seen.add(text)
                    new.append((council, app, page, pos, text))
            firsts += new
            reading = reading and bool(new) and (page == 1 or page - 1 in pages)
            if reading:
                cut.append((council, app, url, page, len(new)))
                ids += [(*row[:4], f"{app}_{n + i}") for i, row in enumerate(new, 1)]
                n += len(new)
    assert sorted(map(tuple, comments.comment_dedup(spark, sf001).collect())) == sorted(firsts)
    assert sorted(map(tuple, comments.comment_page_cutoff(spark, sf001).collect())) == sorted(cut)
    assert sorted(map(tuple, comments.comment_id_assign(spark, sf001).collect())) == sorted(ids)


def test_page_source_is_not_shuffled(spark, sf001):
    """No exchange of the scan and of the records carries the page source."""
    from plansight.operators import applications as A
    from plansight.plans import crawl
    from plansight.sources.tables import Tables
    tables = Tables(spark, sf001)
    for df in (crawl.page_snapshot_scan(spark, sf001), A.application_records(tables.url_lists, A.pages_of(tables.page_snapshots, tables.url_lists))):
        plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        exchanges = re.findall(r"(?m)^\(\d+\) (?:Exchange|BroadcastExchange)\nInput \[\d+\]: \[(.*)\]$", plan)
        assert exchanges and not any("html#" in columns for columns in exchanges)
