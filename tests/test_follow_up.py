"""Registry files, record refreshes and reports compared with plain Python."""

import math
import os
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
import regex
from pyspark.sql import functions as F

from plansight.functions import dates
from plansight.operators import applications as A
from plansight.plans import addresses, applications, comments
from plansight.sources.tables import Tables, read_registry_csv


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_registry_keeps_file_order_and_values(spark, tmp_path):
    path = tmp_path / "registry.csv"
    path.write_bytes(b'council,url\r\nLeeds ,http://a\r\nLeeds ,\r\n"Hull, ""East""\nside",http://b\r\n,http://c\r\n')
    assert [tuple(r) for r in read_registry_csv(spark, str(path)).orderBy("row_pos").collect()] == [
        ("Leeds ", "http://a", 0), ("Leeds ", None, 1), ('Hull, "East"\nside', "http://b", 2), (None, "http://c", 3)]


def test_refreshed_records_equal_records_of_all_pages(spark, root):
    pages = Tables(spark, root).page_snapshots
    early = F.coalesce(F.crc32(F.col("snapshot_id").cast("string").cast("binary")) % 3 > 0, F.lit(False))
    store = {r["url"]: r for r in A.application_table(pages.where(early)).collect()}
    got = A.refresh_records(A.application_table(pages.where(early)), pages, pages.where(~early)).collect()
    want = {r["url"]: r for r in A.application_table(pages).collect()}
    assert {r["url"]: tuple(r)[:-1] for r in got} == {u: tuple(r) for u, r in want.items()} and len(got) == len(want)
    assert {r["url"]: r["change"] for r in got} == {
        u: "new" if u not in store else "same" if store[u] == r else "changed" for u, r in want.items()}


def test_backlog_and_planning_report(spark, root):
    rows = applications.enriched_applications(spark, root).withColumns(
        {"start": dates.parse_portal_date("date_validated"), "end": dates.parse_portal_date("decision_date")}).collect()
    months, once = defaultdict(list), {(r["council"], r["url"]): r for r in rows}
    for r in once.values():
        if r["start"] and (r["end"] or r["decision"] is None and r["decision_date"] is None):
            months[r["council"]].append([d and d.year * 12 + d.month - 1 for d in (r["start"], r["end"])])
    want = {}
    for council, spans in months.items():
        seen = [m for span in spans for m in span if m]
        for m in range(min(seen), max(seen) + 1):
            want[council, datetime(m // 12, m % 12 + 1, 1).date()] = (
                sum(s == m for s, _ in spans), sum(e == m for _, e in spans), sum(s <= m and (e is None or e > m) for s, e in spans))
    assert {(r[0], r[1]): tuple(r)[2:] for r in applications.application_backlog(spark, root).collect()} == want

    report, postcodes = Counter(), defaultdict(Counter)
    for r in rows:
        if r["url_pos"] <= 5:
            report[r["council"], "total", None] += 1
            report[r["council"], "with_postcode", None] += r["postcode"] is not None
            if r["decision"] is not None:
                report[r["council"], "decision", r["decision"]] += 1
            if r["postcode"] is not None:
                postcodes[r["council"]][r["postcode"]] += 1
    for council, counts in postcodes.items():
        for postcode, n in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:5]:
            report[council, "top_postcode", postcode] = n
    assert {tuple(r)[:3]: r[3] for r in applications.planning_report(spark, root).collect()} == dict(report)


def test_comment_reports(spark, root):
    accepted = comments.application_comments(spark, root).collect()
    words, totals = {"Objects": Counter(), "Supports": Counter()}, Counter()
    for r in accepted:
        stance = r["stance"].strip()
        if stance in words and r["comment_text"] not in ("None", ""):
            totals[stance] += 1
            words[stance].update({w.lower() for w in regex.findall(r"\p{L}+", r["comment_text"])})
    odds = lambda stance, w: math.log((words[stance][w] + 0.5) / (totals[stance] - words[stance][w] + 0.5))
    got = {r["word"]: r for r in comments.stance_terms(spark, root).collect()}
    assert set(got) == set(words["Objects"]) | set(words["Supports"])
    for w, r in got.items():
        assert (r["n_objecting"], r["n_supporting"]) == (words["Objects"][w], words["Supports"][w])
        assert math.isclose(r["log_odds"], odds("Objects", w) - odds("Supports", w), abs_tol=1e-9)

    key = lambda r: (r["council"] and r["council"].strip().lower(), r["app_id"], r["comment_text"])
    shown, saved = set(map(key, accepted)), set(map(key, Tables(spark, root).comment_store.collect()))
    ends = defaultdict(set)
    for r in comments.comment_crawl_resume(spark, root).collect():
        ends[r["council"] and r["council"].strip().lower(), r["app_id"]].add(r["reason"])
    status = lambda k: ("kept" if k in saved else "new") if k in shown else (
        "gone" if ends[k[:2]] and ends[k[:2]] <= {"empty", "no_new"} else "unknown")
    audit = comments.comment_store_audit(spark, root).collect()
    assert {tuple(r)[:3]: r[3] for r in audit} == {k: status(k) for k in shown | saved} and len(audit) == len(shown | saved)
    assert comments.comment_distances(spark, root).count() == len(accepted)
    assert comments.search_comments(spark, root).where("comment_id IS NULL").count() == 0


def test_addresses_are_located_by_postcode(spark, root):
    points = {r["postcode"]: (r["lat"], r["lon"]) for r in Tables(spark, root).postcode_points.collect()}
    rows = addresses.postcode_geocode(spark, root).collect()
    assert len(rows) == Tables(spark, root).addresses.count()
    for r in rows:
        bare = re.sub(r"\s", "", r["postcode"] or "")
        assert repr((r["lat"], r["lon"])) == repr(points.get(f"{bare[:-3]} {bare[-3:]}", (None, None)))
