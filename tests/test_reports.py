"""Reports compared with counts in plain Python over the records, comments
and pages that they summarise."""

import math
import os
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from plansight.functions import dates
from plansight.functions import text as tx
from plansight.plans import applications, comments
from plansight.schemas import RECORD_FIELDS
from plansight.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def records(spark, root):
    parsed = {"validated_on": dates.parse_portal_date("date_validated"), "decided_on": dates.parse_portal_date("decision_date")}
    return applications.enriched_applications(spark, root).withColumns(parsed).collect()


@pytest.fixture(scope="module")
def accepted(spark, root):
    return comments.comments_enriched(spark, root).select("council", "comment_id", "cleaned_address").join(
        comments.application_comments(spark, root).withColumn("month", F.date_format(dates.parse_portal_date("date"), "yyyy-MM")),
        ["council", "comment_id"]).collect()


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def counted(values):
    """The rows that a grouped count of the values gives."""
    return Counter((*(v if isinstance(v, tuple) else (v,)), n) for v, n in Counter(values).items())


def nulls_first(*values):
    return [(v is not None, v) for v in values]


def most(counter, k=None):
    return [(*(v if isinstance(v, tuple) else (v,)), n) for v, n in sorted(
        counter.items(), key=lambda x: (-x[1], nulls_first(*(x[0] if isinstance(x[0], tuple) else (x[0],)))))][:k]


def test_record_reports(spark, root, records):
    with_postcode = [r for r in records if r["postcode"] is not None]
    assert rows(applications.postcode_coverage(spark, root)) == {(len(records), len(with_postcode)): 1}
    decisions = Counter(r["decision"] for r in records if r["decision"] is not None)
    assert [tuple(r) for r in applications.decision_breakdown(spark, root).collect()] == most(decisions)
    assert [tuple(r) for r in applications.top_postcodes(spark, root).collect()] == most(
        Counter(r["postcode"] for r in with_postcode), 5)
    assert rows(applications.postcode_district_counts(spark, root)) == counted(
        (r["council"], r["postcode"].rsplit(" ", 1)[0]) for r in with_postcode)
    assert rows(applications.missing_value_flag(spark, root)) == Counter(
        (r["search_id"], r["url_pos"], f, not (r[f] or "").strip())
        for r in records for f in (*RECORD_FIELDS, "postcode", "cleaned_address"))
    first = sorted(records, key=lambda r: (r["search_id"], r["url_pos"]))[:5]
    assert [tuple(r) for r in applications.application_preview(spark, root).collect()] == [
        tuple(r[c] for c in ("search_id", "url_pos", "reference", "address", "postcode", "cleaned_address")) for r in first]

    asked = {r[0]: r[1] for r in Tables(spark, root).searches.select("search_id", tx.postcode_extract("postcode")).collect()}
    assert rows(applications.postcode_mismatch(spark, root)) == Counter(
        (r["search_id"], r["url_pos"], asked[r["search_id"]], r["postcode"]) for r in with_postcode
        if asked[r["search_id"]] and asked[r["search_id"]] != r["postcode"])


def test_reports_count_each_application_once(spark, root, records):
    once = {(r["council"], r["url"]): r for r in records}.values()
    assert rows(applications.decision_by_app_type(spark, root)) == counted(
        (r["app_type"], r["decision"]) for r in {r["url"]: r for r in records}.values())
    levels = [(r["council"], r["expected_decision_level"], r["actual_decision_level"]) for r in once if r["url"] is not None]
    assert rows(applications.decision_level_changes(spark, root)) == counted(
        x for x in levels if None not in x[1:] and x[1] != x[2])
    words, days = defaultdict(Counter), defaultdict(list)
    for r in once:
        if r["description"] is not None:
            words[r["council"]].update(w.lower() for w in regex.findall(r"\p{L}+", r["description"]))
        if r["validated_on"] and r["decided_on"]:
            days[r["council"]].append((r["decided_on"] - r["validated_on"]).days)
    assert rows(applications.proposal_word_counts(spark, root).select("council", "word", "n_occurrences", "rank")) == Counter(
        (council, *row, i) for council, n in words.items() for i, row in enumerate(most(n, 10), 1))
    got = {r[0]: tuple(r)[1:] for r in applications.decision_turnaround(spark, root).collect()}
    assert got == {c: (len(d), pytest.approx(sum(d) / len(d)), min(d), max(d)) for c, d in days.items()}


def test_crawl_reports(spark, root, records):
    t = Tables(spark, root)
    attempts, last = defaultdict(set), defaultdict(list)
    for r in t.snapshots("summary", "url", "attempt", "fetched_at").collect():
        attempts[r["url"]].add(r["attempt"])
        last[r["url"]] += [r["fetched_at"]] if r["fetched_at"] else []
    listed = {r["url"] for r in t.url_lists.collect()} - {None}
    won = {r["url"] for r in applications.first_successful_attempt(spark, root).collect()}
    assert rows(applications.refetch_worklist(spark, root)) == Counter(
        (u, len(attempts.get(u, set()) - {None}), max(last.get(u, []), default=None)) for u in listed - won)
    asked = listed | {r["url"] for r in records}
    assert rows(applications.orphan_snapshots(spark, root)) == Counter(
        (u, len(a - {None})) for u, a in attempts.items() if u not in asked)


def test_council_summary(spark, root, records, accepted):
    t = Tables(spark, root)
    name = lambda s: s if s is None else s.strip().lower()
    searches = Counter(name(r["council"]) for r in t.searches.collect())
    links = Counter(r["council"] for r in records)
    good = Counter(r["council"] for r in records if r["reference"] is not None)
    located = Counter(r["council"] for r in records if r["reference"] is not None and r["postcode"] is not None)
    said = Counter(name(r["council"]) for r in accepted)
    assert rows(comments.council_summary(spark, root)) == Counter(
        (c, searches[c], links[c], good[c], located[c], said[c]) for c in {r["council"] for r in t.councils.collect()} - {None})
    totals = Counter()
    for r in comments.comment_count(spark, root).collect():
        totals[r["application_url"]] += r["n_comments"]
    assert rows(comments.applications_with_comment_counts(spark, root)) == Counter(
        (r["search_id"], r["url_pos"], r["url"], r["reference"], totals.get(r["url"])) for r in records)


def test_comment_reports(spark, root, accepted):
    assert rows(comments.stance_breakdown(spark, root)) == counted((r["council"], r["app_id"], r["stance"]) for r in accepted)
    assert rows(comments.comment_month_counts(spark, root)) == counted((r["council"], r["month"]) for r in accepted)
    top = most(Counter((r["council"], r["app_id"]) for r in accepted), 10)
    assert rows(comments.most_commented_applications(spark, root).select("council", "app_id", "n_comments", "rank")) == Counter(
        (*row, i) for i, row in enumerate(top, 1))
    letters, homes = defaultdict(set), defaultdict(set)
    lengths, people = defaultdict(list), defaultdict(set)
    for r in accepted:
        if r["comment_text"] not in ("None", ""):
            letters[r["comment_text"]].add((r["council"], r["app_id"]))
        home = (r["cleaned_address"] or "").lower()
        people[r["council"]] |= {home} - {"", "none"}
        if home not in ("", "none"):
            homes[home].add((r["council"], r["app_id"]))
        lengths[r["council"]].append(len(r["comment_text"]))
    assert rows(comments.campaign_letters(spark, root)) == Counter(
        (text, len(a), len({c for c, _ in a})) for text, a in letters.items() if len(a) >= 3)
    assert [tuple(r) for r in comments.frequent_commenter_addresses(spark, root).collect()] == most(
        Counter({home: len(a) for home, a in homes.items()}), 20)
    for r in comments.distinct_commenters_approx(spark, root).collect():
        assert abs(r["approx_commenters"] - len(people[r["council"]])) <= 1 + 0.05 * len(people[r["council"]])
    for r in comments.comment_length_quantiles_approx(spark, root).collect():
        n = sorted(lengths[r["council"]])
        assert tuple(r)[1:] == tuple(n[math.ceil(q * len(n)) - 1] for q in (0.5, 0.9, 0.99))


def test_portal_dates(spark):
    texts = {"Mon 06 May 2024": "2024-05-06", "2024-02-29": "2024-02-29", "31/12/2023": "2023-12-31",
             "2023-02-29": None, "6 May 2024": None, "": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    assert {r[0]: r[1] and r[1].isoformat() for r in df.select("text", dates.parse_portal_date("text")).collect()} == texts
