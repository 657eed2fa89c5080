"""Record histories, rate-limit episodes and stored totals against plain Python."""

import os
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from plansight import schemas
from plansight.functions import html as H
from plansight.operators import history, totals
from plansight.plans import applications, comments, crawl
from plansight.sources.tables import Tables


def fresh():
    return tempfile.mkdtemp(prefix="plansight-test-")


def plain_history(pages):
    """Rows of every application, one capture after the other."""
    seen = {"summary": defaultdict(dict), "details": defaultdict(dict)}
    for p in pages:
        if p["html"] is not None and p["fetched_at"] is not None and p["page_kind"] in seen:
            values = H.table_values(p["html"])
            fields = schemas.SUMMARY_FIELDS if p["page_kind"] == "summary" else schemas.DETAILS_FIELDS
            row = tuple(values.get(label) for label, _ in fields)
            if row[0] is not None if p["page_kind"] == "summary" else any(v is not None for v in row):
                seen[p["page_kind"]][p["url"]][p["fetched_at"], p["snapshot_id"]] = row
    found = []
    for url, captures in seen["summary"].items():
        events = sorted([(*at, 0, row) for at, row in captures.items()]
                        + [(*at, 1, row) for at, row in seen["details"].get(url.replace("summary", "details"), {}).items()])
        now, states = [None, (None,) * 3], []
        for i, (at, _, side, row) in enumerate(events):
            now[side] = row
            last_of_moment = i + 1 == len(events) or events[i + 1][0] != at
            if last_of_moment and now[0] is not None and (not states or states[-1][1] != (*now[0], *now[1])):
                states.append((at, (*now[0], *now[1])))
        found += [(url, at, states[i + 1][0] if i + 1 < len(states) else None, *row) for i, (at, row) in enumerate(states)]
    return sorted(found, key=str)


def test_application_history(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        pages = Tables(spark, root).page_snapshots.collect()
        got = sorted(map(tuple, applications.application_history(spark, root).collect()), key=str)
        assert got == plain_history(pages) and len(got) > 100


def test_record_at_any_moment(spark):
    """Made-up captures: a decision that changes, a blocked page, two pages of one moment, a late details page."""
    page = lambda **fields: "<table>" + "".join(f"<tr><th>{k}</th><td>{v}</td></tr>" for k, v in fields.items()) + "</table>"
    day = lambda n: datetime(2026, 1, 30) + timedelta(days=n)
    rows = [(1, "summary", "p?t=summary", day(0), page(Reference="R1")), (2, "summary", "p?t=summary", day(1), "Too many requests"),
            (3, "summary", "p?t=summary", day(2), page(Reference="R1")), (4, "summary", "p?t=summary", day(4), page(Reference="R1", Decision="Refuse")),
            (5, "summary", "p?t=summary", day(4), page(Reference="R1", Decision="Approve")), (6, "details", "p?t=details", day(3), page(**{"Application Type": "Full"})),
            (7, "summary", "p?t=summary", None, page(Reference="R9")), (6, "details", "p?t=details", day(3), page(**{"Application Type": "Full"}))]
    made = spark.createDataFrame(rows, "snapshot_id LONG, page_kind STRING, url STRING, fetched_at TIMESTAMP, html STRING")
    past = history.application_history(made)
    assert [(r["valid_from"], r["valid_to"], r["decision"], r["app_type"]) for r in past.orderBy("valid_from").collect()] == [
        (day(0), day(3), None, None), (day(3), day(4), None, "Full"), (day(4), None, "Approve", "Full")]
    asked = spark.createDataFrame([(n, "p?t=summary", day(n)) for n in (-1, 0, 3, 9)] + [(10, "other", day(1)), (11, None, None)],
                                  "n LONG, link STRING, moment TIMESTAMP")
    then = history.records_as_of(asked, past, "link", "moment").orderBy("n").collect()
    assert [(r["n"], r["reference"], r["decision"], r["app_type"]) for r in then] == [
        (-1, None, None, None), (0, "R1", None, None), (3, "R1", None, "Full"), (9, "R1", "Approve", "Full"), (10, None, None, None), (11, None, None, None)]


def plain_episodes(pages, gap=timedelta(minutes=10)):
    found = []
    for council, at in sorted({(p["council"], p["snapshot_id"]): (p["council"], p["fetched_at"]) for p in pages}.values()):
        if found and found[-1][0] == council and at - found[-1][2] <= gap:
            found[-1][2:] = at, found[-1][3] + 1
        else:
            found.append([council, at, at, 1])
    return found


def plain_totals(rows):
    found = defaultdict(lambda: (set(), set(), set(), []))
    for r in rows:
        key = r["key"]
        for group in {(r["council"], r["stance"]), (r["council"], None), (None, r["stance"]), (None, None)}:
            texts, apps, people, all_rows = found[group]
            texts.add((r["council"], r["app_id"], r["comment_text"]))
            apps.add((r["council"], r["app_id"]))
            all_rows.append(1)
            if key not in ("", "none"):
                people.add(key)
    return {group: (len(n), len(t), len(a), len(p)) for group, (t, a, p, n) in found.items()}


def assert_close(got, want):
    assert len(got) == len(want)
    for r in got:
        rows, *distinct = want[r["council"], r["stance"]]
        assert r["saved_rows"] == rows
        assert [r["comments"], r["applications"], r["commenters"]] == pytest.approx(distinct, rel=0.05)


def test_saved_comment_totals(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        store = Tables(spark, root).comment_store.withColumn("key", comments.commenter_key("address"))
        assert_close(comments.saved_comment_totals(spark, root).collect(), plain_totals(store.collect()))


def test_totals_day_by_day(spark, sf001):
    """A day is added from its own rows, and added again without counting twice."""
    store = Tables(spark, sf001).comment_store.withColumn("key", comments.commenter_key("address"))
    path, day = os.path.join(fresh(), "totals"), crawl.utc_day("saved_at")
    days = [r[0] for r in store.select(day).distinct().collect()]
    add = lambda rows: totals.add_days(rows.drop("key"), day, F.when(~F.col("key2").isin("", "none"), F.col("key2")), path)
    keyed = store.withColumn("key2", F.col("key"))
    add(keyed.where(day != days[0]))
    for _ in range(2):
        add(keyed.where(day == days[0]))
    assert_close(totals.rolled_up(totals.stored_totals(spark, path)).collect(), plain_totals(store.collect()))
    empty = os.path.join(fresh(), "totals")
    totals.add_days(store.where("false"), day, F.col("key"), empty)
    assert totals.rolled_up(totals.stored_totals(spark, empty)).count() == 0
