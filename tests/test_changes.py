"""Changes between captures against plain Python and by applying them."""

import random
from datetime import datetime, timedelta

from plansight.functions import html as H
from plansight.functions.alignment import align
from plansight.operators.changes import page_changes
from plansight.plans import crawl
from plansight.sources.tables import Tables


def longest_common(a, b):
    """Length of the longest common subsequence, by the full table."""
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
    return row[-1]


def applied(old, new, changes):
    """``old`` after the changes, built from what they and the unchanged items say."""
    leaving = {i for _, i, _ in changes if i is not None}
    out = {j: new[j - 1] for _, _, j in changes if j is not None}
    kept = iter(x for i, x in enumerate(old, 1) if i not in leaving)
    size = len(old) - len(leaving) + len(out)
    return [out[j] if j in out else next(kept) for j in range(1, size + 1)]


def test_changes_rebuild_the_new_version_and_move_as_little_as_possible():
    rng = random.Random(11)
    for _ in range(2000):
        old = [(rng.choice("abc"), rng.choice("xyz")) for _ in range(rng.randrange(8))]
        new = [(rng.choice("abc"), rng.choice("xyz")) for _ in range(rng.randrange(8))]
        assert applied(old, new, align(old, new)) == new and align(new, new) == []
        unique, other = list(dict.fromkeys(old)), list(dict.fromkeys(new))
        moved = sum(change == "moved" for change, _, _ in align(unique, other))
        assert moved == len(set(unique) & set(other)) - longest_common(unique, other)


def test_long_pages_are_aligned_quickly():
    old = [("a", str(i)) for i in range(200_000)]
    assert align(old, [("b", "first"), *old[:-1]]) == [("added", None, 1), ("removed", 200_000, None)]


def plain_changes(pages):
    """Changed, added and removed labels of record pages, one capture after the other."""
    seen = {}
    for p in pages:
        if p["page_kind"] in ("summary", "details") and None not in (p["html"], p["url"], p["fetched_at"]) and p["error"] is None:
            low = p["html"].lower()
            values = H.table_values(p["html"])
            if values and not any(phrase in low for phrase in crawl.RATE_LIMIT_PHRASES):
                seen.setdefault(p["url"], {})[p["fetched_at"], p["snapshot_id"]] = values
    found = []
    for url, captures in seen.items():
        moments = {at: values for (at, _), values in sorted(captures.items())}
        for (start, old), (end, new) in zip(list(moments.items()), list(moments.items())[1:]):
            found += [(url, start, end, label, old.get(label), new.get(label)) for label in {*old, *new} if old.get(label) != new.get(label)]
    return sorted(found, key=str)


def test_record_pages_of_the_tables(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        got = crawl.page_changes(spark, root).where("page_kind <> 'comments' AND change <> 'moved'")
        rows = got.select("url", "previous_at", "changed_at", "item", "old_value", "new_value").collect()
        assert sorted(map(tuple, rows), key=str) == plain_changes(Tables(spark, root).page_snapshots.collect())


def test_made_up_captures(spark):
    """Made-up pages: an edited, a withdrawn, a new and a moved comment, captures days apart, a failed one."""
    comment = lambda who, text: (f'<div class="comment"><span class="consultationAddress">{who}</span>'
                                 f'<div class="comment-text">{text}</div></div>')
    assert len(H.comments(comment("Ann", "No") + comment("Bob", "Yes"))) == 2
    table = lambda **fields: "<table>" + "".join(f"<tr><th>{k}</th><td>{v}</td></tr>" for k, v in fields.items()) + "</table>"
    day = lambda n: datetime(2026, 3, 1, 12) + timedelta(days=n)
    first = "".join(comment(*c) for c in (("Ann", "No"), ("Bob", "Yes"), ("Cy", "Maybe"), ("Di", "Fine")))
    second = "".join(comment(*c) for c in (("Di", "Fine"), ("Ann", "Never"), ("Cy", "Maybe"), ("Ed", "New")))
    rows = [(1, "comments", "c", day(0), first, None), (2, "comments", "c", day(3), second, None), (3, "comments", "c", day(1), first, None),
            (4, "comments", "c", day(2), "", "timeout"), (2, "comments", "c", day(3), second, None), (5, "summary", "s", day(0), table(Decision="A"), None),
            (6, "summary", "s", day(0) + timedelta(hours=1), table(Decision="B", Reference="R"), None), (7, "summary", "s", None, table(Decision="C"), None),
            (8, "summary", None, day(1), table(Decision="C"), None), (9, "summary", "s", day(5), table(Reference="R"), None),
            (10, "summary", "s", day(6), "<p>no table</p>", None), (11, "summary", "s", day(7), None, None)]
    made = spark.createDataFrame(rows, "snapshot_id LONG, page_kind STRING, url STRING, fetched_at TIMESTAMP, html STRING, error STRING")
    got = page_changes(made)
    seen = {(r["url"], r["previous_at"], r["changed_at"], r["change"], r["old_place"], r["new_place"]) for r in got.collect()}
    assert seen == {("s", day(0), day(0) + timedelta(hours=1), "changed", 1, 1), ("s", day(0), day(0) + timedelta(hours=1), "added", None, 2),
                    ("s", day(0) + timedelta(hours=1), day(5), "removed", 1, None)} | {
        ("c", day(1), day(3), *change) for change in (("moved", 4, 1), ("changed", 1, 2), ("removed", 2, None), ("added", None, 4))}
    assert page_changes(made.limit(0)).count() == 0
