"""The in-task HTML parse on small made-up pages."""

import pyarrow as pa

from plansight.functions import html as H
from plansight.operators import extract

SEARCH_PAGE = """
<ul>
  <li><a class="summaryLink" href="/app?activeTab=summary&amp;keyVal=1">One</a>
  <li><a class="x summaryLink" href="/app?activeTab=summary&amp;keyVal=1">Again</a>
  <li><a class="summaryLinkOld" href="/ignored">No</a>
</ul>
<a class="next isDisabled" aria-label="Next page">&gt;</a> <a class="next"> Next </a>
"""


def test_search_links_and_first_next_candidate():
    links, has_next = H.search_page("https://portal.example/results", SEARCH_PAGE)
    assert links == ["https://portal.example/app?activeTab=summary&keyVal=1"] * 2
    assert has_next is False


def test_next_enabled_by_text_or_label_and_missing_class():
    assert H.search_page("https://p.example/r", '<a href="?p=2">Next</a>')[1] is True
    assert H.search_page("https://p.example/r", '<a aria-label="Next page" class="next">&gt;</a>')[1] is True
    assert H.search_page("https://p.example/r", '<a class="next disabled">Next</a>')[1] is False
    # Case-sensitive: 'next' is not a candidate.
    assert H.search_page("https://p.example/r", '<a class="next">next</a>')[1] is False


def test_script_text_is_never_a_candidate():
    page = '<script>var s="Next";</script><a class="summaryLink">x</a>'
    links, has_next = H.search_page("https://p.example/r", page)
    assert links == [None]
    assert has_next is False


SUMMARY_PAGE = """
<table>
  <tr><th> Reference </th><td> APP/1 </td></tr>
  <tr><th>Address</th><td>1 Mill Ln<br>London<br>SE5 8UH</td></tr>
  <tr><th>Proposal<td>Loft &amp; <b>rear</b> extension
  <tr><th>Decision Issued Date</th><td>Mon 15 Jan 2024</td></tr>
  <tr><th>Decision</th><td> </td></tr>
  <tr><th>Decision</th><td>Approved</td></tr>
</table>
"""


def test_table_values_first_header_wins_and_implied_end_tags():
    v = H.table_values(SUMMARY_PAGE)
    assert v["Reference"] == "APP/1"
    assert v["Address"] == "1 Mill Ln\nLondon\nSE5 8UH"
    assert v["Proposal"] == "Loft & rear extension"
    assert v["Decision Issued Date"] == "Mon 15 Jan 2024"
    assert v["Decision"] is None
    assert "Application Validated" not in v


def test_table_value_nbsp_and_header_without_cell():
    v = H.table_values("<table><tr><th>Ward</th></tr><tr><th>Parish&nbsp;</th><td>&nbsp;X&nbsp;Y</td></tr></table>")
    assert v["Ward"] is None
    assert v["Parish"] == "X Y"


COMMENTS_PAGE = """
<div class="comment">
  <span class="consultationAddress">2 Mill Ln</span>
  <span class="consultationStance"> (Objects) </span>
  <h3>Comment submitted date: Mon 15 Jan 2024</h3>
  <div class="comment-text"><p>Too tall.</p></div>
</div>
<div class="comment"><span class="consultationStance">( Neutral )</span></div>
<div class="comment"><div class="comment-text"></div></div>
"""


def test_comment_fields_absent_and_empty():
    got = H.comments(COMMENTS_PAGE)
    assert got[0] == ("Too tall.", "2 Mill Ln", "(Objects)", "Comment submitted date: Mon 15 Jan 2024")
    assert got[1] == (None, None, "( Neutral )", None)
    assert got[2] == ("", None, None, None)


def test_class_token_comment_text_is_not_a_comment():
    assert H.comments('<div class="comment-text">x</div>') == []


def test_pages_are_parsed_a_few_at_a_time():
    """A task never holds the parsed comments of a whole batch; a page larger than a group is one of its own."""
    page = '<div class="comment"><p class="comment-text">{}</p></div>'
    texts = [None if i % 7 == 3 else f"{i} " + "x" * (3 << 20 if i == 50 else 50_000) for i in range(100)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(100)), "html": [t and page.format(t) for t in texts]})
    parts = list(extract._comment_batches([batch, batch.slice(0, 0)]))
    assert max(p.num_rows for p in parts) <= 25 and len(parts) >= 5
    rows = [r for p in parts for r in p.to_pylist()]
    assert [r["id"] for r in rows] == list(range(100))
    assert [r["comments"] and r["comments"][0]["raw_text"] for r in rows] == texts


def test_pages_are_parsed_a_few_at_a_time():
    """Made-up pages of one Arrow batch, one of them larger than a group may be."""
    import pyarrow as pa

    from plansight.operators import extract

    pages = ["x" * 300_000] * 10 + [None, "y" * 3_000_000, "z"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(13)), pa.array(pages)], ["n", "html"])
    groups = list(extract._page_groups([batch]))
    assert [n for g in groups for n in g.column(0).to_pylist()] == list(range(13))
    assert all(g.num_rows == 1 or sum(len(h or "") for h in g.column(1).to_pylist()) <= extract.PARSE_BYTES for g in groups)
