"""Pages with faulty markup keep all their other values, as in a browser."""

from pyspark.sql import functions as F

from plansight.functions import html
from plansight.operators import applications, extract


def test_one_bad_link_keeps_the_others(spark):
    page = ('<a class="summaryLink" href="http://[bad">x</a><a class="summaryLink" href="/b?x=1">y</a>'
            '<a class="next" href="?p=2">Next</a>')
    df = spark.createDataFrame([("http://p.example/a", page)], "url STRING, html STRING")
    row = extract.parse_search_pages(df).first()
    assert row["links"] == ["http://[bad", "http://p.example/b?x=1"]
    assert row["has_next"]


def test_marked_section_is_a_comment(spark):
    page = "<![foo bar]><table><tr><th>Address</th><td>1 Mill Ln</td></tr></table>"
    df = spark.createDataFrame([(page,)], "html STRING")
    assert extract.parse_table_pages(df).select(F.col("fields")["Address"]).first()[0] == "1 Mill Ln"


def test_stray_end_tags_stay_within_their_cell_or_block():
    assert html.table_values("<div><table><tr><th>A</th><td>1 Mill</div></p> Ln</td></tr></table></div>") == {"A": "1 Mill Ln"}
    page = ('<span><div class="comment"><div class="comment-text">No</span></div></span>'
            '<span class="consultationAddress">2 Oak Rd</span></div></span>')
    assert html.comments(page) == [("No", "2 Oak Rd", None, None)]


def test_link_left_open_keeps_the_record(spark):
    page = '<a name="top">Top<table><tr><th>Reference</th><td><a href="x">R1</a></td></tr><tr><th>Decision</th><td>Granted</td></tr></table>'
    made = spark.createDataFrame([(1, "summary", "http://p.example/a?activeTab=summary", 1, page)],
                                 "snapshot_id LONG, page_kind STRING, url STRING, attempt INT, html STRING")
    values = {r["label"]: r["value"] for r in extract.table_value_extract(made).collect()}
    assert (values["Reference"], values["Decision"]) == ("R1", "Granted")
    record = applications.application_table(made).first()
    assert (record["reference"], record["decision"]) == ("R1", "Granted")


def test_link_left_open_keeps_the_comment(spark):
    page = ('<a name="comments"><div class="comment"><div class="comment-text">See <a href="y">this</a> now</div>'
            '<span class="consultationAddress">2 <a href="z">Oak</a> Rd</span></div>')
    made = spark.createDataFrame([(1, "comments", "u", 1, page)], "snapshot_id LONG, page_kind STRING, url STRING, attempt INT, html STRING")
    row = extract.comment_extract(made).first()
    assert (row["raw_text"], row["raw_address"]) == ("See this now", "2 Oak Rd")
