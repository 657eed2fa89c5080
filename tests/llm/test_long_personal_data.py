"""Very long addresses and secrets, made up for the test."""

from plansight.llm import surrogates


def test_long_host_names_and_secrets(spark):
    secret = " ".join(["blue horse 7"] * 200)
    texts = ["x@a" + ".b" * 20_000, "x@a" + ".b" * 20_000 + ".com", f'password = "{secret}" end', "write to jo@mail.example.com."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert got[0] == texts[0]
    assert ".b.b" not in got[1] and "@" in got[1]
    assert "horse" not in got[2] and got[2].endswith('" end')
    assert "jo@mail" not in got[3] and got[3].startswith("write to ")
