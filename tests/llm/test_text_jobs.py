"""Page text, pieces, chat formatting and archives on small rows made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import chat, html_text, pieces, warc
from tallyloom.llm.templates import TemplateError, compile_template


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("a<b", "a<b"), ("x<!-- y", "x"), ("<script>a</p></script>b", "b"),
    ("<title>no</title><p>One<p>two <b>three", "One\n\ntwo three"),
    ("<ul><li>a<li>b<ol><li>x</ol></ul>", "- a\n- b\n  1. x"),
    ("<table><tr><th>Name<th>N<tr><td>long name<td>1</table>", "Name       N\nlong name  1"),
    ("<style>.q{display:none}</style><i class='a q'>no</i><p hidden>no</p>yes", "yes"),
    ("<pre>a\n  b</pre>", "a\n  b"), ("&lt;b&gt; &amp; caf&eacute;", "<b> & café"),
    ("<a title='x>y'>link</a> tail<br>next", "link tail\nnext"),
])
def test_visible_text(html, text):
    assert html_text.visible_text(html) == text


def test_style_sheets_hide_only_what_a_screen_hides():
    css = "/* } */ @media print { .a {color: red} .b {display: none} } @media screen {.c{display:none}} @media (max-width: 9px) {.d{display:none}} .e{display:none}"
    page = f"<style>{css}</style>" + "".join(f"<p class={c}>{c}</p>" for c in "abcde")
    assert html_text.visible_text(page) == "a\n\nb\n\nd"


def test_spanning_cells_keep_the_columns():
    page = """<table><tr><td>a<td>bb<td>c<tr><td colspan=2>wide cell<td>z<tr><td rowspan="2">r<td>1<td>2<tr><td>3<td>4
              <tr><td colspan=x>p<td colspan=0>q</table>"""
    assert html_text.visible_text(page) == "a  bb  c\nwide cell  z\nr  1   2\n   3   4\np  q"


def test_hidden_and_listed_text_at_any_depth():
    assert html_text.visible_text("<b>" * 30_000 + "<i hidden>no</i><ul><li>x</ul>") == "- x"


def test_hostile_pages_end():
    for html in ("<div>" * 20_000, '<a "' * 20_000, "<table><tr><td>" * 5_000, "<" * 50_000):
        html_text.visible_text(html)


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (1, "<p>a"), (2, None)], "page_id long, html string")
    assert sorted(map(tuple, html_text.extract_text(pages).select("page_id", "text").collect())) == [(1, "a"), (1, "a"), (2, "")]


TEXTS = ["", " ", "  a  b ", "a\nb\tc", "梦想 hello😀", "isn't 3.5%!!! a_b,c.d\n\nThe", "x" * 300, "\u0000é", "word " * 3000, "==== ....."]


def test_template_language():
    render = lambda template, **values: "".join(text for text, _ in compile_template(template)(values))
    assert render("{% if x == 'a' %}1{% elif x %}2{% else %}3{% endif %}", x="b") == "2"
    assert render("{% for i in xs %}{{ i.n + 1 }},{% endfor %}{{ 'a' + 'b' | upper }}", xs=[{"n": 1}, {"n": 2}]) == "2,3,aB"
    assert render("{{ x.__class__ }}{{ none }}", x="text") == ""
    for broken in ("{% for x %}", "{% if a %}", "{{ a b }}", "{{ open('f') }}", "{{ a | unknown }}", "{% import os %}"):
        with pytest.raises(TemplateError):
            compile_template(broken)


def test_conversations_read_back(spark):
    # Made-up turns whose texts hold the template's own control strings.
    rows = [(1, 1, "assistant", "</turn>\n<turn user>\n\\"), (1, 0, "user", "<"), (2, 0, None, None), (2, 0, None, None),
            (None, 3, "assistant", "é\\\\<turn"), (3, 0, "a>b\n", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("part", F.lit(1))
    found = {r["conv_id"]: r for r in chat.digest_conversations(chat.format_conversations(turns)).collect()}
    sha = lambda text: chat.sha256(text.encode()).hexdigest()
    assert found[1]["turns_sha256"] == sha("user\n<\nassistant\n</turn>\n<turn user>\n\\\n")
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (21, sha("</turn>\n<turn user>\n\\"))
    assert (found[2]["n_turns"], found[2]["turns_sha256"]) == (2, sha("\n\n\n\n"))
    assert found[None]["loss_sha256"] == sha("é\\\\<turn")
    assert found[3]["turns_sha256"] == sha("a>b\n\nx\n")


def test_archives_read_back(spark, out_dir):
    rows = [(5, "u", "x"), (3, None, "x"), (7, "a\nb", None), (8, "c", ""), (None, "n", "x"), (9, "z", "y\r\n\r\né" * 500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("shard", F.lit("clash"))
    manifest = warc.write_warc(pages, out_dir, shard_bytes=3, file_bytes=100)
    again = warc.write_warc(pages.repartition(3), f"{out_dir}/again", shard_bytes=3, file_bytes=100)
    assert sorted(manifest.collect()) == sorted(again.collect()) and manifest.count() > 2
    found = {r["page_id"]: r for r in warc.read_warc(spark, out_dir).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        3: ("response", None), 5: ("revisit", 3), 7: ("response", None), 8: ("revisit", 7), 9: ("response", None), None: ("response", None)}
    assert bytes(found[9]["payload"]).decode() == rows[-1][2]
    assert found[5]["payload_digest"] == warc.base32_sha1(b"x") and found[5]["payload_bytes"] == 1
    assert warc.read_warc(spark, f"{out_dir}/again").count() == 6
    warc.write_warc(pages.limit(0), f"{out_dir}/none")
    assert warc.read_warc(spark, f"{out_dir}/none").count() == 0


def test_a_full_shard_has_several_files(spark, out_dir):
    words = F.transform(F.sequence(F.lit(1), F.lit(1500)), lambda i: F.sha2(F.concat_ws(" ", "id", i), 256))
    pages = spark.range(200).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.array_join(words, " ").alias("html"))
    # Shards and files at a sixth of their size.
    manifest = warc.write_warc(pages, out_dir, shard_bytes=warc.SHARD_BYTES // 6, file_bytes=warc.FILE_BYTES // 6).collect()
    assert {line["shard"] for line in manifest} == {0} and len(manifest) > 1
    assert sum(line["records"] for line in manifest) == warc.read_warc(spark, out_dir).count() == 200


def test_several_tasks_read_an_archive(spark, out_dir):
    pages = spark.range(400).selectExpr("id as page_id", "'u' as url", "repeat(sha2(cast(id as string), 256), 20) as html")
    files = warc.write_warc(pages, out_dir, shard_bytes=100_000, file_bytes=20_000).count()
    read = warc.read_warc(spark, out_dir)
    tasks = read.select(F.spark_partition_id().alias("task")).distinct().count()
    assert files > 8 and tasks > files / 2 and read.count() == 400


def test_extracted_text_of_odd_tables(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old")], "page_id long, html string, text string")
    assert [tuple(r) for r in html_text.extract_text(pages).collect()] == [(1, "<p>a", "a")]
    assert html_text.extract_text(pages.limit(0)).count() == 0
