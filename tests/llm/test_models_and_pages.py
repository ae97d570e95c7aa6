"""Tokenizer against the reference library, classifier on held-out rows, page text, and the pipeline."""

from __future__ import annotations

import html
import random
import re

import corpus_pipeline
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from armlift.llm import html_text, quality_classifier, sentencepiece_bpe


def odd_texts():
    rng = random.Random(6)
    parts = ["a", "b", " ", "the", "ing", "é", "  ", "1", "\n", "ß", "中", "\U0001f9ff", "\0", "▁", "<0x41>", "é"]
    texts = [None, "", " ", "   ", "x" * 300, "internationalization of responsibilities", " lead and trail  "]
    return texts + ["".join(rng.choices(parts, k=rng.randint(1, 70))) for _ in range(400)]


def test_encoding_matches_the_library_and_decodes(spark):
    texts = odd_texts()
    model = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_bpe.model_path())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("x"))
    rows = sentencepiece_bpe.decode(sentencepiece_bpe.encode(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == model.encode(text), text
        assert row.decoded == text.replace("▁", " ")
        assert row.restored == ("▁" not in text)
    assert sentencepiece_bpe.encode(docs.limit(0)).collect() == []


def test_encoding_does_not_depend_on_blocks_or_memory(monkeypatch):
    texts = [t or "" for t in odd_texts()]
    monkeypatch.setattr(sentencepiece_bpe, "TEXT_BYTES", 300)
    monkeypatch.setattr(sentencepiece_bpe, "INDEX_BYTES", 40)
    monkeypatch.setattr(sentencepiece_bpe, "REMEMBERED_WORDS", 50)
    vocab = sentencepiece_bpe.Vocabulary(sentencepiece_bpe.model_path())
    model = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_bpe.model_path())
    found = [ids for part in sentencepiece_bpe.encode_texts(pa.array(texts), vocab) for ids in part.to_pylist()]
    assert found == model.encode(texts)


def test_classifier_ranks_held_out_documents(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = quality_classifier.fit(docs, labels.where(~quality_classifier.held_out()))
    scored = quality_classifier.score_documents(docs, model)
    assert scored.count() == docs.count()
    rows = scored.join(labels, "doc_id").where(quality_classifier.held_out()).select("score", "quality").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    poor = np.array([r.score for r in rows if r.quality == 0])
    assert len(poor) > 3 and (good[:, None] > poor).mean() > 0.9
    assert (good >= quality_classifier.THRESHOLD).mean() > 0.95


def test_classifier_scores_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "some text"), (3, "x"), (3, "x"), (4, "long " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(1, 1), (3, 0), (4, 1), (9, 0), (None, 1), (2, None)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    found = quality_classifier.score_documents(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    one_label = quality_classifier.fit(docs, labels.where("quality = 1"))
    assert quality_classifier.score_documents(docs.limit(0), one_label).collect() == []


def test_main_text_of_an_article_page(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
    <div id="cookie-notice">We use cookies on this long and wordy page of ours</div>
    <header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <article class="post"><h1>Title &amp; more</h1><p>One<b>two</b>
      three &lt;tag&gt;<br>four<p>Short.</p><div class="ad">Buy this now</div><script>var a="</p>";</script>
      <ul><li><a href="#">Only a link</a></li></ul></article>
    <div class="comments"><article class="comment"><p>I liked this text very much indeed</p></article></div>
    <aside>More to read in our sidebar</aside><form>Sign up <button>Go</button></form><footer>&copy; us"""
    text = "Title & more\n\nOnetwo three <tag> four\n\nShort.\n\nOnly a link"
    rows = [(1, page), (2, None), (3, ""), (4, "<nav>x</nav>"), (5, page[: page.index("four")]), (5, "<p")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("clash"))
    found = sorted(html_text.extract_text(pages).collect(), key=lambda r: (r.page_id, -r.n_chars))
    assert [r.text for r in found] == [text, "", "", "", text[: text.index(" four")], ""]
    assert found[0].n_chars == len(text)


def test_a_marked_paragraph_hides_only_itself():
    pages = [
        '<article><p class="share">Share</p><p>Body</p></article>',
        '<article><p>One</p><p id="ad">Buy <input> this<p>Two<p role="search">Find<h2>Three</h2>Four</article>',
        '<article><div><p class="notice">Note</div>Body</article>',
    ]
    assert html_text.main_text(pages) == ["Body", "One\n\nTwo\n\nThree\n\nFour", "Body"]


def test_hidden_elements_end_where_they_should():
    formula = "<semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>x{=}1</annotation></semantics>"
    pages = [
        '<article><p>One <svg width="1"/>two</p><p>Three</p></article><svg><text>No</text></svg>',
        "<article><p>One <math/>two</p><p>Three</p></article><math></math>",
        "<article><p>One <button>Go</p><p>Two</p><div><button><div>Go</div></div>Three</article>",
        "<article><p>One <button><p>Go</p><svg><path></svg></button>two <select><option>No</select>three</article>",
        f"<article><p>Here <math>{formula}</math> holds</p></article>",
        "<article><title-bar>One</title-bar><p>Two</p></article>",
    ]
    assert html_text.main_text(pages) == [
        "One two\n\nThree",
        "One two\n\nThree",
        "One\n\nTwo\n\nThree",
        "One two three",
        "Here x=1 holds",
        "One\n\nTwo",
    ]


def test_main_text_of_a_page_without_an_article_element():
    prose = lambda n: " ".join(f"word{i}" for i in range(n))
    page = (
        f"<body><div class='menu'><a>a</a></div><p><a>Home</a> <a>News</a></p><h1>What happened here today</h1>"
        f"<p>{prose(60)}</p><p>{prose(30)} &eacute;</p><div class='comment-list'><p>{prose(40)}</p></div>"
        f"<p><a>Imprint</a> <a>Contact</a></p></body>"
    )
    expected = f"What happened here today\n\n{prose(60)}\n\n{prose(30)} é"
    assert html_text.main_text([page, html.escape(prose(3))]) == [expected, ""]


PROSE = " ".join(f"word{i}" for i in range(40))
#: Made-up pages whose blocks are labelled by their tags: text in <p lang=yes> and the like belongs to the article.
LABELLED_PAGES = [
    f"""<main><h1 lang=yes>A title</h1><p lang=yes>{PROSE}</p><section class="related-work"><h2 lang=yes>Related work</h2>
    <p lang=yes>{PROSE}</p></section><section class="search results"><p lang=yes>{PROSE}</p><p lang=yes>{PROSE}</p></section>
    <div id="social"><p lang=yes>{PROSE}</p></div><div class="share"><p>Share this</p></div></main><footer><p>Us</p></footer>""",
    f"""<article><header><h1 lang=yes>A title</h1></header><ul><li><a>Part one</a><li><a>Part two</a><li><a>Part three</a></ul>
    <p lang=yes>{PROSE}</p><div class="ad"><p>Buy one, get one free, only today and only here with us</p></div>
    <p lang=yes>Short.</p><p lang=yes><a>The report</a></p><p lang=yes>{PROSE}</p><nav><p><a>Back</a></p></nav></article>
    <p>{PROSE}</p>""",
    f"""<div class="menu"><p><a>Home</a></p><p><a>News</a></p></div><div class="content"><h1 lang=yes>What happened here</h1>
    <p lang=yes>{PROSE}</p><p lang=yes>{PROSE} <a>more</a></p></div><div class="comments"><p>{PROSE}</p></div>
    <div class="cookie-consent"><p>{PROSE}</p></div><p><a>Imprint</a></p>""",
    f"""<article><h1 lang=yes>Sources</h1><ol><li lang=yes><a>{PROSE[:90]}</a><li lang=yes><a>{PROSE[:100]}</a></ol>
    <table><tr><td lang=yes>1<td lang=yes>2<tr><td lang=yes>3<td lang=yes>4</table><div class="tags"><p><a>one</a></p><p><a>two</a></p></div>
    <div class="disclaimer"><p>No advice</p></div></article><aside><p>{PROSE}</p></aside>""",
]


def test_blocks_of_labelled_pages_are_told_apart():
    right = total = 0
    for page in LABELLED_PAGES:
        # blocks are numbered, so that equal ones can be told apart
        number = iter(range(1000))
        marked = re.sub(r"<(p|h1|h2|li|td)\b([^>]*)>", lambda m: f"{m[0]}{'yes' if 'yes' in m[2] else 'no'}{next(number)}=", page)
        kept = {block.split("=")[0] for block in html_text.main_text([marked])[0].split("\n\n")}
        wanted = dict(re.findall(r"((yes|no)\d+)=", marked))
        right += sum((name in kept) == (label == "yes") for name, label in wanted.items())
        total += len(wanted)
    assert total > 35 and right / total >= 0.95


def test_words_and_links_decide_inside_an_article():
    page = "<article><p>{}</p><ul><li><a>{}</a><li><a>Two</a></ul><section class='search'><p>{}</p></section></article>"
    long = "a linked line of rather more than eight words"
    assert html_text.main_text([page.format(PROSE, "One", "Find")]) == [PROSE]
    assert html_text.main_text([page.format(PROSE, long, PROSE)]) == [f"{PROSE}\n\n{long}\n\n{PROSE}"]
    assert html_text.main_text([page.format(PROSE, "</a>One<a>", f"<a>{PROSE}</a>")])[0].startswith(f"{PROSE}\n\nOne")


def test_pages_of_unclosed_elements_take_time_in_proportion():
    for tag in ("<li>", "<td>", "<div></p>", "<ul><li>"):
        assert html_text.main_text([f"<article>{tag}" + f"{tag}word " * 60_000])[0].count("word") == 60_000


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == columns, name
        assert kept.select("doc_id").subtract(docs.select("doc_id")).count() == 0
    rows = corpus_pipeline.run(spark, small_dir)
    assert rows.columns == [*columns, "token_ids", "restored"]
    found = rows.collect()
    assert 0.4 * docs.count() < len(found) < docs.count()
    assert all(r.restored and r.n_chars == len(r.text) for r in found)
    assert len({r.doc_id for r in found}) == len(found)
