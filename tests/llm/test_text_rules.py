"""Rules on single texts: main text, licence templates, huge texts in chunks."""

import os
import random
import re
import time

import pyarrow as pa
import sentencepiece

from marketfold.llm import license_scan, main_text, token_counts, words

PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="ad">Buy the best of the shop and save on all of it.</div><article><h1>A &amp; B</h1>
<p>The  first<br>paragraph<p>Short.</p><form>Name</form><div id="comments"><p>I like it</p></div></article>
<footer>&copy; x</footer>"""


def test_main_text_of_an_article():
    assert main_text.main_text(PAGE) == "A & B\n\nThe first paragraph\n\nShort."
    assert main_text.main_text("") == "" and main_text.main_text("<p>") == ""


def test_short_blocks_follow_their_neighbours():
    good = "This is the story of a town by the sea and of the people that live in it with their boats. " * 3
    links = "".join(f'<li><a href="/{i}">Topic {i} and more of it</a></li>' for i in range(5))
    page = f"<body><ul>{links}</ul><p>Menu</p><ul>{links}</ul><p>{good}</p><p>Yes.</p><p>{good}</p></body>"
    assert main_text.main_text(page) == "\n\n".join([good.strip(), "Yes.", good.strip()])


def test_names_of_layout_do_not_hide_the_article():
    good = "This is the story of a town by the sea and of the people that live in it with their boats."
    short = f"<article><p>{good}</p></article>"
    other = f'<div class="related"><article><p>{good[:75]}</p></article></div>'
    assert main_text.main_text(f'<div class="content no-sidebar">{short}</div>') == good
    assert main_text.main_text(f'<main><p>Top</p><div class="no-sidebar">{short}</div></main>').endswith(good)
    assert main_text.main_text(f'<div class="elementor-widget"><p>{good}</p></div>') == good
    widgets = f'<div class="elementor-widget"><p>{good}</p></div>' * 3
    assert main_text.main_text(f'{widgets}<div class="share"><p>{good}</p></div>') == "\n\n".join([good] * 3)
    assert main_text.main_text(short + other) == main_text.main_text(f"<main>{short}{other}</main>") == good


def test_pages_in_other_languages():
    links = "".join(f'<li><a href="/{i}">Раздел {i}</a></li>' for i in range(5))
    for text in (
        "Это история города у моря и людей, которые живут в нём со своими лодками и каждое утро выходят на лов.",
        "Jest historia miasta nad morzem oraz ludzi, którzy mieszkają tam ze swoimi łodziami i codziennie łowią ryby.",
        "这是一个海边小镇的故事，讲述了住在那里的人们和他们的船。" * 4,
    ):
        assert main_text.main_text(f"<ul>{links}</ul><p>{text}</p><p>{text}</p>") == f"{text}\n\n{text}"


def test_null_pages(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<p>Hi</p>")], "page_id long, url string, html string")
    assert sorted(r.n_chars for r in main_text.extract_main_text(pages).collect()) == [0, 2]


def test_templates_need_their_mandatory_words():
    made = license_scan.Automaton.compile("a <<optional>>b<</optional>> c <<any 2>> d")
    accepts = {"a c d", "a b c d", "a c x d", "a b c x y d"}
    for text in accepts | {"a d", "a b d", "a c x y z d", "b c d", "a"}:
        assert made.accepts(text.split(), 0) == (text in accepts)


def test_licences_are_told_apart_to_their_end():
    mit, bsd = (license_scan.TEMPLATES[label][-1] for label in ("mit", "bsd"))
    mit, bsd = (re.sub(r"<<any \d+>>", "the authors", re.sub(r"<</?optional>>|<<version>>", "", t)) for t in (mit, bsd))
    expected = {
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-SA 4.0": "cc-by-sa",
        "Licensed under CC BY-ND 4.0": "cc-by-nd",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "licensed under a Creative Commons Attribution 3.0 Germany License": "cc-by",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        mit: "mit",
        mit.replace("DEALINGS IN THE", "DEALINGS WITH THE"): "",
        bsd: "bsd",
        bsd.replace("POSSIBILITY OF", "RISK OF"): "",
    }
    found = license_scan.LicenseScanner().scan(words.whole_block(pa.array(list(expected))))
    assert [row["labels"] for row in found] == list(expected.values())


def test_chunks_join_to_the_whole_encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    counter = token_counts.PieceCounter(model, chunk=40, overlap=4)
    rng = random.Random(1)
    parts = ["a", "aa", "b", "the", "ing", " ", "  ", "▁", "é", "漢", "\n", "😀", "tion", " of"]
    for _ in range(1500):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(120)))
        block = next(words.text_blocks(pa.array([text])))
        assert counter.count(text) == counter.count_block(block)[0] == len(library.encode(text))


def test_long_notices_and_comments_are_no_main_text():
    story = "<p>" + "The story of the town and its people. " * 4 + "</p>"
    wanted = ("The story of the town and its people. " * 4).strip()
    notice = "<p>We use cookies and the data that you give us. </p>" * 40
    thread = "<p>This is what I think of the story and the town. </p>" * 200
    for name in ("cookie-notice", "comments", "sidebar"):
        aside = f'<div class="{name}">{notice if "cookie" in name else thread}</div>'
        assert main_text.main_text(f"<article>{story}{aside}</article>") == wanted
        assert main_text.main_text(f"<body>{aside}<div>{story}</div></body>") == wanted


def test_broken_markup_takes_no_longer():
    story = "The story of the town and its people. " * 4
    started = time.process_time()
    assert main_text.main_text(f"<p>{story}</p>" + "a<b " * 50_000).startswith(story.strip())
    assert time.process_time() - started < 5
    assert main_text.main_text(f"<p>{story}</p><script>if (a > b) run(c") == story.strip()
    assert main_text.main_text(f"<p>{story}</p><!-- old > and never closed") == story.strip()
