"""Texts and pages with very many matches or tags, and pages with comments."""

import time

from tollway.llm import main_text, private_data


def test_broken_and_nested_pages_take_time_in_line_with_their_length():
    for piece in ("<a", "<form>", "<script", "<!", '<a "', "</form>", "<form></form>"):
        start = time.monotonic()
        main_text.main_text(piece * (500_000 // len(piece)), {})
        assert time.monotonic() - start < 20, piece
    start = time.monotonic()
    main_text.main_text("<form>" * 40_000 + "word" + "</form>" * 40_000, {})
    assert time.monotonic() - start < 20


def test_a_text_with_thousands_of_addresses(spark):
    # Made up for the test.
    text = " ".join(f"10.0.{i % 200}.{i % 100}" for i in range(6_000))
    start = time.monotonic()
    row = private_data.find_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert time.monotonic() - start < 60
    assert len(row.base) == 6_000 and all(text[s.start : s.end] == s.value for s in row.base)
    assert all(s.before == text[max(0, s.start - 24) : s.start] for s in row.base)


def test_comments_sidebars_and_notices_are_left_out():
    scores = main_text.learn_scores([f"<nav><a>{w}</a></nav><article><p>{w} word</p></article><footer>{w} x</footer>" for w in "abcdefgh"])
    outside = [
        '<div class="user-comments"><p>First, I say this</p></div>', "<section id=site-notice><p>We moved</p></section>",
        "<div class='box sidebar'><p>More of this</p></div>", '<div role="complementary" class="post_related"><ul><li>Other</li></ul></div>',
        '<div id="comments"><article class="comment-body"><p>Nice text</p></article></div>',
    ]
    text = "<p>Fish is <a>good</a> food.</p><ul><li>Salt</li></ul>"
    for part in outside:
        for page in (f"<article>{text}{part}<p>The end.</p></article>", f"<article>{text}<p>The end.</p></article>{part}"):
            assert main_text.main_text(page, scores).split("\n\n") == ["Fish is good food.", "Salt", "The end."], part
    frame = f'<div class="page with-sidebar"><article>{text}</article></div>'
    assert main_text.main_text(frame, scores) == "Fish is good food.\n\nSalt"
