"""Page texts, preference pairs and sequence plans."""

import bisect
import random

from recurra.llm import html_text, packing, preferences


def test_main_text_without_page_furniture(spark):
    long = "This paragraph of the story has enough words to stand for itself, as prose on a page without any marks does."
    marked = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href='/'>Home</a></nav>"
        "<div class='cookie notice'>We use cookies</div><article><h1>Caf&eacute; &amp; more</h1><p>Short.<p>Two<br>lines <b>here</b>"
        "<script>var a = '<p>no</p>'</script></p><form><input>Subscribe</form></article><section id='comments'><p>Nice story!</p></section>"
        "<aside>More</aside><footer>&copy; Me</footer></body></html>"
    )
    plain = f"<div><a>One</a></div><div><a>Two</a></div><p>{long}</p><p>{long}</p><div><a>Next</a></div><div><a>Last</a></div>"
    rows = [(1, "u", marked), (2, "u", plain), (3, None, None), (4, "u", ""), (5, "u", "<p")]
    got = {r.page_id: r for r in html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "Café & more\n\nShort.\n\nTwo lines here" and got[1].n_chars == len(got[1].text)
    assert got[2].text == f"{long}\n\n{long}"
    assert got[3].text == got[4].text == "" and len(got) == 5


def test_names_of_wrappers_and_topics_are_no_furniture(spark):
    prose = "This paragraph of the story has enough words to stand for itself, as prose on a page without any marks does."
    inside = f"<h2 id='related-work'>Work</h2><h2 class='section-header'>Head</h2><section id='login'><p>{prose}</p></section>"
    text = f"Work\n\nHead\n\n{prose}"
    after = "<div id='comments'><article class='comment'>Nice story!</article></div>"
    pages = {
        f"<article>{inside}<section id='comments'>Nice!</section><div class='share'>Share this</div></article>{after}": text,
        **{f"<div class='{name}'><{tag}>{inside}</{tag}><div class='sidebar'>More</div></div>{after}": text
           for name in ("content-sidebar-wrap", "has-sidebar", "no-sidebar") for tag in ("article", "main")},
        f"<div class='has-sidebar'><p>{prose}</p><p>{prose}</p><div><a href='/'>Next</a></div></div>": f"{prose}\n\n{prose}",
        f"<div class='cookie-notice'>{prose}</div><article>{inside}</article><div class='comments'>{prose}</div>": text,
        f"<div class='cookie-notice'>{prose}</div><p>{prose}</p><p>{prose}</p>": f"{prose}\n\n{prose}",
    }
    tree = html_text.train_tree(spark)
    assert [html_text.main_text(html, tree) for html in pages] == list(pages.values())


def test_missing_end_tags_lists_and_formulas(spark):
    prose = "This paragraph of the story has enough words to stand for itself, as prose on a page without any marks does."
    items = ["two eggs", "milk", "one pinch of salt", "flour"]
    menu = "<ul><li><a href='/'>Home<li><a href='/x'>Other pages</a></ul>"
    pages = {
        f"<article><h1>Head</h1><p class='notice'>We use cookies<p>{prose}<div>{prose}</div></article>": f"Head\n\n{prose}\n\n{prose}",
        f"<article><ul><li class='share'>Share<li>milk<li>flour</ul><p>{prose}</article>": f"milk\n\nflour\n\n{prose}",
        f"<article><table><tr><td class='social'>Tweet<td>one<tr><td>two</table>{prose}</article>": f"one\n\ntwo\n\n{prose}",
        f"<article><div class='section-header'><h2>Part</h2></div><p>{prose}</p></article>": f"Part\n\n{prose}",
        f"{menu}<p>{prose}</p><ul>{''.join(f'<li>{x}</li>' for x in items)}</ul><p>{prose}</p>{menu}": "\n\n".join([prose, *items, prose]),
        f"<article><p>{prose} <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math></p></article>": f"{prose} a=2",
    }
    tree = html_text.train_tree(spark)
    assert [html_text.main_text(html, tree) for html in pages] == list(pages.values())


def test_preference_pairs_share_their_prompt(spark):
    # Chat turns made up for this test.
    schema = "pair_id long, turn long, role string, text string"
    start = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Why?")]
    chosen = spark.createDataFrame([*start, (1, 3, "assistant", "Because."), (2, 0, "user", None), (3, 0, "user", "alone")], schema)
    rejected = spark.createDataFrame([*start[::-1], (1, 3, "assistant", "No."), (2, 0, "user", None)], schema)
    got = {r.pair_id: r for r in preferences.preference_pairs(chosen, rejected).collect()}
    assert set(got) == {1, 2} and got[1].prompt_turns == 3
    assert got[1].prompt == "<|user|>\nHi\n<|assistant|>\nHello\n<|user|>\nWhy?\n"
    for text, mask, want in ((got[1].chosen, got[1].chosen_mask, "Because."), (got[1].rejected, got[1].rejected_mask, "No.")):
        assert [text[m.start:m.end] for m in mask] == [want]
    assert (got[2].prompt, got[2].chosen, got[2].rejected_mask) == ("<|user|>\n\n", "", [])


def best_fit_one_by_one(lengths, capacity):
    """Free space left in every sequence when pieces are placed singly, longest first, where they fit best."""
    free = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(free, length)
        left = (free.pop(at) if at < len(free) else capacity) - length
        bisect.insort(free, left)
    return free


def test_plan_places_every_piece_once_without_overlap():
    rng = random.Random(2)
    histogram = {rng.randint(1, 100): rng.randint(1, 900) for _ in range(60)}
    ranks, rooms = {length: set() for length in histogram}, {}
    for length, first, end, sequence, offset in packing.plan_best_fit(histogram, 100):
        for rank in range(first, end):
            assert rank not in ranks[length]
            ranks[length].add(rank)
            rooms.setdefault(sequence + rank - first, []).append((offset, length))
    assert all(ranks[length] == set(range(count)) for length, count in histogram.items())
    for places in rooms.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert len(rooms) == len(best_fit_one_by_one([k for k, count in histogram.items() for _ in range(count)], 100))
