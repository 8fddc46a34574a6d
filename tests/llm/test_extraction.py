"""Main text of pages made up here: names of frames, other languages, links and
very many short blocks."""

import time

import pytest

from dimforge.llm.extraction import main_text

LINE = "It was in the year of the flood that they came to the town by the sea."
RUSSIAN = ("Осенью того года река вышла из берегов, и жители города перебрались на холм.", "Там они прожили до весны.")


@pytest.mark.parametrize("frame", ["<div class='content with-sidebar'><article>", "<div class='site no-sidebar'><main>",
                                   "<div id='hasComments'><article>", "<div class='sidebar layout'><div><main>"])
def test_the_name_of_a_frame_drops_no_article(frame):
    assert main_text(f"<nav>Menu</nav>{frame}<p>{LINE}</p>") == LINE


def test_marked_elements_beside_an_article_are_left_out():
    page = f"<main><p>{LINE}</p></main><div class='related'><article><p>{LINE} More.</p></article></div>"
    assert main_text(page) == LINE
    assert main_text(f"<div class='comments'><p>{LINE}</p></div>") == ""


def test_a_language_without_known_stop_words():
    text = "".join(f"<p>{line}</p>" for line in RUSSIAN)
    assert main_text(f"<div><a href='/'>Главная</a></div><div>{text}</div><footer>Все права</footer>") == "\n".join(RUSSIAN)


def test_a_paragraph_that_is_a_link_stays_in_its_article():
    assert main_text(f"<article><p>{LINE}</p><p><a href='/'>The whole report</a></p></article>") == f"{LINE}\nThe whole report"


def test_time_grows_with_the_number_of_blocks():
    start = time.process_time()
    assert main_text("<table>" + "<td>cell</td>" * 100_000 + "</table>") == ""
    assert time.process_time() - start < 5
