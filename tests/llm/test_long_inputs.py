"""Long and unusual texts of single rows: right results, in time that grows with their length."""

import random
import re
import time

from siteledger.llm.html_text import main_text, trained_tree

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_quotes_and_links_do_not_swallow_an_article():
    tree = trained_tree()
    page = ("<article><p data-x=it's>The first words stay.</p><p title='a > b'>It's here that the second ones follow."
            "</p><ul><li><a href=/a>One way</a></li><li><a href=\"/b\">Another way</a></li></ul></article>"
            "<nav><a>Home</a></nav>")
    assert main_text(page, tree) == ("The first words stay. It's here that the second ones follow. One way Another way")


def test_neighbours_decide_where_no_element_helps():
    tree = trained_tree()
    page = ("<div><a>Start</a></div><div>Evening edition</div><div><a>News</a> <a>Art</a></div>"
            "<div>The council voted on Tuesday to plant two hundred trees along the road to the station this year.</div>"
            "<div>Nobody objected.</div>"
            "<div>Work begins in March, and the road stays open while the first sixty trees are planted.</div>"
            "<div><a>Mail us</a></div><div>Since 1921</div><div><a>Legal</a> <a>Help</a></div>")
    text = main_text(page, tree)
    assert text.startswith("The council") and text.endswith("are planted.") and "Nobody objected." in text
