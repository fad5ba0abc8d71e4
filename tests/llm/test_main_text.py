"""Main text of pages whose outer elements are named after the page's layout; the pages are made up for the tests."""

import pytest

from pantry.llm.main_text import main_text

ARTICLE = "<h1>A title</h1><p>The first paragraph tells what happened, and where.</p><p>The second one tells why it did.</p>"
AROUND = ("<aside class='sidebar'><p>Related: ten other things to read this week.</p></aside>"
          "<section id='comments'><article class='comment'><p>Great post, thank you for writing all of it down.</p></article></section><footer>Terms of use.</footer>")
EXPECTED = "A title\nThe first paragraph tells what happened, and where.\nThe second one tells why it did."


@pytest.mark.parametrize("page", [
    f"<html><body class='has-sidebar'><main><article>{ARTICLE}</article></main>{AROUND}</body></html>",
    f"<html class='no-sidebar'><body><div class='sidebar-layout'><article>{ARTICLE}</article>{AROUND}</div></body></html>",
    f"<body class='no-sidebar'><div class='header-fixed'><main class='with-sidebar'>{ARTICLE}</main></div>{AROUND}</body>",
])
def test_layout_names_do_not_hide_the_article(page):
    assert main_text(page) == EXPECTED
