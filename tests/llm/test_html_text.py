"""Made-up pages with their expected text written by hand."""

import pytest

from cubeline.llm import html_text

LONG = "The harbour master keeps a log of every boat that enters or leaves, with its cargo and the state of the tide."
MORE = "In winter the log is short, and most entries speak of ice on the ropes and of boats that turned back at the bar."
MENU = "<div class='top-links'><a href=/>Home</a> <a href=/a>About</a> <a href=/b>Boats</a></div>"

PAGES = {
    "wrapper with a name that speaks against it": (
        f"<body>{MENU}<div class='page no-sidebar'><p>{LONG}</p><p>{MORE}</p></div></body>", f"{LONG}\n{MORE}"),
    "wrapper of a page builder": (
        f"<body>{MENU}<div class='elementor-widget'><h1>Log</h1><p>{LONG}</p></div></body>", f"Log\n{LONG}"),
    "named element that holds the heading": (
        f"<body>{MENU}<div id='banner'><h1>Log</h1><p>{LONG}</p><p>{MORE}</p></div></body>", f"Log\n{LONG}\n{MORE}"),
    "nothing but a named element": (f"<body><div class=widget><p>{LONG}</p></div></body>", LONG),
    "short last paragraph in its own element": (
        f"<body>{MENU}<div id=text><div><p>{LONG}</p></div><div><p>{MORE}</p></div><div><p>So it ends.</p></div></div></body>",
        f"{LONG}\n{MORE}\nSo it ends."),
    "image inside a paragraph": (f"<body><article><p>{LONG} <img src=x> {MORE}</p></article></body>", f"{LONG} {MORE}"),
    "reader comments and a notice": (
        f"<body><main><h1>Log</h1><p>{LONG}</p></main><div class='notice'>{MORE}</div><div id=comments><p>{MORE}</p><p>{MORE}</p></div></body>",
        f"Log\n{LONG}"),
    "null": (None, ""),
    "empty": ("", ""),
    "only a menu": ("<nav><a>Home</a></nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_page(name):
    page, text = PAGES[name]
    assert html_text.main_text(page or "") == text


def test_pages_of_a_table(spark, tmp_path):
    rows = [(k, "u", page, "own") for k, (page, _) in enumerate(PAGES.values())]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    for name, some in (("all", pages), ("none", pages.limit(0))):
        some.write.parquet(f"{tmp_path}/{name}/pages.parquet")
    found = html_text.page_texts(spark, f"{tmp_path}/all").collect()
    assert {r.page_id: (r.text, r.n_chars) for r in found} == {k: (text, len(text)) for k, (_, text) in enumerate(PAGES.values())}
    assert html_text.page_texts(spark, f"{tmp_path}/none").count() == 0
