"""Sample web pages and their expected article text blocks. All pages and reader comments are synthetic."""

SENTENCE = "The river rose through the night and by morning the lower meadows lay under a foot of brown water"
MENU = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/a>About us</a></ul>"
)
SEMANTIC_PAGE = f"""<!doctype html><html><head><title>Floods</title><script>w("<p>no</p>")</script>
<body class="has-sidebar">
<div id="cookieBanner"><p>{SENTENCE}, and we use cookies.</p><button>OK</button></div>
<header><h1>Valley Post</h1><nav>{MENU}</nav></header><div class="layout with-sidebar"><main>
<article class="post tag-social"><header><h1>Floods &amp;
  mud</h1></header><p>{SENTENCE}.<p>Yes.<div class="ad-slot"><p>{SENTENCE}: buy boots.</p></div>
<h2>What next</h2><p>See <a href=/m>the map</a>,<br>or&nbsp;<b>w</b>ait&#8230;<p hidden>Draft</p>
<ul><li>Sandbags<li>Pumps</ul><section id="comments"><h2>Comments</h2>
<article class="comment"><div class="content"><p>{SENTENCE}, I saw it.</p></div></article></section></article>
</main><aside><h3>Popular</h3><p>{SENTENCE}.</p></aside></div><form><p>Sign up<input></p></form>
<footer><p>&copy; Valley Post</p></footer>"""
SEMANTIC_PAGE_TEXT = f"Floods & mud|{SENTENCE}.|Yes.|What next|See the map, or wait…|Sandbags|Pumps".split(
    "|"
)
UNMARKED_ARTICLE = f"""<div class="main-header"><h1>Valley Post</h1></div><div class="sidebar-layout">
<div><p>{SENTENCE}.</p><p>{SENTENCE}!</p></div><aside><p>{SENTENCE}?</p></aside></div>"""

PARAGRAPHS = f"<p>{SENTENCE} again.</p><p>{SENTENCE}, {SENTENCE}.</p>"
STORY = f"<h1>Floods</h1>{PARAGRAPHS}"
STORY_TEXT = ["Floods", f"{SENTENCE} again.", f"{SENTENCE}, {SENTENCE}."]
FOOTER = "<footer><p>Valley Post, 1 Mill Lane</p></footer>"
BOILERPLATE = """<div id="discussion"><h3>Two readers wrote</h3>
<div><b>Ann</b><p>I saw it from the bridge on my way to work, and it was higher than last spring.</p></div>
<div><b>Bo</b><p>Thanks for this.</p></div></div><div class="box">Buy boots now, 20% off this week</div>
<p>Please log in to leave a reply.</p><p>Copyright 2020 Valley Post</p>"""
WRAPPERS = [
    'div class="content-sidebar-wrap"',
    'div class="site sidebar-right"',
    "form",
]


def inside(start_tag: str, content: str) -> str:
    return f"<{start_tag}>{content}</{start_tag.split()[0]}>"


VALID_AND_MALFORMED_PAGES = [
    (SEMANTIC_PAGE, SEMANTIC_PAGE_TEXT),
    (SEMANTIC_PAGE, SEMANTIC_PAGE_TEXT),
    (
        f"<div>Valley Post</div>{MENU}<div>{STORY}</div>{MENU}<div>Copyright Valley Post</div>",
        STORY_TEXT,
    ),
    (UNMARKED_ARTICLE, [f"{SENTENCE}.", f"{SENTENCE}!"]),
    (
        f"<div class=ad>{SENTENCE}</div><article><h1></h1></article><footer>{SENTENCE}</footer>",
        [],
    ),
    (None, []),
    ("", []),
    (f"<nav>{MENU}</nav>", []),
    ("<article></b></div><![odd]><p>Cut off</p><a href='/nowh", ["Cut off"]),
    (
        "<article><p>1 < 2 &#" + "9" * 5_000 + "; AT&T<!-- never closed",
        ["1 < 2 � AT&T"],
    ),
    ("<article>" + "<div>" * 5_000 + "<p>Deep." * 20_000, ["Deep."] * 20_000),
]
MISLEADING_PAGES = [
    *(
        (
            inside(
                wrapper,
                f"<nav>{MENU}</nav>{inside(story_tag, STORY)}<aside>{MENU}</aside>",
            )
            + FOOTER,
            STORY_TEXT,
        )
        for wrapper in WRAPPERS
        for story_tag in ("article", "div")
    ),
    *(
        (
            inside(
                story_tag,
                STORY
                + inside(f"{tag} id={element_id}", f"<h2>More</h2><p>{SENTENCE}!</p>"),
            )
            + FOOTER,
            [*STORY_TEXT, "More", f"{SENTENCE}!"],
        )
        for story_tag, tag in (
            ("article", "section"),
            ("article", "div"),
            ("main", "section"),
        )
        for element_id in ("market-share", "related-work")
    ),
    (
        f"{MENU}<article><header><h1>Floods</h1><p>{SENTENCE}!</p></header>{PARAGRAPHS}</article>{FOOTER}",
        ["Floods", f"{SENTENCE}!", *STORY_TEXT[1:]],
    ),
    (
        f'{MENU}<div>{STORY}</div><div class="latest-post"><p>Next: the fair is off</p></div>',
        STORY_TEXT,
    ),
    (
        f'{MENU}<div class="latest-post">Read our latest post on the fair</div><div>{STORY}</div>',
        STORY_TEXT,
    ),
    *(
        (MENU + inside(region, story + BOILERPLATE), STORY_TEXT)
        for region in ("main", "div id=content")
        for story in (STORY, inside("div", STORY), inside("article", STORY))
    ),
]
