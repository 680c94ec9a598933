import html
import re

import pytest

from tablewright.llm import queries
from tablewright.llm.html_blocks import parse_blocks
from tablewright.llm.main_text import (
    Split,
    fit_default_block_tree,
    extract_main_text,
    fit_block_tree,
    label_blocks,
)
from tablewright.llm.page_examples import generate_example_pages
from tests.llm.pages import MISLEADING_PAGES, VALID_AND_MALFORMED_PAGES
from tests.llm.samples import collect_checking_colliding_columns, with_colliding_columns
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    rows_of,
    read_table_rows,
    table,
    values,
)


@pytest.fixture(scope="module")
def tree(spark):
    return fit_default_block_tree(spark)


def marked_article(page: str | None) -> str:
    article = "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
    blocks = (
        re.sub("<.*?>", " ", block) for block in re.split("</?(?:p|h1)>", article)
    )
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def without_hints(page: str | None) -> str:
    stripped_page = re.sub(r' (?:class|id|role)="[^"]*"', "", page or "")
    return re.sub(
        r"<(/?)(?:article|aside|footer|header|main|nav|section)\b",
        r"<\1div",
        stripped_page,
    )


def reference_main_text(tree, page: str) -> tuple[str, list[set[str]]]:
    """Traverse the decision tree per block and return the main text and the features on each decision path."""
    blocks = parse_blocks(page)
    article_texts = []
    paths = []
    for previous, block, following in zip(
        [None, *blocks], blocks, [*blocks[1:], None], strict=False
    ):
        features = block._asdict()
        node = tree
        path = set()
        for prefix, neighbor in (("previous", previous), ("next", following)):
            features |= {
                f"{prefix}_{name}": getattr(neighbor, name, 0)
                for name in ("n_words", "link_density")
            }
        while isinstance(node, Split):
            path.add(node.feature)
            node = (
                node.at_most if features[node.feature] <= node.threshold else node.above
            )
        article_texts = article_texts + [block.text] * node
        paths = [*paths, path]
    return "\n\n".join(article_texts), paths


def test_query_extracts_article_from_every_page(spark, data_dir):
    def build_expected_row(row: dict) -> tuple:
        return (
            row["page_id"],
            row["url"],
            (text := marked_article(row["html"])),
            len(text),
        )

    assert_rows_equal(
        queries.extract_articles(spark, data_dir),
        map(build_expected_row, read_table_rows(data_dir, "pages")),
    )


def test_word_count_and_link_density_identify_article_without_markup_hints(
    spark, data_root, tree
):
    pages = [row["html"] for row in read_table_rows(str(data_root / "sf0.1"), "pages")]
    stripped_pages = list(map(without_hints, pages))
    result = extract_main_text(
        table(spark, "id int, html string", enumerate(stripped_pages)), tree=tree
    )
    texts, paths = zip(
        *(reference_main_text(tree, page) for page in stripped_pages), strict=True
    )
    assert values(result, "text") == list(texts) == list(map(marked_article, pages))
    paths = [" ".join(path) for page_paths in paths for path in page_paths]
    assert all("words" in path for path in paths)
    for feature_pattern in ("link_density", "previous_|next_"):
        assert (
            sum(bool(re.search(feature_pattern, path)) for path in paths)
            > len(paths) / 2
        )


@pytest.mark.parametrize(
    "cases",
    [VALID_AND_MALFORMED_PAGES, MISLEADING_PAGES],
    ids=["whole and broken", "misleading"],
)
def test_extracts_only_article_text(spark, tree, cases):
    pages_df = table(
        spark, "doc_id int, html string", enumerate(page for page, _ in cases)
    )
    result = extract_main_text(
        with_colliding_columns(pages_df).withColumn("text", pages_df["doc_id"]),
        tree=tree,
    )
    assert [row["text"] for row in collect_checking_colliding_columns(result)] == [
        "\n\n".join(expected_blocks) for _, expected_blocks in cases
    ]
    assert "Exchange" not in get_physical_plan(result)
    assert_rows_equal(extract_main_text(pages_df.limit(0), tree=tree), [])


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ('<table><tr class="ad"><td>Buy<tr><th>Tide<td>High</table>', ["Tide", "High"]),
        ('<table><thead class="ad"><tr><td>Buy<tbody><tr><td>Tide</table>', ["Tide"]),
        ('<dl><dt class="ad">Buy<dd>Tide</dl>', ["Tide"]),
        (
            '<ul><li class="ad"><p>Buy<ul><li>Boats<li>Boots</ul><li><p>Tide</ul>',
            ["Tide"],
        ),
        ('<p>High <span class="sponsored">Buy</span> tide', ["High tide"]),
        ('<pre>x = 1 <span class="comment"># metres</span></pre>', ["x = 1 # metres"]),
        (
            "<cookie-banner><p>Accept</p></cookie-banner><p>At <local-time>six</local-time>",
            ["At six"],
        ),
        ("<p>High <button><b><div>Share</div></b> it</button> tide", ["High tide"]),
        ('<form><nav>Home</nav><div role="main"><p>Tide</div></form>', ["Tide"]),
        ('<article class="post comments-open"><p>Tide', ["Tide"]),
        ('<body class="ads"><p>Tide', ["Tide"]),
        ("<div>Low</p>High</br>tide</div>", ["Low", "High tide"]),
    ],
)
def test_boilerplate_hint_is_scoped_to_its_element(page, expected):
    content_blocks = (
        block
        for block in parse_blocks(page)
        if block.inner_article_hint or not block.furniture_hint
    )
    assert [block.text for block in content_blocks] == expected


def test_parse_blocks_computes_word_count_and_link_density():
    [block] = parse_blocks("<p>one <a href=/>two</a> six <a name=x>ten</a></p>")
    assert block[:3] == ("one two six ten", 4, 0.25)


def test_tree_generalizes_to_unseen_pages(spark, tree):
    n_blocks = n_misclassified = 0
    for page in rows_of(
        extract_main_text(generate_example_pages(spark, range(1_000, 1_090)), tree=tree)
    ):
        n_blocks += len(parse_blocks(page["html"]))
        n_misclassified += len(
            set(page["text"].split("\n\n")) ^ set(page["main_text"].split("\n\n"))
        )
    assert n_misclassified / n_blocks < 0.02
    assert all(
        name in repr(tree)
        for name in ("'n_words'", "'link_density'", "previous_", "next_")
    )


def test_fits_tree_on_custom_training_data(spark):
    training_df = table(
        spark,
        "n_words double, is_article boolean",
        ((float(n), n > 4) for n in range(10)),
    )
    assert fit_block_tree(training_df) == Split("n_words", 4.5, False, True)
    assert fit_block_tree(training_df.limit(0)) is True
