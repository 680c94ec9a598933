"""Heuristics that classify an HTML element by tag, class, id and role. These often mislead, so are only hints."""

import re
from functools import lru_cache

NO_HINT, FAINT, LIKELY, CLEAR = range(4)

# Tags, and keywords in classes, ids and roles, that commonly mark article content or boilerplate.
ARTICLE_TAGS = {"article": LIKELY, "main": FAINT}
BOILERPLATE_TAGS = dict.fromkeys("aside dialog footer form menu nav".split(), CLEAR) | {
    "header": LIKELY
}
REGION_WORDS = frozenset("content main".split())
ARTICLE_WORDS = dict.fromkeys(
    "article entry post story".split(), LIKELY
) | dict.fromkeys(REGION_WORDS, FAINT)
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = dict.fromkeys(
    ADVERT_WORDS.union(
        "aside breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
        "footer masthead menu modal nav navbar navigation newsletter pager pagination popup sidebar "
        "subscribe widget".split()
    ),
    CLEAR,
) | dict.fromkeys(
    "alert banner dialog discussion feedback header latest login notice popular related replies reply "
    "responses share social teaser".split(),
    LIKELY,
)
# Keywords that only describe an element's position or layout.
LAYOUT_WORDS = frozenset(
    "area bar block body bottom box buttons container inner item left links list page posts primary right "
    "secondary section site slot text top wrap wrapper".split()
)
# Modifier classes such as "has-sidebar" and "comments-open" describe an element's state, not its type.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with)[-_]|comments-(?:open|closed)|\S*?layout)\S*"
)
# Phrases commonly found in notices and ads.
BOILERPLATE_PHRASE = re.compile(
    r"©|copyright|rights reserved|log ?in|sign (?:in|up)|subscribe|cookies|privacy policy|advertis|sponsored"
    r"|\bbuy\b|% off"
)


@lru_cache(maxsize=4096)
def naming_words(names: str) -> frozenset[str]:
    return frozenset(
        word.lower()
        for word in re.findall(
            r"[A-Z]?[a-z]+|[A-Z]+", MODIFIER_CLASS_PATTERN.sub("", names)
        )
    )


@lru_cache(maxsize=4096)
def hints_of(tag: str, names: str) -> tuple[int, int]:
    """Return an element's boilerplate score and its score as the article or the article's enclosing region."""
    boilerplate_score = BOILERPLATE_TAGS.get(tag, NO_HINT)
    article_score = ARTICLE_TAGS.get(tag, NO_HINT)
    for words in map(naming_words, names.split()):
        # Penalize names with unrecognized words, such as "market-share", since they may be unrelated.
        penalty = bool(words.difference(BOILERPLATE_WORDS, ARTICLE_WORDS, LAYOUT_WORDS))
        boilerplate_score = max(
            [
                boilerplate_score,
                *(BOILERPLATE_WORDS.get(word, NO_HINT) - penalty for word in words),
            ]
        )
        # In names like "main-menu" and "footer-content", region keywords do not indicate the main content.
        words -= REGION_WORDS if boilerplate_score else frozenset()
        article_score = max(
            [
                article_score,
                *(ARTICLE_WORDS.get(word, NO_HINT) - penalty for word in words),
            ]
        )
    return boilerplate_score, article_score
