"""Where documents hold benchmark items, with built-in functions only.

The spans are those of ``Decontaminator.find_leaks``, for a job that is to start no Python worker. An item
that may have k errors is cut into k + 1 pieces, of which a match must hold one unchanged. The places where
a piece begins are found by a join, and the letters around them are compared with the item by ``levenshtein``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    encode,
    explode,
    expr,
    floor,
    greatest,
    inline,
    levenshtein,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    repeat,
    replace,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tablewright.functions.columns import quoted_col
from tablewright.llm.edit_matching import MAX_SEED_LETTERS, UNSPACED_SCRIPTS, MatchRule
from tablewright.llm.texts import sanitized_text
from tablewright.operators.lookups import join_lookup, bloom_filter_by_keys
from tablewright.runtime import materialize

LETTER = r"[\p{L}\p{M}\p{N}]"
GAP = r"[^\p{L}\p{M}\p{N}]"
SPACED_LETTER = rf"[{LETTER}&&[^{UNSPACED_SCRIPTS.replace('{', '{Is')}]]"
NOT_WITHIN_WORD = f"(?!(?<={SPACED_LETTER}){SPACED_LETTER})"
# Java looks behind by whole code points only in a pattern that goes on to hold a supplementary character.
FORCE_CODE_POINT_MATCHING = "\U00010000{0}"
LETTERS_PER_CHUNK = 256
# Unlike UTF-8, this encoding lets a letter be reached without reading those before it.
FIXED_WIDTH, BYTES_PER_LETTER = "UTF-32", 4
ITEM_LETTERS_PER_BLOCK = 4_000_000


def leak_spans(
    df: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rule: MatchRule = MatchRule(),
) -> DataFrame:
    """``id_col``, ``item_id``, ``distance``, ``start`` and ``end``, once for each document and item in it.

    ``benchmark`` has ``item_id`` and ``text``. Spans, ties, nulls and shared item ids are as in
    ``Decontaminator.find_leaks``. ``df`` is read twice, so it should be a stored table.
    """
    documents = df.select(
        quoted_col(id_col).alias("id"), sanitized_text(text_col).alias("text")
    )
    documents = documents.withColumn("document", xxhash64("id", "text"))
    items = _items(benchmark, rule)
    suspects = materialize(_suspects(documents, items))
    fetched = bloom_filter_by_keys(documents, suspects, "document").join(
        suspects.hint("merge"), "document"
    )

    def matches_in(text: Column) -> Column:
        def match(item: Column) -> Column:
            return when(item["is_short"], _find_whole_word_match(text, item)).otherwise(
                _find_closest_substring(text, item)
            )

        return transform("suspects", match)

    def forms(folded: Column) -> Column:
        codes = encode(_extract_letters(folded), FIXED_WIDTH)
        return struct(folded.alias("folded"), codes.alias("codes"))

    matches = _let(_let(_fold_case(col("text")), forms), matches_in)
    return (
        fetched.select("document", "id", inline(matches))
        .filter("distance IS NOT NULL")
        .groupBy("document", "id", "item_id")
        .agg(F.min(struct("distance", "end", "start")).alias("best"))
        .select(
            col("id").alias(id_col),
            "item_id",
            "best.distance",
            "best.start",
            "best.end",
        )
    )


def _items(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    n_letters = F.length("letters")
    is_short = n_letters < rule.exact_below
    details = {
        "item": xxhash64("item_id", "letters"),
        "n_letters": n_letters,
        "is_short": is_short,
        "budget": when(is_short, 0).otherwise(
            (rule.max_error_rate * n_letters).cast("int")
        ),
    }
    items = benchmark.select(
        "item_id", _extract_letters(_fold_case(sanitized_text("text"))).alias("letters")
    )
    return materialize(items.filter(n_letters > 0).distinct().withColumns(details))


def _suspects(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per ``document`` and block, the items that may start near its letters ``low`` to ``high``."""
    pieces = materialize(
        items.withColumn("no", expr("explode(sequence(0L, budget))"))
        .withColumn("place", expr("no * n_letters DIV (budget + 1)"))
        .withColumn("width", expr("(no + 1) * n_letters DIV (budget + 1) - place"))
        .withColumn(
            "beginning",
            expr(f"substr(letters, place + 1, least(width, {MAX_SEED_LETTERS}))"),
        )
        .select("item", "n_letters", "is_short", "place", "width", "beginning")
    )
    lengths, n_letters = pieces.agg(
        collect_set(F.length("beginning")), F.sum("width")
    ).first()
    pieces = pieces.withColumn("seed", encode("beginning", FIXED_WIDTH)).drop(
        "beginning", "width"
    )
    places = _find_seed_hits(
        documents.filter(lit(bool(lengths))), pieces, lengths or [1]
    )
    # All pieces of one match point to nearly the same start, so their hits become one region.
    start = col("letter_no") - col("place")
    regions = (
        join_lookup(materialize(places), pieces, "seed", ["document", "letter_no"])
        .filter("item IS NOT NULL")
        .groupBy(
            "document", "item", when(~col("is_short"), floor(start / col("n_letters")))
        )
        .agg(
            F.min(start).cast("int").alias("low"),
            F.max(start).cast("int").alias("high"),
        )
        .select("document", "item", "low", "high")
    )
    suspect = struct(
        "item_id", "letters", "n_letters", "is_short", "budget", "low", "high"
    )
    block = pmod("item", lit((n_letters or 0) // ITEM_LETTERS_PER_BLOCK + 1))
    return (
        join_lookup(materialize(regions), items, "item", row_key="document")
        .groupBy("document", block.alias("block"))
        .agg(collect_list(suspect).alias("suspects"))
    )


def _find_seed_hits(
    documents: DataFrame, pieces: DataFrame, lengths: list[int]
) -> DataFrame:
    """``document``, ``letter_no`` and ``seed`` wherever a piece's seed occurs, and by chance elsewhere."""
    shortest = lit(min(lengths))
    offset = col("offset")
    seed = col("seed")
    overlapping = (
        f"(?s)(?=(.{{1,{LETTERS_PER_CHUNK + max(lengths)}}})).{{1,{LETTERS_PER_CHUNK}}}"
    )
    stretches = regexp_extract_all(
        _extract_letters(_fold_case(col("text"))), lit(overlapping)
    )
    encoded = transform(stretches, lambda stretch: encode(stretch, FIXED_WIDTH))
    n_offsets = f"least(int(length(codes) / {BYTES_PER_LETTER}), {LETTERS_PER_CHUNK})"
    everywhere = (
        documents.select("document", posexplode(encoded).alias("stretch_no", "codes"))
        .withColumn("offset", expr(f"explode(sequence(0, {n_offsets} - 1))"))
        .withColumn("seed", _slice_letters(col("codes"), offset, shortest))
    )
    # Most places are ruled out by the shortest length alone, before the others are tried.
    begun = bloom_filter_by_keys(
        everywhere,
        pieces.select(_slice_letters(seed, lit(0), shortest).alias("seed")),
        "seed",
    )
    seeds = array(
        *(_slice_letters(col("codes"), offset, lit(length)) for length in lengths)
    )
    letter_no = (col("stretch_no") * LETTERS_PER_CHUNK + offset).alias("letter_no")
    tried = begun.select("document", letter_no, explode(seeds).alias("seed"))
    return bloom_filter_by_keys(tried, pieces, "seed")


def _find_closest_substring(text: Column, item: Column) -> Column:
    """Of the parts of a region that are closest to the item, the shortest one that ends first, if any."""
    letters = item["letters"]
    n_letters = item["n_letters"]
    budget = item["budget"]

    def between(start: Column, end: Column) -> Column:
        start = greatest(start, lit(0))
        return decode(_slice_letters(text["codes"], start, end - start), FIXED_WIDTH)

    def least_distance(start: Column, end: Column) -> Column:
        # A space costs one edit whether it covers a letter or not, so the letters around a part are free.
        n_spaces = greatest(end - start - n_letters + budget, lit(0))
        spaces = repeat(lit(" "), n_spaces)
        return (
            levenshtein(concat(spaces, letters, spaces), between(start, end))
            - 2 * n_spaces
        )

    low = greatest(item["low"] - budget, lit(0))
    high = item["high"] + n_letters + budget

    def locate(distance: Column) -> Column:
        def ending_at(end: Column) -> Column:
            last_start = end - n_letters + distance
            start = _first(
                low, last_start, lambda start: least_distance(start + 1, end) > distance
            )
            return _match_struct(
                item,
                distance,
                _prefix_length_for_letters(text, start + 1) - 1,
                _prefix_length_for_letters(text, end),
            )

        end = _first(
            low + n_letters - distance,
            high,
            lambda end: least_distance(low, end) <= distance,
        )
        return when(distance <= budget, _let(end, ending_at))

    # A cheap test that no match fails: moving its two ends to these costs an edit per letter.
    slack = 2 * (budget + item["high"] - item["low"])
    unmoved = between(item["low"], item["low"] + n_letters)
    is_near = call_function("levenshtein", letters, unmoved, slack) >= 0
    return when(is_near, _let(least_distance(low, high), locate))


def _find_whole_word_match(text: Column, item: Column) -> Column:
    """The first exact match that neither begins nor ends inside a word, if any."""
    spelled = regexp_replace(
        item["letters"], "(.)(?=.)", "$1" + GAP.replace("\\", "\\\\") + "*+"
    )
    pattern = concat(
        lit(f"(?s)^(.*?){NOT_WITHIN_WORD}"),
        spelled,
        lit(NOT_WITHIN_WORD + FORCE_CODE_POINT_MATCHING),
    )
    start, end = (
        F.length(call_function("regexp_extract", text["folded"], pattern, lit(group)))
        for group in (1, 0)
    )
    return _let(end, lambda end: when(end > 0, _match_struct(item, lit(0), start, end)))


def _match_struct(item: Column, distance: Column, start: Column, end: Column) -> Column:
    fields = {
        "item_id": item["item_id"],
        "distance": distance,
        "start": start,
        "end": end,
    }
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _fold_case(text: Column) -> Column:
    """Lower case, one character for each. The two replaced here would grow or depend on their neighbours."""
    return F.lower(replace(replace(text, lit("İ"), lit("i")), lit("Σ"), lit("σ")))


def _extract_letters(text: Column) -> Column:
    return regexp_replace(text, f"{GAP}++", "")


def _slice_letters(codes: Column, start: Column, n_letters: Column) -> Column:
    return substring(codes, start * BYTES_PER_LETTER + 1, n_letters * BYTES_PER_LETTER)


def _prefix_length_for_letters(text: Column, n_letters: Column) -> Column:
    """The length of the text's shortest beginning that holds so many letters."""
    pattern = concat(
        lit(f"^(?:{GAP}*+{LETTER}){{"), n_letters.cast("string"), lit("}+")
    )
    return F.length(regexp_substr(text["folded"], pattern))


def _first(low: Column, high: Column, holds: Callable[[Column], Column]) -> Column:
    """By bisection, the number between two bounds from which on a condition holds."""

    def halve(bounds: Column, _: Column) -> Column:
        middle = shiftright(bounds[0] + bounds[1], 1)
        lower = array(bounds[0], middle)
        upper = array(middle + 1, bounds[1])
        return (
            when(bounds[0] >= bounds[1], bounds)
            .when(holds(middle), lower)
            .otherwise(upper)
        )

    return aggregate(
        sequence(lit(0), lit(31)), array(low, high).cast("array<int>"), halve
    )[0]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return transform(array(value), body)[0]
