"""The eight data quality rules, each with a condition, a reported cause and a suggested repair.

Cell rules are SQL expressions over two structs. ``cell`` has ``is_missing`` (null or NaN), ``number`` (for
numeric columns) and ``text`` (for text columns). ``stats`` holds the column's ``median``, ``mode``,
``is_mostly_missing``, ``lower_fence`` and ``upper_fence``. Fields that do not apply to a column are null.
"""

from dataclasses import dataclass

WHOLE_ROW = "__ROW__"


@dataclass(frozen=True)
class Rule:
    """A data quality rule.

    ``hint`` is a human-readable description of the repair. ``finds_number`` marks rules whose ``sugg_str``
    is a numeric string.
    """

    number: int
    name: str
    cause: str
    hint: str
    condition: str = "false"
    sugg_num: str = "double(NULL)"
    sugg_str: str = "string(NULL)"
    finds_number: bool = False


IS_CURRENCY = (
    r"(startswith(cell.text, '$') AND cell.text RLIKE r'\A\$[0-9,]+(\.[0-9]+)?\z')"
)

DUPLICATE = Rule(
    1,
    "duplicate",
    cause="'duplicate row'",
    sugg_str="'DROP'",
    hint="Drop this row; an earlier one holds the same values.",
)

CELL_RULES = (
    Rule(
        2,
        "missing",
        condition="cell.is_missing",
        cause="IF(stats.is_mostly_missing, 'missing (>50%)', 'missing')",
        sugg_num="stats.median",
        sugg_str="stats.mode",
        hint="Fill with the column's median, or with its commonest value if it is not numeric.",
    ),
    Rule(
        3,
        "infinite",
        condition="abs(cell.number) = double('inf')",
        cause="'±inf'",
        hint="Treat the infinity as a missing value.",
    ),
    Rule(
        4,
        "negative",
        condition="cell.number < 0",
        cause="'negative value'",
        sugg_num="double(0)",
        hint="Set to zero, unless the column may be negative.",
    ),
    Rule(
        5,
        "outlier",
        condition="cell.number < stats.lower_fence OR cell.number > stats.upper_fence",
        cause="'outlier'",
        sugg_num="stats.median",
        hint="Replace with the column's median.",
    ),
    Rule(
        6,
        "currency",
        condition=IS_CURRENCY,
        cause="'currency string'",
        sugg_str="nullif(replace(substr(cell.text, 2), ',', ''), '')",
        finds_number=True,
        hint="Remove the dollar sign and the commas, leaving a number.",
    ),
    Rule(
        7,
        "mixed",
        condition=f"cell.text RLIKE '[0-9]' AND NOT {IS_CURRENCY}",
        cause="'mixed string&number'",
        sugg_str="regexp_extract(cell.text, '0*([0-9]+)', 1)",
        finds_number=True,
        hint="Keep only the first whole number in the text.",
    ),
    Rule(
        8,
        "url",
        condition="contains(cell.text, '://') AND cell.text RLIKE '(?i)^https?://'",
        cause="'URL prefix'",
        sugg_str="substr(cell.text, instr(cell.text, '://') + 3)",
        hint="Remove the leading http:// or https://.",
    ),
)

ALL_RULES = (DUPLICATE, *CELL_RULES)
RULE_NAMES = tuple(rule.name for rule in ALL_RULES)
